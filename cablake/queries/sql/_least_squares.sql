-- The fit for each source_month of a table called training, by Cramer's rule.
WITH moments AS (
    SELECT source_month, avg(d) AS md, avg(t) AS mt, avg(h) AS mh, avg(f) AS mean_fare,
        var_pop(d) AS dd, covar_pop(d, t) AS dt, covar_pop(d, h) AS dh, covar_pop(d, f) AS df,
        var_pop(t) AS tt, covar_pop(t, h) AS th, covar_pop(t, f) AS tf,
        var_pop(h) AS hh, covar_pop(h, f) AS hf
    FROM (
        SELECT source_month, trip_distance::DOUBLE AS d, trip_duration AS t,
            haversine_distance AS h, fare_amt AS f
        FROM training
    )
    GROUP BY source_month
), solved AS (
    SELECT *,
        dd * (tt * hh - th * th) - dt * (dt * hh - th * dh) + dh * (dt * th - tt * dh) AS det,
        (df * (tt * hh - th * th) - dt * (tf * hh - th * hf) + dh * (tf * th - tt * hf)) / det
            AS coef_distance,
        (dd * (tf * hh - th * hf) - df * (dt * hh - th * dh) + dh * (dt * hf - tf * dh)) / det
            AS coef_duration,
        (dd * (tt * hf - tf * th) - dt * (dt * hf - tf * dh) + df * (dt * th - tt * dh)) / det
            AS coef_haversine
    FROM moments
)
SELECT source_month, mean_fare, coef_distance, coef_duration, coef_haversine,
    mean_fare - coef_distance * md - coef_duration * mt - coef_haversine * mh AS intercept
FROM solved
WHERE det > 1e-12 * dd * tt * hh
