WITH training AS (SELECT * REPLACE ('all' AS source_month) FROM usable)
SELECT count(*) AS training_rows, any_value(intercept) AS intercept,
    any_value(coef_distance) AS coef_distance, any_value(coef_duration) AS coef_duration,
    any_value(coef_haversine) AS coef_haversine,
    sqrt(avg(pow(intercept + coef_distance * trip_distance + coef_duration * trip_duration
        + coef_haversine * haversine_distance - fare_amt, 2))) AS rmse
FROM training LEFT JOIN ($least_squares) USING (source_month)
