SELECT source_month,
    (SELECT count(*) FROM usable WHERE usable.source_month = analyst.source_month) AS feature_rows,
    intercept, coef_distance, coef_duration, coef_haversine, analyst_rows, analyst_trips
FROM (
    SELECT source_month, count(DISTINCT (pickup_date, time_bin)) AS analyst_rows,
        count(*) AS analyst_trips
    FROM binned GROUP BY source_month
) AS analyst
LEFT JOIN models USING (source_month)
