SELECT source_month, raw_rows, coalesce(staged_rows, 0) AS staged_rows,
    (SELECT count(*) FROM usable WHERE usable.source_month = raw.source_month) AS feature_rows,
    coalesce(analyst_rows, 0) AS analyst_rows, total_passengers,
    (SELECT sqrt(avg(pow(fare_amt - prediction, 2))) FROM predicted
     WHERE predicted.source_month = raw.source_month) AS model_rmse
FROM (SELECT source_month, count(*) AS raw_rows FROM cab_trips GROUP BY source_month) AS raw
LEFT JOIN (
    SELECT source_month, count(*) AS staged_rows, sum(passenger_count)::BIGINT AS total_passengers,
        count(DISTINCT (pickup_date, time_bin)) AS analyst_rows
    FROM binned GROUP BY source_month
) USING (source_month)
