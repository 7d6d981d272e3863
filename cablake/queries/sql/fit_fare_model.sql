SELECT source_month,
    (SELECT count(*) FROM usable WHERE usable.source_month = months.source_month) AS training_rows,
    intercept, coef_distance, coef_duration, coef_haversine,
    (SELECT sqrt(avg(pow(fare_amt - prediction, 2))) FROM predicted
     WHERE predicted.source_month = months.source_month) AS rmse
FROM (SELECT DISTINCT source_month FROM staged) AS months
LEFT JOIN models USING (source_month)
