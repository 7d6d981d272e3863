SELECT train_month, test_month, count(*) AS test_rows, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae,
    if(min(fare_amt) < max(fare_amt), 1 - avg(error * error) / var_pop(fare_amt), NULL) AS r2,
    sqrt(avg(pow(fare_amt - mean_fare, 2))) AS baseline_rmse
FROM (
    SELECT models.source_month AS train_month, usable.source_month AS test_month,
        fare_amt, mean_fare,
        intercept + coef_distance * trip_distance + coef_duration * trip_duration
            + coef_haversine * haversine_distance - fare_amt AS error
    FROM models JOIN usable ON usable.source_month
        = strftime((models.source_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m')
)
GROUP BY train_month, test_month
