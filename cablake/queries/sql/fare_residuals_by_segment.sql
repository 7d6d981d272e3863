SELECT vendor_name, time_bin, count(*) AS trips, avg(fare_amt) AS avg_fare,
    avg(prediction) AS avg_predicted, avg(abs(fare_amt - prediction)) AS mae,
    sqrt(avg(pow(fare_amt - prediction, 2))) AS rmse
FROM predicted
GROUP BY vendor_name, time_bin
