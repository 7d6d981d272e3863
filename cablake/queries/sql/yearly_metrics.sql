SELECT year(trip_pickup_datetime)::INTEGER AS pickup_year, time_bin, $measures
FROM binned
GROUP BY pickup_year, time_bin
