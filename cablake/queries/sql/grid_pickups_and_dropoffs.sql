SELECT floor(lon * 100)::INTEGER AS cell_x, floor(lat * 100)::INTEGER AS cell_y, time_bin,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS net_inflow, avg(fare_amt) FILTER (isfinite(fare_amt)) AS avg_fare
FROM (
    SELECT start_lon AS lon, start_lat AS lat, time_bin, true AS is_pickup, fare_amt FROM binned
    UNION ALL SELECT end_lon, end_lat, time_bin, false, NULL FROM binned
)
GROUP BY 1, 2, 3
