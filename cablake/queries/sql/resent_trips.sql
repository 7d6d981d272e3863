SELECT vendor_name, start_lon, start_lat, end_lon, end_lat, trip_pickup_datetime,
    lag(trip_pickup_datetime) OVER (
        PARTITION BY vendor_name, start_lon, start_lat, end_lon, end_lat
        ORDER BY trip_pickup_datetime
    ) AS previous_pickup,
    date_diff('second', previous_pickup, trip_pickup_datetime) AS gap_seconds, count(*) AS trips
FROM staged
WHERE vendor_name IS NOT NULL AND trip_pickup_datetime IS NOT NULL
    AND NOT (start_lon = 0 AND start_lat = 0)
GROUP BY vendor_name, start_lon, start_lat, end_lon, end_lat, trip_pickup_datetime
QUALIFY gap_seconds BETWEEN 1 AND 60
