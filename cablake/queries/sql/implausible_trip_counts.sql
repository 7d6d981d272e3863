SELECT source_month, vendor_name, count(*) AS trips,
    count(*) FILTER (fare_ok IS NOT TRUE) AS bad_fare,
    count(*) FILTER (distance_ok IS NOT TRUE) AS bad_distance,
    count(*) FILTER (duration_ok IS NOT TRUE) AS bad_duration,
    count(*) FILTER (haversine_ok IS NOT TRUE) AS bad_haversine,
    count(*) FILTER (fare_ok AND distance_ok AND duration_ok AND haversine_ok) AS plausible_trips,
    count(*) FILTER (start_lon = 0 AND start_lat = 0 OR end_lon = 0 AND end_lat = 0) AS no_position
FROM (
    SELECT *, fare_amt > 0 AND fare_amt <= 500 AS fare_ok,
        trip_distance > 0 AND trip_distance <= 100 AS distance_ok,
        trip_duration > 0 AND trip_duration <= 180 AS duration_ok,
        haversine_distance > 0 AND haversine_distance <= 100 AS haversine_ok
    FROM staged
)
GROUP BY source_month, vendor_name
