-- The staged rows of a table called delivered.
SELECT * EXCLUDE (source_month),
    date_diff('second', trip_pickup_datetime, trip_dropoff_datetime) / 60 AS trip_duration,
    $great_circle_km AS haversine_distance,
    source_month
FROM (SELECT $clean_columns, source_month FROM (SELECT DISTINCT * FROM delivered))
WHERE $is_located
