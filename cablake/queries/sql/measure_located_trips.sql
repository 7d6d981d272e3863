SELECT source_month, start_lon, start_lat, end_lon, end_lat,
    $great_circle_km AS haversine_distance
FROM (SELECT source_month, $clean_columns FROM cab_trips)
WHERE $is_located
