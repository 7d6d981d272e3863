WITH points AS (
    SELECT unnest([start_lon, start_lat, end_lon, end_lat]) AS lon,
        unnest([start_lat, start_lon, end_lat, end_lon]) AS lat
    FROM staged
), placed AS (
    $zones_of_points
), flagged AS (
    SELECT *,
        EXISTS (FROM placed WHERE lon = start_lat AND lat = start_lon)
            AND NOT EXISTS (FROM placed WHERE lon = start_lon AND lat = start_lat) AS start_swapped,
        EXISTS (FROM placed WHERE lon = end_lat AND lat = end_lon)
            AND NOT EXISTS (FROM placed WHERE lon = end_lon AND lat = end_lat) AS end_swapped
    FROM staged
), repaired AS (
    SELECT * REPLACE (
        if(start_swapped, start_lat, start_lon) AS start_lon,
        if(start_swapped, start_lon, start_lat) AS start_lat,
        if(end_swapped, end_lat, end_lon) AS end_lon,
        if(end_swapped, end_lon, end_lat) AS end_lat
    )
    FROM flagged WHERE start_swapped OR end_swapped
)
SELECT source_month, vendor_name, trip_pickup_datetime, start_lon, start_lat, end_lon, end_lat,
    start_swapped, end_swapped, haversine_distance AS recorded_km, $great_circle_km AS repaired_km
FROM repaired
