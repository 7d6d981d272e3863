WITH points AS (SELECT start_lon AS lon, start_lat AS lat FROM staged)
SELECT zone_id, zone_name, borough, $measures
FROM staged
LEFT JOIN ($zones_of_points) ON lon = start_lon AND lat = start_lat
LEFT JOIN city_zones USING (zone_id)
GROUP BY zone_id, zone_name, borough
