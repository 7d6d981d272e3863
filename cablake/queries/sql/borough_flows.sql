SELECT source_month, origin.borough AS from_borough, destination.borough AS to_borough,
    count(*) AS trips, avg(fare_amount) FILTER (isfinite(fare_amount)) AS avg_fare,
    avg(trip_distance) FILTER (isfinite(trip_distance)) AS avg_miles,
    count(*) / sum(count(*)) OVER (PARTITION BY source_month, origin.borough) AS origin_share
FROM (SELECT DISTINCT * FROM zone_trips)
LEFT JOIN city_zones AS origin ON origin.zone_id = pickup_zone_id
LEFT JOIN city_zones AS destination ON destination.zone_id = dropoff_zone_id
GROUP BY source_month, origin.borough, destination.borough
