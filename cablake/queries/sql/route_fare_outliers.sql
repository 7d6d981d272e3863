SELECT pickup_zone_id, dropoff_zone_id, vendor_code, pickup_at, fare_amount,
    quantile_disc(fare_amount, 0.5) OVER route AS median_fare, count(*) OVER route AS route_trips
FROM (SELECT DISTINCT * FROM zone_trips)
WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY pickup_zone_id, dropoff_zone_id)
QUALIFY fare_amount > 2 * median_fare
