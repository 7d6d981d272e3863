WITH moments AS (
    SELECT pickup_zone_id, pickup_at, count(*) AS trips,
        pickup_at <= lag(pickup_at) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_at)
            + INTERVAL 30 MINUTE AS continues
    FROM (SELECT DISTINCT * FROM zone_trips)
    WHERE pickup_zone_id IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY pickup_zone_id, pickup_at
)
SELECT pickup_zone_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup,
    sum(trips)::BIGINT AS trips
FROM (
    SELECT *,
        sum(if(continues, 0, 1)) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_at) AS spell
    FROM moments
)
GROUP BY pickup_zone_id, spell
