SELECT pickup_month, source_month,
    date_diff('month', (pickup_month || '-01')::DATE, (source_month || '-01')::DATE)::INTEGER
        AS months_late,
    trips,
    sum(trips) OVER (PARTITION BY pickup_month ORDER BY source_month)
        / sum(trips) OVER (PARTITION BY pickup_month) AS share_arrived
FROM (
    SELECT strftime(trip_pickup_datetime, '%Y-%m') AS pickup_month, source_month, count(*) AS trips
    FROM staged WHERE trip_pickup_datetime IS NOT NULL GROUP BY ALL
)
