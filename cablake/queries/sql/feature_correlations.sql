SELECT population, pair[1] AS column_a, pair[2] AS column_b, trips,
    if(isfinite(pair[3]), pair[3], NULL) AS correlation
FROM (
    SELECT population, count(fare_amt) AS trips, unnest([
        ('fare_amt', 'haversine_distance', corr(fare_amt, haversine_distance)),
        ('fare_amt', 'trip_distance', corr(fare_amt, trip_distance)),
        ('fare_amt', 'trip_duration', corr(fare_amt, trip_duration)),
        ('haversine_distance', 'trip_distance', corr(haversine_distance, trip_distance)),
        ('haversine_distance', 'trip_duration', corr(haversine_distance, trip_duration)),
        ('trip_distance', 'trip_duration', corr(trip_distance, trip_duration))
    ]) AS pair
    FROM (SELECT unnest(['usable', 'plausible']) AS population)
    LEFT JOIN (
        SELECT 'usable' AS population, * FROM usable UNION ALL SELECT 'plausible', * FROM plausible
    ) USING (population)
    GROUP BY population
)
