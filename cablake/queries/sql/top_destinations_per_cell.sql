SELECT from_x, from_y,
    row_number() OVER (PARTITION BY from_x, from_y ORDER BY trips DESC, to_x, to_y)::INTEGER
        AS route_rank,
    to_x, to_y, trips, trips / sum(trips) OVER (PARTITION BY from_x, from_y) AS trip_share,
    avg_fare, avg_duration
FROM (
    SELECT floor(start_lon * 100)::INTEGER AS from_x, floor(start_lat * 100)::INTEGER AS from_y,
        floor(end_lon * 100)::INTEGER AS to_x, floor(end_lat * 100)::INTEGER AS to_y,
        count(*) AS trips, avg(fare_amt) AS avg_fare, avg(trip_duration) AS avg_duration
    FROM plausible GROUP BY ALL
)
QUALIFY route_rank <= 5
