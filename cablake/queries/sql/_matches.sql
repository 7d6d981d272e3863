-- Each request with the trips that fit it counted, and the first of them.
WITH fitting AS (
    SELECT request_id, trip_pickup_datetime, fare_amt,
        count(*) OVER (PARTITION BY request_id) AS candidates
    FROM checked_requests AS r
    JOIN staged AS t
        ON trip_pickup_datetime BETWEEN requested_at AND requested_at + INTERVAL 15 MINUTE
    WHERE is_located
        AND 0.1 >= 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(t.start_lat - r.start_lat) / 2), 2) + cos(radians(r.start_lat))
            * cos(radians(t.start_lat)) * pow(sin(radians(t.start_lon - r.start_lon) / 2), 2)
        )))
        AND 0.1 >= 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(t.end_lat - r.end_lat) / 2), 2) + cos(radians(r.end_lat))
            * cos(radians(t.end_lat)) * pow(sin(radians(t.end_lon - r.end_lon) / 2), 2)
        )))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id ORDER BY trip_pickup_datetime, fare_amt NULLS LAST
    )
)
SELECT request_id, coalesce(candidates, 0) AS candidates, trip_pickup_datetime, fare_amt,
    date_diff('microsecond', requested_at, trip_pickup_datetime) / 1e6 AS wait_seconds
FROM checked_requests LEFT JOIN fitting USING (request_id)
