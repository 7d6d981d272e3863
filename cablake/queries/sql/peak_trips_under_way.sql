WITH pieces AS (
    SELECT service_date, greatest(trip_pickup_datetime, service_date::TIMESTAMP) AS begins,
        least(trip_dropoff_datetime, service_date + INTERVAL 1 DAY) AS ends
    FROM (SELECT *, unnest([pickup_date, pickup_date + 1]) AS service_date FROM binned)
    WHERE trip_duration > 0 AND trip_duration <= 180 AND begins < ends
), instants AS (
    SELECT service_date, instant, count(*) AS under_way
    FROM (SELECT DISTINCT service_date, begins AS instant FROM pieces)
    JOIN pieces USING (service_date)
    WHERE begins <= instant AND instant < ends
    GROUP BY ALL
)
SELECT service_date, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at,
    (SELECT sum(date_diff('second', begins, ends))::BIGINT FROM pieces
     WHERE pieces.service_date = instants.service_date) AS occupied_seconds
FROM instants
GROUP BY service_date
