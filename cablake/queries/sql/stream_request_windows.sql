SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    floor(start_lon * 100)::INTEGER AS cell_x, floor(start_lat * 100)::INTEGER AS cell_y,
    count(*) AS requests
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM checked_requests
)
WHERE received_at <= requested_at + INTERVAL 10 MINUTE
    AND abs(start_lon::VARCHAR::DOUBLE) <= 180 AND abs(start_lat::VARCHAR::DOUBLE) <= 90
GROUP BY ALL
