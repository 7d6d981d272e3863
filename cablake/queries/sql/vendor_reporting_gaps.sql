SELECT vendor_name,
    row_number() OVER (PARTITION BY vendor_name ORDER BY gap_seconds DESC, gap_start)::INTEGER
        AS gap_rank,
    gap_start, gap_end, gap_seconds
FROM (
    SELECT vendor_name, gap_end,
        lag(gap_end) OVER (PARTITION BY vendor_name ORDER BY gap_end) AS gap_start,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (
        SELECT DISTINCT vendor_name, trip_pickup_datetime AS gap_end FROM staged
        WHERE vendor_name IS NOT NULL AND strftime(trip_pickup_datetime, '%Y-%m') = source_month
    )
)
WHERE gap_start IS NOT NULL
QUALIFY gap_rank <= 10
