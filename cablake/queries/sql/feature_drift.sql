WITH finite AS (
    SELECT (source_month || '-01')::DATE AS first_day, measure, value::DOUBLE AS value
    FROM staged
    UNPIVOT (value FOR measure IN (fare_amt, trip_distance, trip_duration, haversine_distance))
    WHERE isfinite(value)
), shares AS (
    SELECT first_day, measure,
        count(*) FILTER (is_own) OVER whole AS value_count,
        count(*) FILTER (NOT is_own) OVER whole AS previous_count,
        count(*) FILTER (is_own) OVER below / value_count
            - count(*) FILTER (NOT is_own) OVER below / previous_count AS gap
    FROM (
        SELECT *, true AS is_own FROM finite
        UNION ALL SELECT first_day + INTERVAL 1 MONTH, measure, value, false FROM finite
    )
    WINDOW whole AS (PARTITION BY first_day, measure),
        below AS (PARTITION BY first_day, measure ORDER BY value)
)
SELECT strftime(first_day, '%Y-%m') AS source_month, measure, value_count, previous_count,
    max(abs(gap)) AS drift
FROM shares
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
