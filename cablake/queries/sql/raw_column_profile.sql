WITH cells AS (
    SELECT *, column_name IN (
        'vendor_name', 'Trip_Pickup_DateTime', 'Trip_Dropoff_DateTime', 'Payment_Type'
    ) AS is_text, if(is_text, NULL, try_cast(written AS DOUBLE)) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cab_trips)
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
)
SELECT source_month, column_name, count(*) AS row_count,
    count(*) - count(written) AS null_count, count(*) FILTER (isnan(number)) AS nan_count,
    count(DISTINCT if(number = 0, '0', written)) FILTER (isnan(number) IS NOT TRUE)
        AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    (max(length(written)) FILTER (is_text))::INTEGER AS max_length
FROM cells
GROUP BY source_month, column_name
