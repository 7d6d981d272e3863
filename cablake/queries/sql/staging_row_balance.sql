SELECT source_month, sum(copies)::BIGINT AS raw_rows,
    (sum(copies) - count(*))::BIGINT AS repeated_rows,
    count(*) FILTER (is_staged IS NOT TRUE) AS bad_coordinate_rows,
    count(*) FILTER (is_staged) AS staged_rows,
    count(*) FILTER (is_staged AND is_complete IS NOT TRUE) AS filled_rows,
    count(*) FILTER (is_staged AND (has_pickup AND trip_pickup_datetime IS NULL
        OR has_dropoff AND trip_dropoff_datetime IS NULL)) AS lost_time_rows
FROM (
    SELECT source_month, copies,
        $is_located AS is_staged,
        NOT (isnan(surcharge) OR isnan(mta_tax) OR isnan(Tip_Amt) OR isnan(Tolls_Amt))
            AS is_complete,
        Trip_Pickup_DateTime IS NOT NULL AS has_pickup,
        Trip_Dropoff_DateTime IS NOT NULL AS has_dropoff,
        $clean_columns
    FROM (SELECT *, count(*) AS copies FROM cab_trips GROUP BY ALL)
)
GROUP BY source_month
