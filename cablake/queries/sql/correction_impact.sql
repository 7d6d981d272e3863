WITH effects AS (
    SELECT source_month, vendor_name, change_kind, count(old.source_month) AS stored_trips,
        if(change_kind = 'put' AND isfinite(new.total_amt), new.total_amt, 0)
            - coalesce(sum(old.total_amt) FILTER (isfinite(old.total_amt)), 0) AS gain
    FROM corrections_in_force AS new
    LEFT JOIN staged AS old USING (
        source_month, vendor_name, trip_pickup_datetime, start_lon, start_lat, end_lon, end_lat
    )
    GROUP BY correction_id, source_month, vendor_name, change_kind, new.total_amt
)
SELECT source_month, vendor_name,
    count(*) FILTER (change_kind = 'put' AND stored_trips > 0) AS amendments,
    count(*) FILTER (change_kind = 'put' AND stored_trips = 0) AS additions,
    count(*) FILTER (change_kind = 'void' AND stored_trips > 0) AS removals,
    count(*) FILTER (change_kind = 'void' AND stored_trips = 0) AS idle_voids,
    (amendments + additions - sum(stored_trips))::BIGINT AS trips_change,
    sum(gain) AS takings_change
FROM effects
GROUP BY source_month, vendor_name
