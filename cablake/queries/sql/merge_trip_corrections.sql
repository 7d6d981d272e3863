SELECT *, NULL::BIGINT AS correction_id
FROM staged ANTI JOIN corrections_in_force USING (
    source_month, vendor_name, trip_pickup_datetime, start_lon, start_lat, end_lon, end_lat
)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, change_kind) FROM corrections_in_force WHERE change_kind = 'put'
