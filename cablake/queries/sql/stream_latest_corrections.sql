SELECT source_month, vendor_name, trip_pickup_datetime, start_lon, start_lat, end_lon, end_lat,
    correction_id, issued_at, change_kind, fare_amt, total_amt
FROM corrections_in_force
