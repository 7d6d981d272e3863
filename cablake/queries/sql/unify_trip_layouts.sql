SELECT delivery, source_month, vendor_name, trip_pickup_datetime AS pickup_at,
    trip_dropoff_datetime AS dropoff_at, passenger_count, trip_distance, payment_type,
    fare_amt, tip_amt, total_amt
FROM (
    SELECT 'cab_trips' AS delivery, source_month, $clean_columns
    FROM (SELECT DISTINCT * FROM cab_trips)
    UNION ALL
    SELECT 'text_trips', source_month, $clean_columns FROM (SELECT DISTINCT * FROM text_trips)
)
UNION ALL
SELECT 'zone_trips', source_month, upper(trim(vendor_code, ' ')), pickup_at, dropoff_at,
    try_cast(passenger_count AS INTEGER), trip_distance::FLOAT,
    CASE payment_code
        WHEN 1 THEN 'CREDIT' WHEN 2 THEN 'CASH' WHEN 3 THEN 'NO CHARGE'
        WHEN 4 THEN 'DISPUTE' WHEN 5 THEN 'CHÈQUE'
    END,
    fare_amount, if(NOT isnan(tip_amount), tip_amount, 0), total_amount
FROM (SELECT DISTINCT * FROM zone_trips)
