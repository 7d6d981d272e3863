WITH points AS (
    SELECT unnest([start_lon, end_lon]) AS lon, unnest([start_lat, end_lat]) AS lat FROM staged
), placed AS ($zones_of_points)
SELECT vendor_name AS vendor_code, trip_pickup_datetime AS pickup_at,
    trip_dropoff_datetime AS dropoff_at, passenger_count::BIGINT AS passenger_count,
    trip_distance::DOUBLE AS trip_distance,
    origin.zone_id AS pickup_zone_id, destination.zone_id AS dropoff_zone_id,
    list_position(['CREDIT', 'CASH', 'NO CHARGE', 'DISPUTE', 'CHÈQUE'], payment_type)
        AS payment_code,
    fare_amt AS fare_amount, surcharge, mta_tax, tip_amt AS tip_amount, tolls_amt AS tolls_amount,
    total_amt AS total_amount, source_month
FROM staged
LEFT JOIN placed AS origin ON origin.lon = start_lon AND origin.lat = start_lat
LEFT JOIN placed AS destination ON destination.lon = end_lon AND destination.lat = end_lat
