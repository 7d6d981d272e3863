SELECT pickup_date,
    rank() OVER (PARTITION BY pickup_date ORDER BY fare_amt DESC)::INTEGER AS fare_rank,
    vendor_name, trip_pickup_datetime, trip_distance, trip_duration, fare_amt
FROM binned
WHERE pickup_date IS NOT NULL AND isfinite(fare_amt)
QUALIFY fare_rank <= 3
