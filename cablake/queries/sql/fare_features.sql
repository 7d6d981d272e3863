SELECT source_month, trip_distance::DOUBLE AS trip_distance, trip_duration, haversine_distance,
    fare_amt
FROM usable
