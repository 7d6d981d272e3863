SELECT source_month, trip_pickup_datetime, trip_dropoff_datetime,
    date_diff('second', trip_pickup_datetime, trip_dropoff_datetime) / 60 AS trip_duration
FROM (SELECT source_month, $clean_columns FROM cab_trips)
