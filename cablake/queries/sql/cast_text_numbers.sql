SELECT source_month, pickup_text, passenger_text, distance_text, passenger_count, trip_distance
FROM (
    SELECT source_month, Trip_Pickup_DateTime AS pickup_text, Passenger_Count AS passenger_text,
        Trip_Distance AS distance_text, $clean_columns
    FROM text_trips
)
