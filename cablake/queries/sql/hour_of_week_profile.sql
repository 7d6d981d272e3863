SELECT isodow(trip_pickup_datetime)::INTEGER AS weekday,
    hour(trip_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips,
    avg(fare_amt) AS avg_fare, 60 * sum(trip_distance) / sum(trip_duration) AS speed_mph,
    sum(fare_amt) / sum(trip_distance) AS fare_per_mile,
    1.609344 * sum(trip_distance) / sum(haversine_distance) AS detour_ratio
FROM plausible
GROUP BY 1, 2
