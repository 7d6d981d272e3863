-- The four analyst aggregates.
avg(fare_amt) AS avg_fare,
sum(passenger_count)::BIGINT AS total_passengers,
count(*) AS total_trips,
avg(haversine_distance) AS avg_distance
