SELECT * REPLACE (
    try_cast(Passenger_Count AS INTEGER) AS Passenger_Count, Trip_Distance::FLOAT AS Trip_Distance
)
FROM cab_trips
