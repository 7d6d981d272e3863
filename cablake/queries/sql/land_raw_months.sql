SELECT * FROM cab_trips
