SELECT DISTINCT * FROM cab_trips
