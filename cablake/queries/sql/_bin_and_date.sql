-- The time of day and date of a staged trip.
CASE
    WHEN hour(trip_pickup_datetime) BETWEEN 5 AND 11 THEN 'morning'
    WHEN hour(trip_pickup_datetime) BETWEEN 12 AND 17 THEN 'afternoon'
    WHEN hour(trip_pickup_datetime) BETWEEN 18 AND 22 THEN 'evening'
    ELSE 'night'
END AS time_bin,
trip_pickup_datetime::DATE AS pickup_date
