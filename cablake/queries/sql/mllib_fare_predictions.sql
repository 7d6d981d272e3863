WITH training AS (
    SELECT * REPLACE ('all' AS source_month), source_month AS own_month FROM usable
)
SELECT own_month AS source_month,
    intercept + coef_distance * trip_distance + coef_duration * trip_duration
        + coef_haversine * haversine_distance AS predicted_fare,
    trip_distance::DOUBLE AS trip_distance, trip_duration, haversine_distance, fare_amt
FROM training JOIN ($least_squares) USING (source_month)
