WITH nearest AS (
    SELECT start_lon, start_lat, stand_id,
        1000 * 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat - start_lat) / 2), 2) + cos(radians(start_lat))
            * cos(radians(lat)) * pow(sin(radians(lon - start_lon) / 2), 2)
        ))) AS metres
    FROM (SELECT DISTINCT start_lon, start_lat FROM staged)
    JOIN cab_stands ON lat BETWEEN start_lat - 0.003 AND start_lat + 0.003
    WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND metres <= 250
    QUALIFY row_number() OVER (PARTITION BY start_lon, start_lat ORDER BY metres, stand_id) = 1
)
SELECT stand_id, stand_name, count(metres) AS pickups, count(DISTINCT pickup_date) AS active_days,
    avg(metres) AS avg_metres, avg(fare_amt) FILTER (isfinite(fare_amt)) AS avg_fare
FROM binned JOIN nearest USING (start_lon, start_lat) RIGHT JOIN cab_stands USING (stand_id)
GROUP BY stand_id, stand_name
