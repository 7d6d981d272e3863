WITH trips AS (
    SELECT source_month, date_trunc('month', pickup_date) AS first_day, ln(fare_amt) AS log_fare,
        floor(trip_distance * 2) AS half_miles, floor(trip_duration / 5) AS five_minutes
    FROM plausible
    WHERE strftime(pickup_date, '%Y-%m') = source_month
), month_before AS (
    SELECT first_day + INTERVAL 1 MONTH AS first_day, half_miles, five_minutes,
        avg(log_fare) AS usual_log_fare
    FROM trips GROUP BY ALL
)
SELECT source_month, count(*) AS compared_trips, exp(avg(log_fare - usual_log_fare)) AS price_ratio,
    abs(price_ratio - 1) > 0.03 AS is_tariff_change
FROM trips JOIN month_before USING (first_day, half_miles, five_minutes)
GROUP BY source_month
