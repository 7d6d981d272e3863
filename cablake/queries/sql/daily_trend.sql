SELECT *, avg(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS trips_7d_avg,
    trips / nullif(lag(trips, 7) OVER (ORDER BY pickup_date), 0) AS week_ratio,
    sum(fare_sum) OVER (PARTITION BY year(pickup_date) ORDER BY pickup_date) AS fare_year_to_date
FROM (
    SELECT pickup_date, count(source_month) AS trips,
        coalesce(sum(fare_amt) FILTER (isfinite(fare_amt)), 0) AS fare_sum
    FROM delivered_dates LEFT JOIN binned USING (pickup_date)
    GROUP BY pickup_date
)
