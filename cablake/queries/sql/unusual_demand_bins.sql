SELECT pickup_date, time_bin, count(source_month) AS trips,
    median(count(source_month)) OVER (PARTITION BY isodow(pickup_date), time_bin) AS usual_trips,
    CASE WHEN trips >= 2 * usual_trips THEN 'high' WHEN trips <= usual_trips / 2 THEN 'low' END
        AS direction
FROM (
    SELECT *, unnest(['morning', 'afternoon', 'evening', 'night']) AS time_bin FROM delivered_dates
)
LEFT JOIN binned USING (pickup_date, time_bin)
GROUP BY pickup_date, time_bin
QUALIFY usual_trips > 0 AND direction IS NOT NULL
