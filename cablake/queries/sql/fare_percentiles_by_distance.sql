SELECT mile_band, time_bin, trips,
    fares[(10 * trips + 99) // 100] AS fare_p10, fares[(50 * trips + 99) // 100] AS fare_p50,
    fares[(90 * trips + 99) // 100] AS fare_p90, fares[(99 * trips + 99) // 100] AS fare_p99,
    durations[(50 * trips + 99) // 100] AS duration_p50
FROM (
    SELECT floor(trip_distance)::INTEGER AS mile_band, time_bin, count(*) AS trips,
        list(fare_amt ORDER BY fare_amt) AS fares,
        list(trip_duration ORDER BY trip_duration) AS durations
    FROM plausible GROUP BY 1, 2
)
