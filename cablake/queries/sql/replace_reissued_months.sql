WITH delivered AS (
    SELECT * FROM cab_trips WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
    UNION ALL SELECT * FROM reissued_trips
)
SELECT source_month, pickup_date, time_bin, $measures
FROM (SELECT *, $bin_and_date FROM ($staging))
GROUP BY source_month, pickup_date, time_bin
