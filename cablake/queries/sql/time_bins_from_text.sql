SELECT source_month, pickup_text, pickup::DATE AS pickup_date,
    CASE
        WHEN hour(pickup) BETWEEN 5 AND 11 THEN 'morning'
        WHEN hour(pickup) BETWEEN 12 AND 17 THEN 'afternoon'
        WHEN hour(pickup) BETWEEN 18 AND 22 THEN 'evening'
        ELSE 'night'
    END AS time_bin
FROM (
    SELECT source_month, Trip_Pickup_DateTime AS pickup_text, trim(pickup_text, ' ') AS bare,
        CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN try_strptime(left(replace(bare, 'T', ' ') || ' 00:00:00', 19), '%Y-%m-%d %H:%M:%S')
        END AS pickup
    FROM cab_trips
)
