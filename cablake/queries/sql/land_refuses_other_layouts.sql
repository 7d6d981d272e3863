SELECT delivery, source_month, count(*) AS offered_rows, delivery = 'cab_trips' AS accepted,
    if(delivery = 'cab_trips', count(*), 0) AS landed_rows
FROM (
    SELECT 'cab_trips' AS delivery, source_month FROM cab_trips
    UNION ALL SELECT 'text_trips', source_month FROM text_trips
    UNION ALL SELECT 'zone_trips', source_month FROM zone_trips
)
GROUP BY delivery, source_month
