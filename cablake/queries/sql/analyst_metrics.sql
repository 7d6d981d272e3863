SELECT source_month, pickup_date, time_bin, $measures,
    row_number() OVER (
        PARTITION BY source_month
        ORDER BY pickup_date NULLS FIRST,
            list_position(['morning', 'afternoon', 'evening', 'night'], time_bin)
    )::INTEGER AS row_order
FROM binned
GROUP BY source_month, pickup_date, time_bin
