SELECT grain, period_start, grouping(vendor_name) = 1 AS all_vendors, vendor_name, $measures
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([
            pickup_date, date_trunc('month', pickup_date), date_trunc('year', pickup_date), NULL
        ])::DATE AS period_start
    FROM binned WHERE pickup_date IS NOT NULL
)
GROUP BY grain, period_start, ROLLUP (vendor_name)
