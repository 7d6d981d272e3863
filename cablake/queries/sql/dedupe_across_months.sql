SELECT * EXCLUDE (source_month), min(source_month) AS source_month,
    max(source_month) AS last_month, count(*) AS copies
FROM staged
GROUP BY ALL
