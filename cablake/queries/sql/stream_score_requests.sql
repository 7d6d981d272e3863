SELECT $quote_columns
FROM checked_requests
LEFT JOIN (SELECT * FROM models ORDER BY source_month DESC LIMIT 1) ON true
