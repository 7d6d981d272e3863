SELECT $quote_columns
FROM checked_requests ASOF LEFT JOIN models ON strftime(requested_at, '%Y-%m') > source_month
