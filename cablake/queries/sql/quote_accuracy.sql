WITH quotes AS (
    SELECT $quote_columns
    FROM checked_requests ASOF LEFT JOIN models ON strftime(requested_at, '%Y-%m') > source_month
), rides AS (
    SELECT request_id, fare_amt FROM ($matches) WHERE isfinite(fare_amt)
)
SELECT model_month, count(*) AS quotes, count(fare_amt) AS rides,
    avg(predicted_fare - fare_amt) AS mean_error, avg(abs(predicted_fare - fare_amt)) AS mae,
    avg((abs(predicted_fare - fare_amt) <= 0.2 * fare_amt)::INTEGER) AS close_share
FROM quotes LEFT JOIN rides USING (request_id)
WHERE status = 'priced'
GROUP BY model_month
