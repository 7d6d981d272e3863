SELECT source_month, payment_type, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS trip_share,
    sum(fare_amt) AS fare_sum, sum(tip_amt) AS tip_sum, tip_sum / fare_sum AS tip_rate,
    avg((tip_amt > 0)::INTEGER) AS tipped_share
FROM staged
WHERE isfinite(fare_amt) AND fare_amt > 0 AND isfinite(tip_amt)
GROUP BY source_month, payment_type
