SELECT source_month, vendor_name, trip_pickup_datetime, list_sum(cents[:5])::BIGINT AS parts_cents,
    cents[6] AS total_cents, total_cents - parts_cents AS difference_cents
FROM (
    SELECT *, [
        (amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT
        FOR amount IN [fare_amt, surcharge, mta_tax, tip_amt, tolls_amt, total_amt]
        IF abs(amount) <= 1e9
    ] AS cents
    FROM staged
)
WHERE len(cents) = 6 AND difference_cents <> 0
