SELECT * REPLACE (
    upper(trim(vendor_name, ' ')) AS vendor_name, upper(trim(Payment_Type, ' ')) AS Payment_Type
)
FROM cab_trips
