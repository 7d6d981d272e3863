-- The columns of a raw row as staging cleans them.
-- NaN is told by its text, as DuckDB may answer isnan from Parquet statistics, which omit NaN.
upper(trim(vendor_name, ' ')) AS vendor_name,
CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime(Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') END AS trip_pickup_datetime,
CASE WHEN regexp_full_match(Trip_Dropoff_DateTime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime(Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') END AS trip_dropoff_datetime,
try_cast(regexp_extract(Passenger_Count::VARCHAR, '\A\s*([+-]?\d+)\s*\z', 1) AS INTEGER)
    AS passenger_count,
CASE WHEN typeof(Trip_Distance) = 'DOUBLE' OR regexp_full_match(
        Trip_Distance::VARCHAR, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    THEN try_cast(Trip_Distance AS FLOAT) END AS trip_distance,
Start_Lon AS start_lon,
Start_Lat AS start_lat,
Rate_Code AS rate_code,
store_and_forward,
End_Lon AS end_lon,
End_Lat AS end_lat,
upper(trim(Payment_Type, ' ')) AS payment_type,
Fare_Amt AS fare_amt,
if(surcharge::VARCHAR NOT LIKE '%nan', surcharge, 0) AS surcharge,
if(mta_tax::VARCHAR NOT LIKE '%nan', mta_tax, 0) AS mta_tax,
if(Tip_Amt::VARCHAR NOT LIKE '%nan', Tip_Amt, 0) AS tip_amt,
if(Tolls_Amt::VARCHAR NOT LIKE '%nan', Tolls_Amt, 0) AS tolls_amt,
Total_Amt AS total_amt
