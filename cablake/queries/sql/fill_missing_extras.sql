SELECT * REPLACE (
    if(surcharge::VARCHAR NOT LIKE '%nan', surcharge, 0) AS surcharge,
    if(mta_tax::VARCHAR NOT LIKE '%nan', mta_tax, 0) AS mta_tax,
    if(Tip_Amt::VARCHAR NOT LIKE '%nan', Tip_Amt, 0) AS Tip_Amt,
    if(Tolls_Amt::VARCHAR NOT LIKE '%nan', Tolls_Amt, 0) AS Tolls_Amt
)
FROM cab_trips
