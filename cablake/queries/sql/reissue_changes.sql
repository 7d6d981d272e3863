WITH replaced AS (
    SELECT * FROM cab_trips WHERE source_month IN (SELECT source_month FROM reissued_trips)
)
SELECT source_month, upper(trim(vendor_name, ' ')) AS vendor_name,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'added') AS added_rows
FROM (
    SELECT *, 'kept' AS fate FROM (FROM replaced INTERSECT ALL FROM reissued_trips)
    UNION ALL SELECT *, 'removed' FROM (FROM replaced EXCEPT ALL FROM reissued_trips)
    UNION ALL SELECT *, 'added' FROM (FROM reissued_trips EXCEPT ALL FROM replaced)
)
GROUP BY 1, 2
