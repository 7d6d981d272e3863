SELECT * EXCLUDE (fault, copies), fault.name AS bad_column,
    CASE WHEN fault.value IS NULL THEN 'missing' WHEN isnan(fault.value) THEN 'nan'
        ELSE 'out_of_range' END AS reason,
    copies
FROM (
    SELECT *,
        CASE
            WHEN (abs(Start_Lon) <= 180) IS NOT TRUE THEN {name: 'Start_Lon', value: Start_Lon}
            WHEN (abs(Start_Lat) <= 90) IS NOT TRUE THEN {name: 'Start_Lat', value: Start_Lat}
            WHEN (abs(End_Lon) <= 180) IS NOT TRUE THEN {name: 'End_Lon', value: End_Lon}
            WHEN (abs(End_Lat) <= 90) IS NOT TRUE THEN {name: 'End_Lat', value: End_Lat}
        END AS fault
    FROM (SELECT *, count(*) AS copies FROM cab_trips GROUP BY ALL)
)
WHERE fault IS NOT NULL
