WITH stored AS (
    SELECT table_name AS delivery, column_name, ordinal_position::INTEGER AS place,
        CASE data_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
        END AS kind
    FROM information_schema.columns
    WHERE table_name IN ('cab_trips', 'text_trips', 'zone_trips') AND column_name <> 'source_month'
), agreed AS (
    SELECT unnest(['cab_trips', 'text_trips', 'zone_trips']) AS delivery, column_name, place, kind
    FROM stored WHERE stored.delivery = 'cab_trips'
)
SELECT delivery, column_name,
    CASE
        WHEN stored.kind IS NULL THEN 'missing' WHEN agreed.kind IS NULL THEN 'extra'
        WHEN agreed.kind <> stored.kind THEN 'retyped'
        WHEN agreed.place <> stored.place THEN 'moved'
    END AS problem,
    agreed.kind AS expected_type, stored.kind AS found_type,
    agreed.place AS expected_position, stored.place AS found_position
FROM agreed FULL JOIN stored USING (delivery, column_name)
WHERE problem IS NOT NULL
