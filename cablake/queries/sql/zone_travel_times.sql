WITH RECURSIVE rides AS (
    SELECT pickup_zone_id AS origin, dropoff_zone_id AS destination,
        date_diff('microsecond', pickup_at, dropoff_at) // 1000000 AS seconds
    FROM (SELECT DISTINCT * FROM zone_trips)
), links AS (
    SELECT origin, destination, quantile_disc(seconds, 0.5) AS seconds
    FROM rides
    WHERE origin <> destination AND seconds BETWEEN 60 AND 10800
        AND origin IN (SELECT zone_id FROM city_zones WHERE ring IS NOT NULL)
        AND destination IN (SELECT zone_id FROM city_zones WHERE ring IS NOT NULL)
    GROUP BY origin, destination
), chains (origin, destination, seconds_and_legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, [seconds, 1] FROM links
    UNION ALL
    SELECT origin, destination, offered
    FROM (
        SELECT chains.origin, links.destination,
            min([seconds_and_legs[1] + seconds, seconds_and_legs[2] + 1]) AS offered
        FROM chains JOIN links ON links.origin = chains.destination
        GROUP BY ALL
    )
    LEFT JOIN recurring.chains USING (origin, destination)
    WHERE origin <> destination AND (offered < seconds_and_legs) IS NOT FALSE
)
SELECT origin AS from_zone_id, destination AS to_zone_id, seconds_and_legs[1] AS best_seconds,
    seconds_and_legs[2]::INTEGER AS legs, seconds AS direct_seconds
FROM chains LEFT JOIN links USING (origin, destination)
