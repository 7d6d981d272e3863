-- The lowest zone_id that contains each lon and lat of a table called points, by the even-odd rule.
WITH edges AS (
    SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || [ring[1]]) AS b
    FROM city_zones
    WHERE len(ring) >= 3 AND len([p FOR p IN ring IF isfinite(p.lon + p.lat)]) = len(ring)
), contained AS (
    SELECT lon, lat, zone_id
    FROM (SELECT DISTINCT lon, lat FROM points)
    JOIN edges ON least(a.lat, b.lat) <= lat AND lat < greatest(a.lat, b.lat)
    GROUP BY lon, lat, zone_id
    HAVING count(*) FILTER (lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)) % 2 = 1
)
SELECT lon, lat, min(zone_id) AS zone_id FROM contained GROUP BY lon, lat
