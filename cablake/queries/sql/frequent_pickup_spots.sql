SELECT floor(start_lon * 1000)::INTEGER AS cell_x, floor(start_lat * 1000)::INTEGER AS cell_y,
    count(*) AS estimated_pickups, (SELECT count(*) FROM staged) AS all_trips
FROM staged
GROUP BY 1, 2
HAVING 1000 * count(*) > (SELECT count(*) FROM staged)
