WITH RECURSIVE busy AS (
    SELECT floor(start_lon * 1000)::INTEGER AS cell_x, floor(start_lat * 1000)::INTEGER AS cell_y,
        count(*) AS pickups
    FROM staged
    WHERE NOT (start_lon = 0 AND start_lat = 0)
    GROUP BY 1, 2
    QUALIFY pickups >= 2 AND 20000 * pickups >= sum(pickups) OVER ()
), touching AS (
    SELECT [a.cell_x, a.cell_y] AS cell, [b.cell_x, b.cell_y] AS neighbour
    FROM busy AS a
    JOIN busy AS b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
), labels (cell, region) USING KEY (cell) AS (
    SELECT [cell_x, cell_y], [cell_x, cell_y] FROM busy
    UNION ALL
    SELECT known.cell, min(changed.region)
    FROM labels AS changed
    JOIN touching USING (cell)
    JOIN recurring.labels AS known ON known.cell = neighbour AND changed.region < known.region
    GROUP BY known.cell
)
SELECT cell_x, cell_y, pickups, region[1] AS region_x, region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(pickups) OVER (PARTITION BY region))::BIGINT AS region_pickups
FROM busy JOIN labels ON cell = [cell_x, cell_y]
