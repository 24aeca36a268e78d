WITH RECURSIVE cells AS (
    SELECT floor(latitude * 500)::INTEGER AS cell_y, floor(longitude * 500)::INTEGER AS cell_x, count(*) AS n
    FROM located_incidents
    WHERE is_index
    GROUP BY ALL
),
dense AS (SELECT * FROM cells QUALIFY 2 * n * count(*) OVER () >= 3 * sum(n) OVER ()),
-- Every cell passes the least cell that it has heard of on to its neighbours, until nothing changes.
regions(cell_y, cell_x, least_cell) USING KEY (cell_y, cell_x) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION ALL
    SELECT known.cell_y, known.cell_x, min(news.least_cell)
    FROM (SELECT *, unnest(range(9)) AS side FROM regions) news JOIN recurring.regions known
        ON known.cell_y = news.cell_y + side // 3 - 1 AND known.cell_x = news.cell_x + side % 3 - 1
    WHERE news.least_cell < known.least_cell
    GROUP BY known.cell_y, known.cell_x
)
SELECT cell_y, cell_x, n AS incidents, least_cell[1] AS region_y, least_cell[2] AS region_x,
    count(*) OVER region AS region_cells, sum(n) OVER region::BIGINT AS region_incidents
FROM dense JOIN regions USING (cell_y, cell_x)
WINDOW region AS (PARTITION BY least_cell)
