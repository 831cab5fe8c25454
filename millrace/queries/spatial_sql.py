"""DuckDB reference SQL for the spatial snapshot queries."""

_BOUNDING_BOXES_CTE = """
counting AS (
    FROM bodies
    WHERE isfinite(mass) AND mass >= 0 AND isfinite(x) AND isfinite(y)
      AND isfinite(xspeed) AND isfinite(yspeed)),
boxes AS (
    SELECT snapshot_id, count(*) AS n_bodies, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y,
           max(y) AS max_y, max_x - min_x AS width, max_y - min_y AS height,
           greatest(width, height) AS size, min_x + width / 2 AS centre_x,
           min_y + height / 2 AS centre_y
    FROM counting GROUP BY 1)
"""

_CELL_ASSIGNMENTS_CTE = f"""{_BOUNDING_BOXES_CTE},
placed AS (
    SELECT *, size / (1 << depth) AS side,
           if(size = 0, 0, least(floor((x - min_x) / side), (1 << depth) - 1))::INT AS cell_x,
           if(size = 0, 0, least(floor((y - min_y) / side), (1 << depth) - 1))::INT AS cell_y
    FROM (SELECT *, unnest(range(9))::INT AS depth FROM counting JOIN boxes USING (snapshot_id)))
"""

_OUTLIER_FLAGS_CTE = f"""{_CELL_ASSIGNMENTS_CTE},
weighed AS (
    SELECT *, sum(mass) OVER snapshot AS total, x - sum(mass * x) OVER snapshot / total AS dx,
           y - sum(mass * y) OVER snapshot / total AS dy, sqrt(dx * dx + dy * dy) AS d
    FROM placed WHERE depth = 3 WINDOW snapshot AS (PARTITION BY snapshot_id)),
judged AS (
    SELECT *, total > 0 AND size > 0 AND (cell_x IN (0, 7) OR cell_y IN (0, 7)) AND d > 0.5 * size
              AND (dx * xspeed + dy * yspeed) / d > 2 * sqrt(200 * total / d) AS outlier
    FROM weighed)
"""

BOUNDING_BOXES = f"WITH {_BOUNDING_BOXES_CTE} SELECT * FROM boxes"

QUADTREE_CELLS = f"""
WITH {_CELL_ASSIGNMENTS_CTE},
filled AS (
    SELECT snapshot_id, depth, cell_x, cell_y, count(*) AS n, sum(mass) AS m,
           sum(mass * x) AS mx, sum(mass * y) AS my
    FROM placed GROUP BY ALL),
cells AS (
    SELECT snapshot_id, depth::INT AS depth, (i >> depth)::INT AS cell_x,
           (i % (1 << depth))::INT AS cell_y
    FROM (SELECT *, unnest(range(1 << (2 * depth))) AS i
          FROM (SELECT snapshot_id, unnest(range(4)) AS depth FROM boxes))
    UNION ALL
    SELECT snapshot_id, depth + 1, 2 * cell_x + unnest([0, 0, 1, 1]),
           2 * cell_y + unnest([0, 1, 0, 1])
    FROM filled WHERE depth BETWEEN 3 AND 7 AND n >= 2)
SELECT snapshot_id, depth, cell_x, cell_y, coalesce(n, 0) AS n_bodies, coalesce(m, 0) AS mass,
       if(m > 0, mx / m, min_x + (cell_x + 0.5) * size / (1 << depth)) AS mass_x,
       if(m > 0, my / m, min_y + (cell_y + 0.5) * size / (1 << depth)) AS mass_y
FROM cells JOIN boxes USING (snapshot_id)
LEFT JOIN filled USING (snapshot_id, depth, cell_x, cell_y)
"""

GRID_CELLS = f"""
SELECT snapshot_id, cell_x, cell_y, n_bodies, mass FROM ({QUADTREE_CELLS}) WHERE depth = 3
"""

OUTLIER_FLAGS = f"""
WITH {_OUTLIER_FLAGS_CTE} SELECT body_id, snapshot_id, cell_x, cell_y, outlier FROM judged
"""

REMAINING_BODIES = f"""
WITH {_OUTLIER_FLAGS_CTE} SELECT body_id, snapshot_id, mass, x, y, xspeed, yspeed FROM judged WHERE NOT outlier
"""
