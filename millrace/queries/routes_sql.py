"""DuckDB reference SQL for the grid and graph queries."""

GROUND_CELLS = """
WITH grid_rows AS (
    SELECT terrain_id, unnest(lines) AS line, unnest(range(len(lines)))::INT AS row_no
    FROM (SELECT terrain_id, string_split(layout, chr(10)) AS lines FROM terrains)),
cells AS (
    SELECT terrain_id, row_no, unnest(range(length(line)))::INT AS col_no,
           unnest(string_split(line, '')) AS symbol
    FROM grid_rows WHERE line != '')
SELECT *, symbol = 'S' AND row_number() OVER alike = 1 AS is_start,
       symbol = 'T' AND row_number() OVER alike = 1 AS is_goal
FROM cells WHERE symbol != '-'
WINDOW alike AS (PARTITION BY terrain_id, symbol ORDER BY row_no, col_no)
"""

_MOVES = "['Left', 'Right', 'Up', 'Down']"

_REACHABLE_CTE = f"""
reached(node, steps) USING KEY (node) AS (
    SELECT min(src), []::INT[] FROM edges HAVING count(*) > 0
    UNION ALL
    SELECT dst, min(list_append(steps, list_position({_MOVES}, move_label)))
    FROM reached JOIN edges ON src = node
    WHERE allowed AND list_contains({_MOVES}, move_label)
      AND dst NOT IN (SELECT node FROM recurring.reached)
    GROUP BY dst),
paths AS (SELECT node, len(steps)::INT AS hops, [{_MOVES}[s] FOR s IN steps] AS moves FROM reached)
"""

REACHABLE_NODES = f"WITH RECURSIVE {_REACHABLE_CTE} SELECT * FROM paths"

PATHS_TO_END_STATES = f"""
WITH RECURSIVE {_REACHABLE_CTE},
goals AS (SELECT dst AS goal FROM edges WHERE dst IS NOT NULL EXCEPT SELECT src FROM edges)
SELECT goal, hops, coalesce(moves, []) AS moves FROM goals LEFT JOIN paths ON goal = node
"""
