"""DuckDB reference SQL for the prefix scan queries."""

from millrace.queries.articles_sql import ARTICLES_CTE

LINE_OF_SIGHT_PER_USER = """
SELECT user_id, pos, value,
       max(if(pos = 0, 0, value / pos)) OVER (PARTITION BY user_id ORDER BY pos) AS max_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) - 1 AS pos
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value))
"""

LINE_OF_SIGHT = """
SELECT pos, event_id, value, max(if(pos = 0, 0, value / pos)) OVER (ORDER BY pos) AS max_ratio
FROM (SELECT *, row_number() OVER (ORDER BY ts, event_id, value) - 1 AS pos
      FROM events WHERE ts IS NOT NULL AND isfinite(value))
"""

# Prepend a step of 0 so that articles without parentheses still produce a row.
_NESTING_STEPS_CTE = f"""{ARTICLES_CTE},
steps AS (
    SELECT line_no, unnest(range(len(brackets) + 1)) AS place,
           unnest([0] || [if(bracket = '(', 1, -1) FOR bracket IN brackets]) AS step
    FROM (SELECT line_no, regexp_extract_all(text, '[()]') AS brackets FROM articles))
"""

NESTING_PER_ARTICLE = f"""
WITH {_NESTING_STEPS_CTE}
SELECT line_no, sum(step)::BIGINT AS final_depth, min(depth)::BIGINT AS min_depth,
       final_depth = 0 AND min_depth = 0 AS balanced
FROM (SELECT *, sum(step) OVER (PARTITION BY line_no ORDER BY place) AS depth FROM steps) GROUP BY 1
"""

NESTING_OF_CORPUS = f"""
WITH {_NESTING_STEPS_CTE}
SELECT line_no, depth::BIGINT AS depth_after,
       (min(depth) OVER (ORDER BY line_no, place))::BIGINT AS min_depth,
       depth_after = 0 AND min_depth = 0 AS balanced_so_far
FROM (SELECT *, sum(step) OVER (ORDER BY line_no, place) AS depth FROM steps)
QUALIFY place = max(place) OVER (PARTITION BY line_no)
"""
