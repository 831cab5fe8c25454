"""DuckDB reference SQL for the final results of streaming jobs with no batch equivalent."""

from millrace.queries.posts_sql import LENGTH_BAND_EXPR, RANKED_TRENDING_POSTS
from millrace.queries.threads_sql import BEST_ANSWER_SCORES

_LATEST_EDITS_CTE = """
latest AS (
    FROM field_edits
    QUALIFY row_number() OVER (PARTITION BY session_id, field_name ORDER BY seq DESC) = 1)
"""

_CHANGES_QUERY = """
SELECT session_id, seq, field_name, field_value FROM kept
WINDOW field AS (PARTITION BY session_id, field_name ORDER BY seq)
QUALIFY row_number() OVER field = 1 OR field_value IS DISTINCT FROM lag(field_value) OVER field
"""

LATEST_MESSAGES = f"""
WITH {_LATEST_EDITS_CTE}
SELECT session_id, seq, field_value, (140 - coalesce(length(field_value), 0))::INT AS remaining,
       {LENGTH_BAND_EXPR} AS band
FROM latest WHERE field_name = 'message'
"""

DISCRIMINANTS = rf"""
WITH {_LATEST_EDITS_CTE},
numbers AS (
    SELECT session_id, field_name, trim(field_value, ' ') AS typed,
           if(regexp_full_match(typed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
              try_cast(typed AS DOUBLE), NULL) AS number
    FROM latest WHERE field_name IN ('a', 'b', 'c'))
SELECT session_id,
       coalesce(max(number) FILTER (field_name = 'a'), 'nan'::DOUBLE) AS a,
       coalesce(max(number) FILTER (field_name = 'b'), 'nan'::DOUBLE) AS b,
       coalesce(max(number) FILTER (field_name = 'c'), 'nan'::DOUBLE) AS c,
       b * b - 4 * a * c AS delta, isnan(a) OR isnan(b) OR isnan(c) AS has_error
FROM numbers GROUP BY 1
"""

CHANGES_IN_SEQUENCE = (
    f"WITH kept AS (SELECT DISTINCT * FROM field_edits) {_CHANGES_QUERY}"
)

CHANGES_ON_ARRIVAL = f"""
WITH kept AS (
    FROM field_edits
    QUALIFY (seq <= max(seq) OVER (PARTITION BY session_id, field_name ORDER BY received_at, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)
{_CHANGES_QUERY}
"""

BEST_SCORES = f"SELECT question_id, tag, best_score FROM ({BEST_ANSWER_SCORES})"

TOP_TRENDING_POSTS = f"""
SELECT text, feed, retweets, rank::INT AS rank FROM ({RANKED_TRENDING_POSTS}) WHERE rank <= 100
"""
