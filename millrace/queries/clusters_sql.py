"""DuckDB reference SQL for the clustering queries with deterministic initialization."""

from millrace.queries.threads_sql import EXPORT_CTE, SCORED_QUESTIONS_CTE

_SQUARED_DISTANCE_2D_EXPR = "pow(x - centre_x, 2) + pow(y - centre_y, 2)"

# Each recursive step runs one k-means iteration and emits all centres.
_TRAINED_CENTRES_CTE = f"""{SCORED_QUESTIONS_CTE},
points AS (
    SELECT 50000 * term_index AS x, best_score::BIGINT AS y, count(*) AS n
    FROM scored GROUP BY ALL),
steps AS (
    SELECT (3 * term_index + unnest([0, 1, 2]))::INT AS cluster_id, 50000 * term_index AS centre_x,
           unnest([0, 10, 100])::BIGINT AS centre_y, 0 AS rounds, 'inf'::DOUBLE AS last_shift
    FROM terms
    UNION ALL
    SELECT cluster_id, x, y, rounds + 1, sum({_SQUARED_DISTANCE_2D_EXPR}) OVER ()
    FROM (
        SELECT cluster_id, centre_x, centre_y, rounds,
               coalesce(sum(n * x) FILTER (own) // sum(n) FILTER (own), centre_x) AS x,
               coalesce(sum(n * y) FILTER (own) // sum(n) FILTER (own), centre_y) AS y
        FROM (SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY {_SQUARED_DISTANCE_2D_EXPR}, cluster_id) = 1 AS own
              FROM steps LEFT JOIN points ON true WHERE last_shift >= 20 AND rounds < 120)
        GROUP BY 1, 2, 3, 4)),
centres AS (FROM steps QUALIFY rounds = max(rounds) OVER ())
"""

QUESTION_VECTORS = f"""
WITH {SCORED_QUESTIONS_CTE} SELECT question_id, [50000 * term_index, best_score] AS vector FROM scored
"""

QUESTION_CENTRES = f"""
WITH RECURSIVE {_TRAINED_CENTRES_CTE},
members AS (
    SELECT cluster_id, n FROM points JOIN centres ON true
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY {_SQUARED_DISTANCE_2D_EXPR}, cluster_id) = 1)
SELECT cluster_id, centre_x, centre_y, coalesce(sum(n), 0)::BIGINT AS questions, rounds, last_shift
FROM centres LEFT JOIN members USING (cluster_id) GROUP BY ALL
"""

SCORED_EXPORT = f"""
WITH RECURSIVE {_TRAINED_CENTRES_CTE}, {EXPORT_CTE},
asked AS (
    SELECT id, tag FROM export WHERE posting_type = 1
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)),
fresh AS (
    SELECT asked.id AS question_id, term, 50000 * term_index AS x, greatest(max(score), 0) AS y
    FROM asked JOIN terms ON asked.tag = term JOIN export ON parent_id = asked.id
    WHERE posting_type = 2 GROUP BY ALL)
SELECT question_id, term, y AS best_score, cluster_id, {_SQUARED_DISTANCE_2D_EXPR} AS squared_distance
FROM fresh JOIN centres ON true
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY {_SQUARED_DISTANCE_2D_EXPR}, cluster_id) = 1
"""

CLUSTER_PROFILE = f"""
WITH {SCORED_QUESTIONS_CTE},
centres AS (
    SELECT i::INT AS cluster_id, 2 + 5 * (i // 3) AS centre_x, [0, 10, 100][i % 3 + 1] AS centre_y
    FROM range(9) t(i)),
members AS (
    FROM (SELECT *, term_index AS x, best_score AS y FROM scored) JOIN centres ON true
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY {_SQUARED_DISTANCE_2D_EXPR}, cluster_id) = 1),
clusters AS (
    SELECT cluster_id, count(*) AS questions, trunc(median(y))::BIGINT AS median_score
    FROM members GROUP BY 1),
dominant AS (
    SELECT cluster_id, term, count(*) AS n FROM members GROUP BY cluster_id, term, term_index
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, term_index) = 1)
SELECT cluster_id, term, 100 * n / questions AS percent, questions, median_score,
       row_number() OVER (ORDER BY median_score, cluster_id)::INT AS rank
FROM clusters JOIN dominant USING (cluster_id)
"""

_SQUARED_DISTANCE_EXPR = (
    "list_sum([pow(pair[1] - pair[2], 2) FOR pair IN list_zip(vector, centre)])"
)

_VECTORS_CTE = """
vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector,
           row_number() OVER (ORDER BY vec_id) - 1 AS place, count(*) OVER () AS n
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64)
"""

_ASSIGNMENTS_CTE = f"""{_VECTORS_CTE},
centres AS (
    SELECT i::INT AS cluster_id, vector AS centre
    FROM range(32) t(i) JOIN vectors ON place = i * (n // 32)),
assigned AS (
    SELECT vec_id, vector, cluster_id, {_SQUARED_DISTANCE_EXPR} AS squared_distance
    FROM vectors JOIN centres ON true
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY squared_distance, cluster_id) = 1)
"""

_UPDATED_CENTRES_CTE = f"""{_ASSIGNMENTS_CTE},
axes AS (
    SELECT cluster_id, axis, avg(v) AS mean
    FROM (SELECT cluster_id, unnest(vector) AS v, unnest(range(64)) AS axis FROM assigned)
    GROUP BY ALL),
moved AS (
    SELECT cluster_id, centre, coalesce(means, centre) AS vector
    FROM centres
    LEFT JOIN (SELECT cluster_id, list(mean ORDER BY axis) AS means FROM axes GROUP BY 1)
    USING (cluster_id))
"""

DISTANCES_TO_FIRST_OF_LABEL = f"""
WITH {_VECTORS_CTE}
SELECT vec_id, label, {_SQUARED_DISTANCE_EXPR} AS squared_distance, sqrt(squared_distance) AS distance
FROM vectors
LEFT JOIN (SELECT label, arg_min(vector, vec_id) AS centre FROM vectors GROUP BY 1) USING (label)
"""

NEAREST_CENTRES = f"""
WITH {_ASSIGNMENTS_CTE}
SELECT vec_id, cluster_id, squared_distance, sqrt(squared_distance) AS distance FROM assigned
"""

UPDATED_CENTRES = (
    f"WITH {_UPDATED_CENTRES_CTE} SELECT cluster_id, vector AS centre FROM moved"
)

CENTRE_SHIFT = f"""
WITH {_UPDATED_CENTRES_CTE}
SELECT coalesce(sum({_SQUARED_DISTANCE_EXPR}), 0) AS shift, shift < 0.01 AS converged FROM moved
"""
