"""DuckDB reference SQL for the question and answer queries."""

from millrace.queries.articles_sql import TERMS_CTE

EXPORT_CTE = """
export AS (
    SELECT * EXCLUDE (f) FROM (
        SELECT line_no, f, try_cast(f[1] AS INT) AS posting_type, try_cast(f[2] AS BIGINT) AS id,
               try_cast(f[3] AS BIGINT) AS accepted_answer, try_cast(f[4] AS BIGINT) AS parent_id,
               try_cast(f[5] AS INT) AS score, nullif(f[6], '') AS tag
        FROM (SELECT line_no, string_split(line, ',') AS f FROM posting_lines))
    WHERE list_bool_and([regexp_full_match(field, '([+-]?[0-9]+)?') FOR field IN f[1:5]])
      AND posting_type IS NOT NULL AND id IS NOT NULL AND score IS NOT NULL
      AND (f[3] = '' OR accepted_answer IS NOT NULL) AND (f[4] = '' OR parent_id IS NOT NULL))
"""

_THREADS_CTE = """
q AS (SELECT DISTINCT * FROM postings WHERE posting_type = 1),
a AS (SELECT DISTINCT * FROM postings WHERE posting_type = 2)
"""

SCORED_QUESTIONS_CTE = f"""{TERMS_CTE}, {_THREADS_CTE},
scored AS (
    SELECT q.id AS question_id, term, term_index, greatest(max(a.score), 0) AS best_score
    FROM q JOIN a ON a.parent_id = q.id JOIN terms ON q.tag = term GROUP BY ALL)
"""

_ACCEPTED_IDS_QUERY = """
SELECT accepted_answer AS id FROM postings WHERE posting_type = 1 AND accepted_answer IS NOT NULL
"""
_UPVOTED_IDS_QUERY = "SELECT id FROM postings WHERE posting_type = 2 AND score > 0"

PARSED_POSTINGS = f"WITH {EXPORT_CTE} SELECT * FROM export"

QUESTION_ROWS = """
SELECT id AS question_id, score AS question_score, tag, accepted_answer
FROM postings WHERE posting_type = 1
"""

QUESTIONS_AND_ANSWERS = """
SELECT if(posting_type = 1, 'question', 'answer') AS kind, * EXCLUDE (posting_type)
FROM postings WHERE posting_type = 1 OR (posting_type = 2 AND parent_id IS NOT NULL)
"""

QUESTION_ANSWER_PAIRS = """
SELECT q.id AS question_id, a.id AS answer_id, q.score AS question_score, a.score AS answer_score,
       q.tag, q.accepted_answer
FROM postings q JOIN postings a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2
"""

THREAD_PAGES = f"""
WITH {_THREADS_CTE},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY parent_id ORDER BY id) - 1)::INT // 1000 AS page_no,
           count(*) OVER (PARTITION BY parent_id) AS n_answers
    FROM a)
SELECT q.id AS question_id, page_no, q.score AS question_score, q.tag, n_answers,
       list({{'id': p.id, 'score': p.score}} ORDER BY p.id) AS answers
FROM q JOIN paged p ON p.parent_id = q.id GROUP BY ALL
"""

BEST_ANSWER_SCORES = f"""
WITH {TERMS_CTE}, {_THREADS_CTE}
SELECT q.id AS question_id, q.tag, count(*) AS n_answers, greatest(max(a.score), 0) AS best_score,
       50000 * term_index AS term_x
FROM q JOIN a ON a.parent_id = q.id LEFT JOIN terms ON q.tag = term GROUP BY ALL
"""

ALL_ANSWERS_NONNEGATIVE = f"""
WITH {_THREADS_CTE}
SELECT q.id AS question_id, count(a.id) AS n_answers,
       coalesce(min(a.score), 0) >= 0 AS all_nonnegative
FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY 1
"""

SOME_ANSWER_UPVOTED = f"""
WITH {_THREADS_CTE}
SELECT q.id AS question_id, count(a.id) AS n_answers,
       coalesce(max(a.score), 0) > 0 AS has_upvoted_answer
FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY 1
"""

OUTSCORED_ACCEPTED_ANSWERS = f"""
WITH {_THREADS_CTE}
SELECT q.id AS question_id, chosen.score AS accepted_score,
       EXISTS (FROM a WHERE a.parent_id = q.id AND a.score > chosen.score) AS outscored
FROM q LEFT JOIN a chosen ON chosen.parent_id = q.id AND chosen.id = q.accepted_answer
"""

MERGED_POSTINGS = f"""
WITH {EXPORT_CTE},
incoming AS (
    SELECT id, posting_type, accepted_answer, parent_id, score, tag
    FROM export QUALIFY line_no = min(line_no) OVER (PARTITION BY id)),
old AS (SELECT DISTINCT id, posting_type, accepted_answer, parent_id, score, tag FROM postings)
SELECT *, 'kept' AS outcome FROM old WHERE id NOT IN (SELECT id FROM incoming)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM old)
UNION ALL SELECT *, if(id IN (SELECT id FROM old), 'updated', 'inserted')
          FROM (FROM incoming EXCEPT FROM old)
"""

LINK_PROBLEMS = f"""
WITH {_THREADS_CTE}
SELECT id, 'no_parent' AS problem FROM a WHERE parent_id IS NULL
UNION SELECT id, 'missing_parent' FROM a WHERE parent_id NOT IN (SELECT id FROM postings)
UNION SELECT id, 'parent_not_question' FROM a
      WHERE parent_id IN (SELECT id FROM postings WHERE posting_type != 1)
UNION SELECT id, 'unanswered' FROM q WHERE NOT EXISTS (FROM a WHERE a.parent_id = q.id)
UNION SELECT id, 'bad_accepted' FROM q
      WHERE accepted_answer IS NOT NULL
        AND NOT EXISTS (FROM a WHERE a.parent_id = q.id AND a.id = q.accepted_answer)
UNION SELECT id, 'unknown_type' FROM postings WHERE posting_type NOT IN (1, 2)
"""

SUBJECT_REPORT = f"""
WITH {SCORED_QUESTIONS_CTE},
subjects AS (
    SELECT term, term_index, count(*) AS n, trunc(median(best_score))::BIGINT AS middle,
           (2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS per_mille
    FROM scored GROUP BY 1, 2)
SELECT term, row_number() OVER (ORDER BY middle, term_index)::INT AS rank,
       printf('%7d  %-17s (%-5s%%)      %7d',
              middle, term, (per_mille // 10) || '.' || (per_mille % 10), n) AS line
FROM subjects
"""

SORTED_POSTINGS = """
SELECT *, row_number() OVER (ORDER BY score DESC, tag NULLS LAST, id) AS rank
FROM (SELECT DISTINCT id, posting_type, score, tag FROM postings)
"""

LOWEST_SCORES = f"""
WITH {EXPORT_CTE}
SELECT row_number() OVER (ORDER BY score, id, origin)::INT AS rank, *
FROM (SELECT score, id, 'stored' AS origin FROM postings
      UNION ALL SELECT score, id, 'export' FROM export)
QUALIFY rank <= 1000
"""

ACCEPTED_ANSWERS = f"""
SELECT id, parent_id, score FROM postings WHERE posting_type = 2 AND id IN ({_ACCEPTED_IDS_QUERY})
"""

ACCEPTED_OR_UPVOTED = f"{_ACCEPTED_IDS_QUERY} UNION {_UPVOTED_IDS_QUERY}"

ACCEPTED_AND_UPVOTED = f"{_ACCEPTED_IDS_QUERY} INTERSECT {_UPVOTED_IDS_QUERY}"

ACCEPTED_NOT_UPVOTED = f"{_ACCEPTED_IDS_QUERY} EXCEPT {_UPVOTED_IDS_QUERY}"
