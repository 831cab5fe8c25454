"""DuckDB reference SQL for the article queries."""

from millrace.defaults import TERMS

TERMS_CTE = f"""
terms AS (SELECT unnest({list(TERMS)}) AS term, unnest(range({len(TERMS)})) AS term_index)
"""

ARTICLES_CTE = """
articles AS (
    SELECT line_no,
           substr(line, 15, marker - 15) AS title,
           substr(line, marker + 14, length(line) - marker - 29) AS text
    FROM (SELECT *, instr(line, '</title><text>') AS marker FROM article_lines)
    WHERE marker >= 15 AND length(line) - marker >= 29)
"""

_MENTIONS_CTE = f"""{TERMS_CTE}, {ARTICLES_CTE},
pieces AS (
    SELECT DISTINCT *
    FROM (SELECT line_no, unnest(string_split(text, ' ')) AS piece FROM articles)),
mentions AS (SELECT term, line_no FROM pieces JOIN terms ON piece = term),
counts AS (
    SELECT term, term_index, count(line_no) AS articles
    FROM terms LEFT JOIN mentions USING (term) GROUP BY ALL)
"""

_RANK_EXPR = "row_number() OVER (ORDER BY articles DESC, term_index DESC)::INT"

PARSED_ARTICLES = f"WITH {ARTICLES_CTE} SELECT * FROM articles"

ARTICLES_WITH_TOKEN = f"""
WITH {ARTICLES_CTE}
SELECT line_no, title, list_contains(string_split(text, ' '), 'Java') AS exact_case
FROM articles WHERE list_contains(string_split(lower(text), ' '), 'java')
"""

COUNT_OF_ARTICLES_WITH_TOKEN = f"""
SELECT count(*) FILTER (exact_case) AS articles, count(*) AS any_case_articles
FROM ({ARTICLES_WITH_TOKEN})
"""

TERM_RANKING = (
    f"WITH {_MENTIONS_CTE} SELECT term, articles, {_RANK_EXPR} AS rank FROM counts"
)

MENTIONED_TERM_RANKING = f"{TERM_RANKING} WHERE articles > 0"

ANY_CASE_TERM_RANKING = f"""
WITH {_MENTIONS_CTE},
any_case AS (
    SELECT term, term_index, articles AS exact_articles, count(DISTINCT line_no) AS articles
    FROM counts LEFT JOIN pieces ON lower(piece) = lower(term) GROUP BY 1, 2, 3)
SELECT term, articles, exact_articles, {_RANK_EXPR} AS rank FROM any_case
"""

INVERTED_INDEX = f"""
WITH {_MENTIONS_CTE}
SELECT term, line_no, title, count(*) OVER (PARTITION BY term) AS term_articles
FROM mentions JOIN articles USING (line_no)
"""

INDEX_OF_LATEST_REVISIONS = f"""
WITH {_MENTIONS_CTE}
SELECT term, title, line_no
FROM mentions JOIN (SELECT title, max(line_no) AS line_no FROM articles GROUP BY 1) USING (line_no)
"""

VOCABULARY_RANKING = f"""
WITH {_MENTIONS_CTE}
SELECT piece AS term, count(*) AS articles, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM pieces WHERE piece != '' AND piece IN (SELECT word FROM word_list) GROUP BY 1
"""

TERM_OVERLAP = f"""
WITH {_MENTIONS_CTE},
pairs AS (
    SELECT a.term AS term_a, b.term AS term_b, a.articles AS n_a, b.articles AS n_b,
           (SELECT count(*) FROM mentions x JOIN mentions y USING (line_no)
            WHERE x.term = a.term AND y.term = b.term) AS n_both
    FROM counts a JOIN counts b ON a.term_index < b.term_index)
SELECT term_a, term_b, n_both, n_a - n_both AS n_only_a, n_b - n_both AS n_only_b,
       n_a + n_b - n_both AS n_either
FROM pairs
"""

TERM_POPULARITY = f"""
WITH {_MENTIONS_CTE},
asked AS (
    SELECT DISTINCT id, tag AS term,
           id IN (SELECT parent_id FROM postings WHERE posting_type = 2) AS has_answer
    FROM postings WHERE posting_type = 1),
compared AS (
    SELECT term, term_index, articles, count(id) AS questions,
           count(id) FILTER (has_answer) AS answered
    FROM counts LEFT JOIN asked USING (term) GROUP BY ALL)
SELECT term, articles, questions, answered, {_RANK_EXPR} AS article_rank,
       row_number() OVER (ORDER BY questions DESC, term_index DESC)::INT AS question_rank
FROM compared
"""
