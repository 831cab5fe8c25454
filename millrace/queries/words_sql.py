"""DuckDB reference SQL for the signature and anagram queries."""

from millrace.queries.articles_sql import ARTICLES_CTE


def _signature_sql(text_expr: str) -> str:
    return (
        f"coalesce(array_to_string(list_sort(string_split({text_expr}, '')), ''), '')"
    )


_TITLE_SIGNATURE_EXPR = _signature_sql("replace(lower(title), ' ', '')")

_WORDS_CTE = f"""
words AS (SELECT DISTINCT word, {_signature_sql("lower(word)")} AS signature
          FROM word_list WHERE word != '')
"""

# Signatures are sorted, so checking for n occurrences of a character means matching a run of n.
_CONTAINED_WORDS_CTE = f"""{ARTICLES_CTE}, {_WORDS_CTE},
titles AS (SELECT DISTINCT title, {_TITLE_SIGNATURE_EXPR} AS offer FROM articles),
runs AS (
    SELECT word, signature,
           [repeat(ch, length(signature) - length(replace(signature, ch, '')))
            FOR ch IN list_distinct(string_split(signature, ''))] AS runs
    FROM words),
contained AS (
    SELECT title, word,
           coalesce(array_to_string(
               list_filter(string_split(offer, ''),
                   lambda ch, i: NOT contains(signature, repeat(ch, i - instr(offer, ch) + 1))),
               ''), '') AS remainder
    FROM titles JOIN runs
      ON CASE WHEN contains(offer, runs[1]) AND contains(offer, runs[-1])
              THEN list_bool_and([contains(offer, run) FOR run IN runs]) END)
"""

TITLE_SIGNATURES = f"""
WITH {ARTICLES_CTE}
SELECT line_no, signature,
       [{{'ch': ch, 'n': (length(signature) - length(replace(signature, ch, '')))::INT}}
        FOR ch IN list_sort(list_distinct(string_split(signature, ''))) IF ch != ''] AS occurrences
FROM (SELECT line_no, {_TITLE_SIGNATURE_EXPR} AS signature FROM articles)
"""

ANAGRAM_GROUPS = f"""
WITH {ARTICLES_CTE},
vocabulary AS (
    SELECT word FROM word_list UNION SELECT unnest(string_split(text, ' ')) FROM articles)
SELECT {_signature_sql("lower(word)")} AS signature, list(word ORDER BY word) AS words,
       count(*)::INT AS n_words
FROM vocabulary WHERE word != '' GROUP BY 1
"""

ANAGRAMS_OF_TITLE_WORDS = f"""
WITH {ARTICLES_CTE}, {_WORDS_CTE},
probes AS (SELECT line_no, unnest(string_split(title, ' ')) AS probe FROM articles)
SELECT DISTINCT line_no, probe, word
FROM probes JOIN words ON {_signature_sql("lower(probe)")} = signature
"""

WORDS_IN_TITLES = f"WITH {_CONTAINED_WORDS_CTE} SELECT * FROM contained"

TWO_WORD_ANAGRAMS = f"""
WITH {_CONTAINED_WORDS_CTE}
SELECT title, '' AS first_word, '' AS second_word FROM titles WHERE offer = ''
UNION ALL SELECT title, word, '' FROM contained WHERE remainder = ''
UNION ALL SELECT title, c.word, w.word FROM contained c JOIN words w ON remainder = signature
"""

NUMBERED_WORDS = (
    "SELECT row_number() OVER (ORDER BY line_no) AS position, word FROM word_list"
)
