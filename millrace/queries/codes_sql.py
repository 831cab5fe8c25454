"""DuckDB reference SQL for the character frequency and prefix code queries."""

from millrace.queries.articles_sql import ARTICLES_CTE

SYMBOL_FREQUENCIES = f"""
WITH {ARTICLES_CTE}
SELECT symbol, count(*) AS weight, row_number() OVER (ORDER BY count(*), symbol)::INT AS rank
FROM (SELECT unnest(string_split(text, '')) AS symbol FROM articles) WHERE symbol != '' GROUP BY 1
"""

# Each step merges a language's two lowest-weight Huffman trees, prepending a bit to their codes.
_CODES_CTE = """
symbols AS (
    SELECT doc_id, lang, symbol, count(*) AS n
    FROM (SELECT doc_id, lang, unnest(string_split(text, '')) AS symbol FROM documents)
    WHERE symbol != '' GROUP BY ALL),
forest AS (
    SELECT lang, symbol, sum(n)::BIGINT AS weight, '' AS code, sum(n)::BIGINT AS tree_weight,
           unicode(symbol) AS tree, 0 AS step
    FROM symbols GROUP BY lang, symbol
    UNION ALL
    SELECT lang, symbol, weight, if(place <= 2, (place - 1)::VARCHAR, '') || code,
           if(place <= 2, sum(if(place <= 2, weight, 0)) OVER (PARTITION BY lang), tree_weight),
           if(place <= 2, -step - 1, tree), step + 1
    FROM (SELECT *, dense_rank() OVER (PARTITION BY lang ORDER BY tree_weight, tree) AS place
          FROM forest)
    QUALIFY max(place) OVER (PARTITION BY lang) > 1),
codes AS (
    SELECT lang, symbol, weight, if(code = '', '0', code) AS code
    FROM forest QUALIFY step = max(step) OVER (PARTITION BY lang))
"""

PREFIX_CODES = f"WITH RECURSIVE {_CODES_CTE} SELECT * FROM codes"

ENCODED_SIZES = f"""
WITH RECURSIVE {_CODES_CTE},
sizes AS (
    SELECT doc_id, sum(n) AS n_symbols, sum(n * length(code)) AS n_bits
    FROM symbols s JOIN codes c ON s.symbol = c.symbol AND s.lang IS NOT DISTINCT FROM c.lang
    GROUP BY 1)
SELECT doc_id, lang, coalesce(n_symbols, 0)::BIGINT AS n_symbols,
       coalesce(n_bits, 0)::BIGINT AS n_bits, n_bits / n_symbols AS bits_per_symbol
FROM documents LEFT JOIN sizes USING (doc_id)
"""
