"""DuckDB reference SQL for the post queries."""

from millrace.defaults import FIRST_KEYWORDS, KEYWORDS, SECOND_KEYWORDS

_POSTS_CTE = r"""
elements AS (
    SELECT page_id, feed, unnest(items) AS item, unnest(range(len(items)))::INT AS pos
    FROM (SELECT *, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS items
          FROM feed_pages)),
counted AS (
    SELECT *, if(coalesce(json_type(item, '$.retweets'), 'NULL') = 'NULL',
                 json_extract(item, '$.retweet_count'), json_extract(item, '$.retweets')) AS given
    FROM elements WHERE json_type(item, '$.text') = 'VARCHAR'),
posts AS (
    SELECT * FROM (
        SELECT page_id, pos, feed, json_extract_string(item, '$.text') AS text,
               try_cast(trunc(try_cast(given ->> '$' AS DOUBLE)) AS INT) AS retweets
        FROM counted
        WHERE json_type(given) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR regexp_full_match(json_extract_string(given, '$'), '[+-]?[0-9]+(\.[0-9]+)?'))
    WHERE retweets IS NOT NULL)
"""

LENGTH_BAND_EXPR = "CASE WHEN remaining < 0 THEN 'red' WHEN remaining < 15 THEN 'orange' ELSE 'green' END"

PARSED_POSTS = f"WITH {_POSTS_CTE} SELECT * FROM posts"

EXPORTED_POSTS = f"WITH {_POSTS_CTE} SELECT feed, text, retweets FROM posts"

FIRST_POST_PER_TEXT = f"""
WITH {_POSTS_CTE}
SELECT feed, text, retweets, page_id, pos FROM posts
QUALIFY row_number() OVER (PARTITION BY feed, text ORDER BY page_id, pos) = 1
"""

MERGED_FEEDS = f"""
WITH {_POSTS_CTE}
SELECT text, feed, retweets, count(DISTINCT feed) OVER (PARTITION BY text) AS n_feeds FROM posts
QUALIFY row_number() OVER (PARTITION BY text ORDER BY feed DESC, page_id, pos) = 1
"""

POSTS_WITH_KEYWORDS = f"""
WITH {_POSTS_CTE}
SELECT *, regexp_matches(text, '{"|".join(FIRST_KEYWORDS)}') AS in_first,
       regexp_matches(text, '{"|".join(SECOND_KEYWORDS)}') AS in_second
FROM posts WHERE in_first OR in_second
"""

POSTS_NOT_IN_LARGEST_FEED = f"""
WITH {_POSTS_CTE},
busiest AS (SELECT feed FROM posts GROUP BY 1 ORDER BY count(*) DESC, feed LIMIT 1)
SELECT * FROM posts WHERE text NOT IN (SELECT text FROM posts JOIN busiest USING (feed))
"""

TOP_POST_PER_FEED = f"""
WITH {_POSTS_CTE},
placed AS (
    SELECT *, row_number() OVER (ORDER BY retweets DESC, text, page_id, pos) AS place FROM posts)
SELECT feed, page_id, pos, text, retweets, place = 1 AS overall
FROM placed QUALIFY place = min(place) OVER (PARTITION BY feed)
"""

LENGTH_BUDGETS = f"""
WITH {_POSTS_CTE} SELECT page_id, pos, (140 - length(text))::INT AS remaining, {LENGTH_BAND_EXPR} AS band FROM posts
"""

TRENDING_POSTS = f"""
SELECT text, feed, retweets FROM ({MERGED_FEEDS}) WHERE regexp_matches(text, '{"|".join(KEYWORDS)}')
"""

RANKED_TRENDING_POSTS = f"""
SELECT *, row_number() OVER (ORDER BY retweets DESC, text) AS rank FROM ({TRENDING_POSTS})
"""
