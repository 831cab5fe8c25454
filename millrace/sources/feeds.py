"""Parse feed pages, each a JSON array of short posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.plans.lineage import evaluate_once
from millrace.sources.quarantine import build_error_columns

# Fields are read as variants to preserve whether a value was a string or a number.
_ELEMENT_SCHEMA = "struct<text: variant, retweets: variant, retweet_count: variant>"

# Spark's parser stops after the first JSON value. Wrapping the body in an array that must end
# with the body's own hash forces a full parse, so trailing garbage is detected.
_WRAPPED_BODY_SQL = "concat('[', body, ',', xxhash64(body), ']')"
_STRICT_JSON_OPTIONS_SQL = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Blank out string literals so that only object elements start with a brace.
_BLANK_STRINGS_SQL = r"""regexp_replace(body, r'"(?:[^"\\]++|\\.)*+"', '""')"""

# A variant cannot hold an object with duplicate keys. The second branch handles these rare
# pages by parsing each element separately.
_ELEMENTS_SQL = f"""
    CASE WHEN try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64(body)
         THEN try_variant_get(wrapped, '$[0]', 'array<variant>')
         WHEN get(from_json({_WRAPPED_BODY_SQL}, 'array<string>', {_STRICT_JSON_OPTIONS_SQL}), 1) = string(xxhash64(body))
         THEN zip_with(
             from_json(body, 'array<string>'), from_json({_BLANK_STRINGS_SQL}, 'array<string>'),
             (element, outline) -> if(startswith(outline, '{{'),
                                      to_variant_object(from_json(element, '{_ELEMENT_SCHEMA}')),
                                      CAST(element AS variant)))
    END
"""
_RAW_RETWEETS_SQL = """
    if(member.retweets IS NULL OR is_variant_null(member.retweets),
       member.retweet_count, member.retweets)
"""
_TEXT_SQL = (
    "CASE schema_of_variant(member.text) WHEN 'STRING' THEN string(member.text) END"
)
_RETWEETS_SQL = rf"""
    CASE WHEN schema_of_variant({_RAW_RETWEETS_SQL}) NOT IN ('STRING', 'BOOLEAN')
         THEN try_cast({_RAW_RETWEETS_SQL} AS int)
         ELSE try_cast(
             regexp_extract(string({_RAW_RETWEETS_SQL}), r'\A([+-]?[0-9]++)(?:\.[0-9]++)?\z') AS int)
    END
"""
_PARSE_ERROR_SQL = """
    CASE WHEN pos IS NULL THEN 'unreadable page'
         WHEN text IS NULL OR retweets IS NULL THEN 'unusable element' END
"""


def parse_posts(pages: DataFrame) -> DataFrame:
    """One row per array element and per unreadable page.

    The columns are ``page_id, pos, feed, text, retweets, problem, raw``. A post is an object with
    a string ``text`` and a count: ``retweets`` or, failing that, ``retweet_count``, given as a
    number or a decimal string and truncated toward zero. Its author is the page's feed, whatever
    the JSON says.
    """
    wrapped = evaluate_once(pages, wrapped=expr(f"try_parse_json({_WRAPPED_BODY_SQL})"))
    elements = (
        evaluate_once(wrapped, elements=expr(_ELEMENTS_SQL))
        .selectExpr(
            "page_id",
            "feed",
            "elements",
            "if(elements IS NULL, body, NULL) AS bad_body",
        )
        .filter("elements IS NULL OR size(elements) > 0")
        .selectExpr(
            "page_id",
            "feed",
            "bad_body",
            "posexplode_outer(elements) AS (pos, element)",
        )
    )
    fields = evaluate_once(
        elements, member=expr(f"try_cast(element AS {_ELEMENT_SCHEMA})")
    )
    return evaluate_once(
        fields, text=expr(_TEXT_SQL), retweets=expr(_RETWEETS_SQL)
    ).select(
        "page_id",
        "pos",
        "feed",
        "text",
        "retweets",
        *build_error_columns(
            expr(_PARSE_ERROR_SQL), expr("coalesce(bad_body, to_json(element))")
        ),
    )
