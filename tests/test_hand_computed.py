"""Tests that compare query results on small tables with hand-computed rows."""

import json
import math

import pytest

from millrace.queries import (
    articles,
    clusters,
    codes,
    images,
    palettes,
    posts,
    spatial,
    threads,
)
from millrace.queries import words as word_queries
from tests.awkward_tables import BASE_TIMESTAMP, make_article_line
from tests.support import Tables, assert_same_rows


def make_feed_page(page_id, feed, **retweets_by_text):
    body = json.dumps(
        [{"text": text, "retweets": count} for text, count in retweets_by_text.items()]
    )
    return page_id, feed, BASE_TIMESTAMP, body


ROWS = {
    "article_lines": [
        (1, make_article_line("A", "Java PHP")),
        (2, make_article_line(" ab", "java PHP")),
    ],
    "word_list": [(4, "ba"), (9, "ab")],
    "postings": [
        (1, 1, 2, None, 0, "Java"),
        (2, 2, None, 1, 3, None),
        (3, 2, None, 1, 5, None),
        (4, 1, 3, None, -1, "Java"),
        (5, 2, None, 9, 0, None),
    ],
    "posting_lines": [(1, "2,1,,4,0")],
    "feed_pages": [
        make_feed_page(1, "busy", a=1, b=7, c=7),
        make_feed_page(2, "calm", a=9, d=2),
    ],
    "pixels": [(1, 0, 0, 0x01000304), (2, 0, 0, 0x00C0C080)],
    "bodies": [(1, 1, 1.0, -1.0, 2.0, 0.0, 0.0), (2, 1, 0.0, 3.0, 8.0, 0.0, 0.0)],
    "documents": [(1, "aab", "en"), (2, "ac", "en")],
    "embeddings": [(1, [0.0] * 64, 7), (2, [0.5] * 64, 7), (3, [1.0] * 64, None)],
}

# Each case is (query, filter applied to its result, expected rows).
EXPECTED = [
    (articles.filter_by_token, "true", [(1, "A", True), (2, " ab", False)]),
    (articles.term_overlap, "n_both > 0", [("Java", "PHP", 1, 0, 1, 2)]),
    (
        articles.term_popularity_compare,
        "articles > 0",
        [("PHP", 2, 0, 0, 1, 14), ("Java", 1, 2, 1, 2, 1)],
    ),
    (threads.group_exists, "true", [(1, 3, True), (4, None, False)]),
    (
        threads.thread_link_audit,
        "true",
        [(4, "unanswered"), (4, "bad_accepted"), (5, "missing_parent")],
    ),
    (
        threads.merged_smallest_k,
        "rank <= 3",
        [(1, -1, 4, "stored"), (2, 0, 1, "export"), (3, 0, 1, "stored")],
    ),
    (
        posts.top_row,
        "true",
        [("busy", 1, 1, "b", 7, False), ("calm", 2, 0, "a", 9, True)],
    ),
    (posts.remove_members, "true", [(2, 1, "calm", "d", 2)]),
    (
        images.pixel_channels,
        "image_id = 1",
        [
            (
                1,
                0,
                0,
                0,
                3,
                4,
                1,
                0x00030401,
                [0.0, 3 / 256, 4 / 256, 1 / 256],
                0x01000406,
            )
        ],
    ),
    (images.set_image, "true", [(0,), (0b11000_11000_10000,)]),
    (codes.encoded_size, "true", [(1, "en", 3, 4, 4 / 3), (2, "en", 2, 3, 1.5)]),
    (
        palettes.cluster_snr,
        "true",
        [(1, 1, 5 / 256, 5 / 256, 1.0), (2, 1, 1.375**0.5, 0.0, math.inf)],
    ),
    (
        spatial.bounding_box,
        "true",
        [(1, 2, -1.0, 3.0, 2.0, 8.0, 4.0, 6.0, 6.0, 1.0, 5.0)],
    ),
    (
        word_queries.anagram_groups,
        "n_words > 1",
        [("ab", ["ab", "ba"], 2), ("aajv", ["Java", "java"], 2)],
    ),
    (word_queries.phrase_anagrams, "true", [("ab", ["ab"]), ("ab", ["ba"])]),
    (word_queries.read_word_list, "true", [(1, "ba"), (2, "ab")]),
    (
        clusters.vector_distance,
        "vec_id > 1",
        [(2, 7, 16.0, 4.0), (3, None, None, None)],
    ),
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return Tables.write(spark, tmp_path_factory.mktemp("tiny"), ROWS)


@pytest.mark.parametrize(
    "query, condition, rows", EXPECTED, ids=[q.__name__ for q, *_ in EXPECTED]
)
def test_query_matches_hand_computed_rows(tiny, query, condition, rows):
    assert_same_rows(tiny.run(query).filter(condition).collect(), rows)
