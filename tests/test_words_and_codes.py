"""Tests for anagram search and prefix-code compression."""

import random
from collections import Counter

import pytest

from millrace.errors import VerificationError
from millrace.jobs import compression
from millrace.operators import anagrams, prefix_codes
from millrace.queries import articles_sql, codes, words
from tests import brute_force
from tests.awkward_tables import make_article_line
from tests.support import assert_same_rows, table


def test_title_word_anagrams_match_brute_force(tables):
    dictionary = {word for _, word in tables.sql("FROM word_list")}
    title_words = {
        w
        for _, title, _ in tables.sql(articles_sql.PARSED_ARTICLES)
        for w in title.split(" ")
    }
    expected = [
        (w, anagram)
        for w in title_words - {""}
        for anagram in brute_force.find_anagrams(w, dictionary, 3)
    ]
    assert_same_rows(tables.run(words.phrase_anagrams).collect(), expected)


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_phrase_anagrams_allow_repeated_words_up_to_max_words(
    spark, any_plan, max_words
):
    dictionary = ["a", "A", "aa", "ab", "b", "bab", "c"]
    phrases = ["", "a", "ab BA", "aaaaa", "abc", "abz", "z"]
    actual_df = anagrams.find_phrase_anagrams(
        table(spark, "phrase string", zip(phrases)),
        "phrase",
        table(spark, "word string", zip(dictionary)),
        max_words,
    )
    expected = [
        (phrase, anagram)
        for phrase in phrases
        for anagram in brute_force.find_anagrams(phrase, dictionary, max_words)
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("letters", [5, 300, 900])
def test_find_contained_words_is_exact_across_alphabet_sizes(spark, letters):
    rng = random.Random(letters)
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    multi_char_words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(300)
    )
    dictionary = {*alphabet, *multi_char_words}
    phrases = [
        "".join(rng.choices(alphabet, k=n)) for n in (1, 6, letters, 2 * letters)
    ]
    actual_df = anagrams.find_contained_words(
        table(spark, "phrase string", zip(phrases)),
        "phrase",
        table(spark, "word string", zip(dictionary)),
    )
    expected = [
        (phrase, word, "".join(sorted((letter_counts - Counter(word)).elements())))
        for phrase, letter_counts in zip(phrases, map(Counter, phrases))
        for word in dictionary
        if all(letter_counts[letter] >= n for letter, n in Counter(word).items())
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_compressed_payloads_match_optimal_prefix_encoding(tables):
    texts = {
        line_no: text for line_no, _, text in tables.sql(articles_sql.PARSED_ARTICLES)
    }
    code_table = brute_force.build_prefix_code(Counter("".join(texts.values())))
    expected = []
    for line_no, text in texts.items():
        bits = "".join(code_table[symbol] for symbol in text)
        payload = bytes(
            int(bits[offset : offset + 8].ljust(8, "0"), 2)
            for offset in range(0, len(bits), 8)
        )
        expected.append((line_no, len(text), len(bits), payload))
    assert_same_rows(tables.run(codes.compress_corpus_job).collect(), expected)


def test_codes_longer_than_64_bits_round_trip(spark):
    weights = [1, 2]
    while len(weights) < 80:
        weights.append(weights[-1] + weights[-2])
    alphabet = [chr(0x30 + i) for i in range(80)]
    symbols_df = table(spark, "symbol string, weight bigint", zip(alphabet, weights))
    codes_df = prefix_codes.fit_codes(symbols_df)
    code_table = prefix_codes.collect_code_table(codes_df)
    assert code_table == brute_force.build_prefix_code(dict(zip(alphabet, weights)))
    assert max(map(len, code_table.values())) > 64

    texts_df = table(
        spark, "id int, text string", [(1, "".join(alphabet)), (2, ""), (3, "0")]
    )
    decoded_df = prefix_codes.decode_texts(
        prefix_codes.encode_texts(texts_df, code_table), code_table
    )
    assert_same_rows(decoded_df.collect(), texts_df.collect())


def test_verify_round_trip_raises_on_wrong_code_table(spark, output):
    compression.compress_dump(
        table(spark, "article_lines", [(4, make_article_line("t", "abb"))]), output
    )
    assert prefix_codes.collect_code_table(spark.read.parquet(f"{output}/codes")) == {
        "a": "0",
        "b": "1",
    }
    with pytest.raises(VerificationError, match="line 4"):
        compression.verify_round_trip(
            spark.read.parquet(f"{output}/texts"), {"a": "1", "b": "0"}
        )
