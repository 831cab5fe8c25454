"""Tests for the sampler, probabilities and scores of the Pitman-Yor language model."""

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.perplexity import score_documents
from millrace.llm.pitman_yor import SamplerConfig, fit_pitman_yor
from millrace.llm.seating import PitmanYorPrior
from tests.llm import plain
from tests.support import assert_same_rows

FAST_SAMPLER = SamplerConfig(
    PitmanYorPrior(0.5, 1.0), PitmanYorPrior(0.5, 1.0), burn_in=1, samples=2
)


def enumerate_table_count_weights(prior, dishes, parent_probs):
    """Return (tables per dish, weight) for every Chinese restaurant process seating."""
    seatings = [((), 1.0)]
    for dish in dishes:
        next_seatings = []
        for tables, weight in seatings:
            new_table_weight = (
                prior.strength + prior.discount * len(tables)
            ) * parent_probs[dish]
            next_seatings.append(((*tables, (dish, 1)), weight * new_table_weight))
            for i, (table_dish, customers) in enumerate(tables):
                if table_dish == dish:
                    updated_tables = (
                        *tables[:i],
                        (dish, customers + 1),
                        *tables[i + 1 :],
                    )
                    next_seatings.append(
                        (updated_tables, weight * (customers - prior.discount))
                    )
        seatings = next_seatings
    return [
        (np.bincount([dish for dish, _ in tables]), weight)
        for tables, weight in seatings
    ]


def test_sampler_matches_chinese_restaurant_process_posterior():
    prior = PitmanYorPrior(0.6, 2.0)
    rng = np.random.default_rng(0)
    customers = np.array([4, 3])
    parent_probs = np.array([0.5, 0.1])
    chains = 20_000
    counts, weights = zip(
        *enumerate_table_count_weights(
            prior, np.repeat([0, 1], customers), parent_probs
        )
    )
    tables = np.ones((chains, 2))
    for _ in range(10):
        rates = prior.draw_appetite(tables.sum(1), rng)[:, None] * parent_probs
        tables = prior.draw_tables(
            np.tile(customers, chains), rates.ravel(), rng
        ).reshape(-1, 2)
    assert tables.mean(0) == pytest.approx(np.average(counts, 0, weights), abs=0.02)


@pytest.mark.parametrize("pull", [0.01, 3.0, 40.0, 300.0, 1e5])
def test_table_counts_approximate_exact_mean_for_large_customer_counts(pull):
    prior = PitmanYorPrior(0.8, 1.0)
    table_counts = np.arange(601)
    logits = prior.log_stirling(600)[600] + table_counts * np.log(pull)
    samples = prior.draw_tables(
        np.full(4000, 600), np.full(4000, pull), np.random.default_rng(0)
    )
    exact_mean = np.average(table_counts, weights=np.exp(logits - logits.max()))
    assert samples.mean() == pytest.approx(exact_mean, rel=0.05)


def test_counts_are_exact_and_model_is_independent_of_row_order(documents, odd_rows):
    training = [
        *odd_rows,
        (1, "The cat\tthe CAT the É"),
        (2, "abcdefghi abcdefgh\0 " * 300),
    ]
    rows = [*training, (3, "the é abcdefgh cat")]
    scores, reordered_scores = (
        score_documents(documents(rows), fit_pitman_yor(docs, FAST_SAMPLER)).collect()
        for docs in (documents(training), documents(training[::-1], 5))
    )
    expected = plain.unigram_scores(
        [text for _, text in training], [text for _, text in rows]
    )
    assert_same_rows(
        [row[:4] for row in scores], [(i, *e) for (i, _), e in zip(rows, expected)]
    )
    assert_same_rows(scores, reordered_scores)


def test_probabilities_follow_the_predictive_rule(documents):
    # Each of the three tokens occurs once, so only one seating arrangement is possible.
    model = fit_pitman_yor(documents(["a b"]), FAST_SAMPLER)
    p_unseen = (1 + 0.5 * 3) / (1 + 3) / 4
    p_unigram = 0.5 / (1 + 3) + p_unseen
    p_bigram = 0.5 / 2 + 0.75 * p_unigram
    backoff = 0.75
    assert 3 * p_unigram + p_unseen == 1
    expected = [p_bigram**3, backoff * p_unigram, backoff * p_unseen * p_unigram]
    scores = (
        score_documents(documents(["a b", "", "c"]), model).orderBy("doc_id").collect()
    )
    assert [10**row.score for row in scores] == pytest.approx(expected)
    assert scores[0].perplexity == pytest.approx(1 / p_bigram)


def test_fits_and_scores_empty_input(documents):
    model = fit_pitman_yor(documents([]), FAST_SAMPLER)
    assert score_documents(documents(["a"]), model).collect() == [
        (0, 2, 0, 0.0, 0.0, 1.0)
    ]
    assert score_documents(documents([]), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(sample, texts):
    rows = sample.run(queries.language_model_scores).orderBy("doc_id").collect()
    training = [text for (_, text), row in zip(texts, rows) if not row.held_out]
    expected = plain.unigram_scores(training, [text for _, text in texts])
    assert_same_rows(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows], expected
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
