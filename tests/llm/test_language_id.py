"""Tests for the GRU network and the language identification built on it."""

import numpy as np
import pytest

from millrace.llm import gru, queries
from millrace.llm.language_id import (
    drop_unidentified,
    identify_languages,
    find_language_spans,
    train_language_model,
)
from tests.llm.plain import generate_words
from tests.support import assert_same_rows

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdefghijklmnop", "zz": "qrstuvwxyzäöü"}


def generate_text(lang, seed, num_words=40):
    return " ".join(generate_words(seed, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(documents):
    rows = [(i, generate_text(lang, i), lang) for lang in ALPHABETS for i in range(20)]
    rows += [(1, None, "no"), (2, "123", "no"), (3, "abc", None)]
    return train_language_model(documents(rows), steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.GRUWeights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    windows = np.array(
        [[1, 2, 3, 1, 2], [3, 3, 1, gru.PADDING, gru.PADDING]], np.uint8
    ).T
    labels = np.array([0, 1])

    def compute_loss():
        label_probs = gru.predict_probabilities(weights, windows)[labels, :, [0, 1]]
        return -np.log(label_probs[label_probs > 0]).mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, windows, labels)
    ):
        step = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(sample):
    labels = dict(sample.sql("SELECT doc_id, lang FROM documents"))
    rows = sample.run(queries.predicted_languages).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_prediction_uses_full_text_and_spans_cover_every_byte(documents, model):
    assert model.languages == ("aa", "zz")
    prefix = generate_text("aa", 1, 500)
    body = generate_text("zz", 2, 1500)
    docs = documents([f"{prefix} {body}", None, ""])
    (prediction,) = identify_languages(docs, model).filter("doc_id = 0").collect()
    assert prediction.lang_pred == "zz" and 0.7 < prediction.score < 0.85
    spans = find_language_spans(docs, model).orderBy("start").collect()
    assert [span.lang for span in spans] == ["aa", "zz"]
    assert abs(spans[0].end - len(prefix)) < 64
    assert (spans[0].start, spans[1].end) == (0, len(prefix) + 1 + len(body.encode()))


def test_texts_without_letters_are_undetermined(documents, odd_rows, model):
    docs = documents([*odd_rows, (1, "12 + 3 \N{ROCKET}")])
    undetermined_df = identify_languages(docs, model).filter(
        "lang_pred = 'und' AND score = 0"
    )
    assert_same_rows(
        undetermined_df.select("doc_id").collect(), zip([901, 902, 903, None, 1])
    )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert_same_rows(
        identified_df.select("doc_id").collect(), zip([904, 905, 905, None])
    )


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0.0)), ([(1, "abc", "aa")], ("aa", 1.0))]
)
def test_supports_models_with_zero_or_one_language(documents, rows, guess):
    model = train_language_model(documents(rows))
    assert identify_languages(documents(["xyz"]), model).collect() == [(0, *guess)]
    assert identify_languages(documents([]), model).collect() == []
