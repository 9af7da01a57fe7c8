"""Tests for the toxicity classifier's held-out accuracy, full-text scoring and per-language threshold calibration."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm import text_cnn, toxicity
from twinsift.llm.queries import toxicity_scores
from twinsift.llm.text_cnn import fit
from twinsift.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_and_calibrate,
    train_model,
)

DOCUMENTS = f"{plain.DOCUMENTS_SCHEMA}, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def labelled():
    """Return synthetic texts and labels. Words starting with ``zonk`` are placeholders for abusive language."""
    rng = random.Random(12)
    labels = [i % 4 == 0 for i in range(300)]
    return [
        f"{plain.random_text(rng, 30)} {toxic * 'zonkl'}{plain.random_text(rng, 30)}"
        for toxic in labels
    ], labels


def test_held_out_f1_score(spark, data_root):
    labels_by_id = dict(
        plain.read_parquet_rows(data_root / "sf0.1", "labels", "doc_id", "toxic")
    )
    rows = toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for prediction_col in ("predicted", "rejected"):
        held_out_rows = (
            row for row in rows if row.held_out and row.doc_id in labels_by_id
        )
        y_pred, y_true = np.array(
            [(row[prediction_col], labels_by_id[row.doc_id]) for row in held_out_rows]
        ).T
        assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.95


def test_gradients_agree_with_finite_differences(labelled):
    model = fit(pa.array(labelled[0]), labelled[1])
    rng = np.random.default_rng(0)
    model.embeddings, model.filters = rng.normal(
        0, 0.1, model.embeddings.shape
    ), model.filters.astype(float)
    rows = rng.integers(0, 40, (9, 4))
    counts = np.array([9])
    labels = np.array([False])
    embedding_indices, gradients = model.gradients(rows, counts, labels)

    def compute_loss():
        return -np.log1p(-model.gradients(rows, counts, labels)[1]["output_bias"][0])

    for weights, index, gradient in [
        (model.embeddings, (embedding_indices[0], 1), gradients["embeddings"][0, 1]),
        (model.filters, (0, 0, 2), gradients["filters"][0, 0, 2]),
        (model.output, (1, 0), gradients["output"][1, 0]),
    ]:
        base_loss = compute_loss()
        weights[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient, rel=1e-3, abs=1e-7
        )


def test_ambiguous_word_is_toxic_only_when_repeated():
    rng = random.Random(14)

    def make_text(count):
        # "zonk" is a placeholder for an insult that also has a benign meaning.
        return " ".join(
            f"{plain.random_text(rng, 15)} {'zonk' * (i < count)}" for i in range(4)
        )

    counts = [0, 0, 0, 0, 0, 0, 1, 3, 4] * 60
    model = fit(pa.array(map(make_text, counts)), [count > 1 for count in counts])
    assert list(model.score(pa.array(map(make_text, counts[:45]))) >= 0.5) == [
        count > 1 for count in counts[:45]
    ]


def test_batch_scores_match_individual_scores(labelled):
    model = fit(pa.array(labelled[0]), labelled[1])
    texts = ["", "zonkl", *labelled[0][:9], "?", ""]
    assert model.score(pa.array(texts)) == pytest.approx(
        [model.score(pa.array([text]))[0] for text in texts], abs=1e-5
    )


def test_edge_cases_and_toxic_word_at_end_of_long_text(spark, labelled):
    texts, labels = labelled
    long_text = plain.random_text(random.Random(13), 500_000)
    edge_cases = [
        (None, None, None),
        (900, "", "new"),
        (900, "?!", None),
        (901, long_text, "en"),
        (902, f"{long_text},ZONKLY!", "en"),
    ]
    docs = plain.table(
        spark,
        [
            *((doc_id, text, "en") for doc_id, text in enumerate(texts)),
            *edge_cases,
            edge_cases[1],
        ],
        DOCUMENTS,
    )
    docs = plain.add_conflicting_columns(docs, "score", "threshold", "toxic")
    labels_df = plain.table(
        spark,
        [*enumerate(map(int, labels)), (0, 0), (900, None), (None, 1), (777, 1)],
        LABELS_SCHEMA,
    )
    model = train_model(docs, labels_df)
    filtered_df = drop_toxic(docs, model, calibrate_thresholds(docs, labels_df, model))
    clean_ids = [doc_id for doc_id, toxic in enumerate(labels) if not toxic]
    assert filtered_df.columns == docs.columns
    expected = [*clean_ids, None, 900, 900, 900, 901]
    assert_same_rows(
        filtered_df.select("doc_id", "score"), [(doc_id, "mine") for doc_id in expected]
    )


def test_training_sample_is_bounded(spark, labelled):
    df = plain.table(
        spark, zip(range(300), *labelled), "id bigint, text string, toxic boolean"
    )
    assert_same_rows(
        toxicity._sample_training_data(df, 20, 10**9).groupBy("toxic").count(),
        [(False, 10), (True, 10)],
    )
    assert (
        3_000
        < toxicity._sample_training_data(df, 999, 4_000)
        .selectExpr("sum(octet_length(text))")
        .first()[0]
        <= 4_000
    )


def test_calibrates_threshold_per_language(spark):
    class StubModel:
        """Model stub that parses each text as its score."""

        def score(self, texts):
            return texts.cast(pa.float64())

    cases = [
        ("high", "0.705", 0),
        ("high", "0.9", 1),
        (None, "0.1", 0),
        (None, "0.305", 1),
    ] * 10
    cases.append(("rare", "0.905", 0))
    docs = plain.table(
        spark,
        [(doc_id, text, lang) for doc_id, (lang, text, _) in enumerate(cases)],
        DOCUMENTS,
    )
    labels_df = plain.table(spark, enumerate(case[2] for case in cases), LABELS_SCHEMA)
    assert_same_rows(
        calibrate_thresholds(docs, labels_df, StubModel()),
        [("high", 0.71), (None, 0.3), ("rare", 0.5)],
    )


def test_calibration_uses_out_of_fold_scores(spark, monkeypatch):
    """Labels are arbitrary and each text appears three times, so high out-of-fold accuracy would indicate leakage."""
    rng = random.Random(15)
    texts = [
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(3))
        for _ in range(90)
    ] * 3
    labels = np.arange(len(texts)) % 2
    docs = plain.table(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)], DOCUMENTS
    )
    monkeypatch.setattr(
        toxicity, "calibrate_thresholds", lambda docs, labels, scorer, **kwargs: scorer
    )
    model, scorer = train_and_calibrate(
        docs, plain.table(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    )
    assert np.mean((model.score(pa.array(texts)) >= 0.5) == labels) > 0.95
    assert np.mean((scorer.score(pa.array(texts)) >= 0.5) == labels) < 0.65


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_folds_without_text_use_default_threshold(spark, labels):
    docs = plain.table(spark, [(1, None, "en")], DOCUMENTS)
    classified_df = classify_toxicity(
        docs, *train_and_calibrate(docs, plain.table(spark, labels, LABELS_SCHEMA))
    )
    assert collect_rows(classified_df.select("threshold", "rejected")) == [(0.5, False)]


def test_rejects_no_documents_without_labels(spark):
    docs = plain.table(spark, [(1, "words", "en")], DOCUMENTS)
    labels_df = plain.table(spark, [], LABELS_SCHEMA)
    model = train_model(docs, labels_df)
    thresholds = calibrate_thresholds(docs, labels_df, model)
    assert collect_rows(
        classify_toxicity(docs, model, thresholds).select("rejected")
    ) == [(False,)]
    assert collect_rows(classify_toxicity(docs.limit(0), model, thresholds)) == []


def test_forward_pass_matches_reference_implementation():
    rng = random.Random(1)
    texts = [plain.random_text(rng, n_words) for n_words in (0, 1, 2, 3, 9, 60) * 8]
    model = fit(pa.array(texts), np.array(["a" in text[:9] for text in texts]))
    width = model.filters.shape[1]
    for text, score in zip(texts, model.score(pa.array(texts))):
        _, codes, hashes = text_cnn._featurize(pa.array([text]))
        word_vectors = [
            model.embeddings[model._rows(hashes[code])].sum(axis=0) for code in codes
        ]
        logit = model.output_bias[0]
        for filter_index, weights in enumerate(model.filters):
            windows = (
                [(pos - start, vector) for pos, vector in enumerate(word_vectors)]
                for start in range(-width, len(word_vectors))
            )
            responses = (
                sum(
                    weights[offset] @ vector
                    for offset, vector in window
                    if 0 <= offset < width
                )
                for window in windows
            )
            for rank, response in enumerate(
                sorted(responses, reverse=True)[: len(model.output)]
            ):
                logit += model.output[rank, filter_index] * max(
                    response + model.filter_bias[filter_index], 0
                )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)
