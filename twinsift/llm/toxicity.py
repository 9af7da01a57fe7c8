"""Score documents for toxicity with a convolutional classifier, and filter them using per-language thresholds.

Scores depend only on the text; the language only selects the rejection threshold.
A model is overconfident on its training data, so thresholds are calibrated by cross-fitting: every labelled text gets
an out-of-fold score, and no labels have to be held out from the final model.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from twinsift.functions.columns import named
from twinsift.llm.batches import hash_words, slice_bounds
from twinsift.llm.documents import join_results, text_or_empty
from twinsift.llm.text_cnn import TextCNN, fit
from twinsift.sizing import broadcast_if_small, repartition_across_cores
from twinsift.storage import materialize, scratch_scope, materialize_with_cleanup

DEFAULT_THRESHOLD = 0.5
SAMPLE_DOCUMENTS = 10_000
SAMPLE_BYTES = 32 * 2**20
NUM_FOLDS = 3

_THRESHOLD_STEPS = 100
# Regularize toward the default: each 0.1 shift must avoid more than one error, so a few labels can't skew a threshold.
_THRESHOLD_SHIFT_PENALTY = 10


@dataclass(frozen=True)
class CrossFittedModels:
    """One model per held-out fold. Folds are assigned by text hash, so duplicate texts share a fold."""

    models: Sequence[TextCNN]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score each text with the model that held out its fold."""
        scores = np.empty(len(texts))
        fold_ids = _assign_folds(texts, len(self.models))
        for fold, model in enumerate(self.models):
            if (in_fold := fold_ids == fold).any():
                scores[in_fold] = model.score(texts.filter(in_fold))
        return scores


def train_and_calibrate(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    folds: int = NUM_FOLDS,
) -> tuple[TextCNN, DataFrame]:
    """Return a model trained as in ``train_model``, and thresholds calibrated by cross-fitting with ``folds`` folds."""
    if folds < 2:
        raise ValueError("Cross-fitting needs at least two folds.")
    model, *fold_models = _fit_models(
        docs, labels, id_column, text_column, sample_documents, sample_bytes, folds
    )
    columns = {
        "id_column": id_column,
        "text_column": text_column,
        "language_column": language_column,
    }
    return model, calibrate_thresholds(
        docs, labels, CrossFittedModels(fold_models), **columns
    )


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextCNN:
    """Fit the classifier in a single task, on a bounded, hash-based sample of the labelled documents.

    ``labels`` contains ``id_column`` and ``toxic`` (0 or 1). Null labels and null ids are ignored, and a document with
    conflicting labels is treated as toxic. If either class has no examples, the model scores every text as non-toxic.

    Args:
        sample_documents: maximum number of training documents. Each class is limited to half.
        sample_bytes: maximum total text size in bytes. Each class is limited to half, and texts are never truncated.
    """
    return _fit_models(
        docs, labels, id_column, text_column, sample_documents, sample_bytes, folds=0
    )[0]


def toxicity_score(
    model: TextCNN | CrossFittedModels, text_column: str = "text"
) -> Column:
    """Return a column that scores each full text from 0 to 1 without a shuffle. Null texts are scored as empty."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.score(texts)) for texts in batches)

    return score(make_valid_utf8(text_or_empty(text_column)))


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCNN | CrossFittedModels,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Materialize the ``threshold`` for each ``language`` that minimizes errors across all its labelled documents.

    Null is treated as its own language. Labels are interpreted as in ``train_model`` and should be held out from
    training; use ``train_and_calibrate`` if there is only one labelled dataset.
    """

    def compute() -> DataFrame:
        labelled = _join_labels(
            repartition_across_cores(docs),
            labels,
            id_column,
            text_column,
            named(language_column),
        )
        score_bucket = floor(toxicity_score(model) * _THRESHOLD_STEPS).alias("level")
        histogram = (
            labelled.select("language", "toxic", score_bucket)
            .groupBy("language", "toxic", "level")
            .count()
        )
        candidates = histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        is_misclassified = (col("level") >= col("step")) != col("toxic")
        errors = candidates.groupBy("language", "step").agg(
            F.sum(is_misclassified.cast("int") * col("count")).alias("errors")
        )
        threshold = col("step") / _THRESHOLD_STEPS
        cost = col("errors") + _THRESHOLD_SHIFT_PENALTY * F.abs(
            threshold - DEFAULT_THRESHOLD
        )
        return errors.groupBy("language").agg(
            min_by(threshold, struct(cost, "step")).alias("threshold")
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def classify_toxicity(
    docs: DataFrame,
    model: TextCNN,
    thresholds: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add the columns ``score``, ``threshold`` (per language) and ``rejected`` (``score >= threshold``).

    Languages without a threshold use ``DEFAULT_THRESHOLD``. Each row is classified independently, regardless of its id.
    """
    thresholds_by_language = thresholds.select(
        struct("language").alias("key"), "threshold"
    )
    joined = join_results(
        repartition_across_cores(docs),
        struct(named(language_column).alias("language")).alias("key"),
        thresholds_by_language,
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    scored = joined.withColumns(
        {"score": toxicity_score(model, text_column), "threshold": threshold}
    )
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame,
    model: TextCNN,
    thresholds: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Filter out the rows that ``classify_toxicity`` rejects, and return the rest unchanged."""
    inputs = [named(text_column).alias("text"), named(language_column).alias("lang")]
    packed = docs.select(struct("*").alias("row"), *inputs)
    return (
        classify_toxicity(packed, model, thresholds)
        .filter(~col("rejected"))
        .select("row.*")
    )


def _fit_models(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    sample_documents: int,
    sample_bytes: int,
    folds: int,
) -> list[TextCNN]:
    """Fit one model on the full sample, then one per held-out fold. Training is sequential to limit peak memory."""

    def train(sample: pa.Table) -> pa.Table:
        sorted_sample = sample.sort_by("draw")
        texts = sorted_sample["text"].chunk(0)
        toxic = sorted_sample["toxic"].to_numpy()
        train_masks = (_assign_folds(texts, folds) != fold for fold in range(folds))
        models = [
            fit(texts, toxic),
            *(fit(texts.filter(mask), toxic[mask]) for mask in train_masks),
        ]
        return pa.table({"weights": [pickle.dumps([vars(model) for model in models])]})

    with scratch_scope(docs.sparkSession):
        labelled = _join_labels(docs, labels, id_column, text_column, lit(None))
        sample = _sample_training_data(labelled, sample_documents, sample_bytes)
        result_rows = sample.groupBy().applyInArrow(train, "weights binary").collect()
    if not result_rows:
        return [fit(pa.array([], pa.string()), [])] * (folds + 1)
    return [TextCNN(**weights) for weights in pickle.loads(result_rows[0].weights)]


def _assign_folds(texts: pa.Array, folds: int) -> np.ndarray:
    fold_ids = np.empty(len(texts), np.int64)
    for start, end in slice_bounds(texts):
        fold_ids[start:end] = hash_words(texts[start:end]) % folds
    return fold_ids


def _sample_training_data(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    hashed = labelled.withColumn("draw", xxhash64("id", "text"))
    sizes = materialize(
        hashed.select("draw", "toxic", octet_length("text").alias("size")).distinct()
    )
    eligible = sizes.filter(col("size") <= max_bytes // 2)
    toxic, non_toxic = (
        eligible.filter(predicate).orderBy("draw").limit(max_documents // 2)
        for predicate in ("toxic", "NOT toxic")
    )
    candidates = toxic.union(non_toxic).withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    )
    sampled_keys = materialize(
        candidates.filter(col("so_far") <= max_bytes // 2).select("draw")
    )
    return (
        hashed.join(broadcast_if_small(sampled_keys), "draw")
        .select("draw", "text", "toxic")
        .distinct()
    )


def _join_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    language: Column,
) -> DataFrame:
    labels_by_id = labels.groupBy(named(id_column).alias("id")).agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    text = make_valid_utf8(text_or_empty(text_column))
    texts = docs.select(
        named(id_column).alias("id"), text.alias("text"), language.alias("language")
    )
    return texts.join(broadcast_if_small(materialize(labels_by_id.dropna())), "id")
