"""Corpus preprocessing pipeline from raw documents to token ids: filter toxic documents, drop near duplicates, remove
repeated passages, drop benchmark-contaminated documents, and tokenize the remainder.

Each stage takes ``(spark, docs, data_dir)``. ``data_dir`` holds the Parquet tables ``documents``, ``labels`` and
``benchmark``. Documents require ``doc_id`` and ``text``, plus ``lang`` for the toxicity thresholds; ``n_chars`` is
updated if present. All stages except the last preserve their input columns.

Null text is treated as empty and stays null, and long texts are never truncated. Identical rows are kept or dropped
together. Rows with a null id are checked for toxicity and contamination, but are never treated as duplicates. Ties are
broken by the smallest id, empty inputs produce empty results, and extra columns pass through, except that the last
stage overwrites ``token_ids`` and ``n_tokens``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from twinsift.llm.bpe import encode
from twinsift.llm.decontamination import drop_contaminated
from twinsift.llm.jaccard import drop_near_duplicates
from twinsift.llm.queries import load_vocabulary, load_training_labels
from twinsift.llm.repeats import remove_repeats, find_repeats
from twinsift.llm.toxicity import drop_toxic, train_and_calibrate
from twinsift.sizing import repartition_across_cores
from twinsift.sources.tables import read_table
from twinsift.storage import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then drop documents scoring at or above their language's toxicity threshold."""
    return drop_toxic(
        docs, *train_and_calibrate(docs, load_training_labels(spark, data_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 100 bytes or more that occurred earlier, and update ``n_chars`` for the modified texts."""
    deduped_df = remove_repeats(
        find_repeats(docs.select("doc_id", "text", struct("*").alias("row")))
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("repeats") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which 5% or more of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and token count, ``n_tokens``."""
    return encode(repartition_across_cores(docs), load_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and deleted once the next is complete."""

    def run_stages(stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        if not upstream_stages:
            return stage(spark, read_table(spark, data_dir, "documents"), data_dir)
        docs = materialize_with_cleanup(spark, partial(run_stages, upstream_stages))
        return stage(spark, docs, data_dir)

    return materialize_with_cleanup(spark, partial(run_stages, PIPELINE_STAGES))
