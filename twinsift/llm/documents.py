"""Telling documents apart, finding exact copies, and handing results back to the rows they belong to."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    sequence,
    sha2,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from twinsift.functions.columns import named
from twinsift.operators.skew import lookup_join
from twinsift.sizing import broadcast_if_small, repartition_across_cores
from twinsift.storage import materialize, materialize_with_cleanup


def text_or_empty(name: str) -> Column:
    """Refer to a text column, reading null as empty."""
    return coalesce(named(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Return the non-empty stretches of a text between the matches of a pattern."""
    return F.filter(split(text, separators), lambda word: word != "")


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Identify a row by its ``id`` and a hash of its text, which tells apart rows with a null or reused id."""
    return struct(
        named(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    ).alias("key")


def join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Add to ``rows`` the columns of stored ``results``, which hold at most one row per ``key``."""
    added = [name for name in results.columns if name != "key"]
    kept = [name for name in rows.columns if name.lower() not in added]
    # Columns cross the join one by one under neutral names, so that those which nobody selects are never read.
    carried = (named(name).alias(f"_{place}") for place, name in enumerate(kept))
    joined = rows.select(key, *carried).join(broadcast_if_small(results), "key", "left")
    return joined.drop("key").toDF(*kept, *added)


def find_exact_duplicates(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Store each document's ``key``, ``n_bytes``, ``n_rows`` with its id, and ``first_id`` with the very same text.

    A document is an id with one text. Rows without an id aren't listed, repeated rows are listed once, and of
    different texts under one id only the one with the smallest digest is.
    """

    def compute() -> DataFrame:
        text = text_or_empty(text_column)
        digest = unhex(sha2(text, 256))
        size = octet_length(text)
        entry = struct(
            digest.alias("digest"),
            row_key(id_column, text_column),
            size.alias("n_bytes"),
        )
        rows = docs.filter(named(id_column).isNotNull()).select(
            named(id_column).alias("id"), entry.alias("entry")
        )
        by_id = (
            materialize(rows)
            .groupBy("id")
            .agg(F.min("entry").alias("entry"), F.count("*").alias("n_rows"))
        )
        entries = materialize(by_id.select("id", "entry.*", "n_rows"))
        groups = entries.groupBy("digest").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
        found = lookup_join(
            entries,
            materialize(groups.filter("copies > 1")),
            "digest",
            "left",
            spread_by="id",
        )
        return found.select(
            "key",
            "n_bytes",
            "n_rows",
            coalesce("first_id", "id").cast("bigint").alias("first_id"),
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def select_unique_documents(
    docs: DataFrame, copies: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``text``, once each, of the documents that are the first with their text in ``copies``."""
    firsts = copies.filter("key.id = first_id").select("key", "n_rows")
    keyed = repartition_across_cores(
        docs.select(
            row_key(id_column, text_column), text_or_empty(text_column).alias("text")
        )
    )
    texts = keyed.join(broadcast_if_small(firsts), "key")
    if firsts.filter("n_rows > 1").count():
        texts = texts.filter("n_rows = 1").union(texts.filter("n_rows > 1").distinct())
    return texts.select(col("key.id").cast("bigint").alias("doc_id"), "text")
