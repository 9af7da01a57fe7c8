"""Compute digests of id lists that may be too large to fit in a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, sort_array
from pyspark.sql.pandas.types import to_arrow_type

from twinsift.functions.columns import named
from twinsift.operators.ordering import RANGE_COLUMN, SortRanges

_ROW_BATCH_SIZE = 10_000


def digest_id_lists(
    materialized_df: DataFrame, group_column: str, id_column: str
) -> DataFrame:
    """Return the hex ``sha256`` of each group's ids, sorted ascending and comma-separated. Null ids are ignored.

    Large groups are sorted and serialised in parallel, one chunk per sort range. SHA-256 itself is sequential, so the
    chunks are then streamed in order through a single hasher, without being concatenated in memory.
    """
    members = materialized_df.select(
        named(group_column).alias("group"), named(id_column).alias("id")
    ).dropna(subset="id")
    group_type = members.schema["group"].dataType
    schema = pa.schema({"group": to_arrow_type(group_type), "sha256": pa.string()})

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["group"].to_pylist(), batch["spelt"])
        )
        for group, group_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, chunk) in enumerate(group_rows):
                hasher.update(b"," if index else b"")
                hasher.update(chunk.as_buffer())
            yield {"group": group, "sha256": hasher.hexdigest()}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = hash_groups(batches)
        while batch_rows := list(islice(digests, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    comma_separated_ids = array_join(
        sort_array(collect_list("id")).cast("array<string>"), ","
    ).alias("spelt")
    ranges = SortRanges.balanced(members, ["group", "id"])
    chunks = (
        ranges.partition(ranges.assign(members))
        .groupBy(RANGE_COLUMN, "group")
        .agg(comma_separated_ids)
    )
    sorted_chunks = chunks.repartition("group").sortWithinPartitions(
        "group", RANGE_COLUMN
    )
    return sorted_chunks.mapInArrow(
        digest_partition, f"group {group_type.simpleString()}, sha256 string"
    ).toDF(group_column, "sha256")
