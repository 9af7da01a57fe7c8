"""Parquet output tables for streaming jobs, with one partition directory per micro-batch.

A replayed batch overwrites its own partition, and readers see only committed partitions. Together with the stream's
checkpoint, this provides exactly-once output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, rank

from twinsift.functions.columns import named, struct_of
from twinsift.sizing import get_rows_per_task
from twinsift.storage import list_paths

# Batch ID for any data a job writes before its first micro-batch.
INITIAL_BATCH_ID = -1

_NUM_BUCKETS = 2**16
_MAX_PUSHDOWN_RANGES = 128


def get_rows_per_cluster(spark: SparkSession) -> int:
    """Return the row count of the smallest independently readable unit of a clustered table."""
    return max(get_rows_per_task(spark) // 100, 2)


def compute_bucket(columns: Sequence[str]) -> Column:
    """Hash the given columns to a bucket ID, used to cluster a table for lookups on those columns."""
    return pmod(
        F.hash(*(named(name).cast("string") for name in columns)), lit(_NUM_BUCKETS)
    )


def collect_cluster_ids(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct bucket or zone IDs in ascending order."""
    return sorted(
        cluster_id for (cluster_id,) in df.select(column).distinct().collect()
    )


def build_cluster_filter(column: str, cluster_ids: Collection[int]) -> Column:
    """Build a filter on bucket or zone IDs, including the range predicates that Parquet needs to skip pages."""
    ids = sorted(set(cluster_ids))
    if not ids:
        return lit(False)
    indices_by_gap = sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])
    starts = sorted(
        [
            0,
            *(
                i
                for i in indices_by_gap[:_MAX_PUSHDOWN_RANGES]
                if ids[i] > ids[i - 1] + 1
            ),
        ]
    )
    bounds = [
        (ids[start], ids[end - 1]) for start, end in pairwise([*starts, len(ids)])
    ]
    range_filter = expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in bounds)
    )
    if sum(high - low + 1 for low, high in bounds) == len(ids):
        return range_filter
    # Encode the IDs as a bitmap, because Parquet would check every page against each value of an IN list.
    bitmap = [0] * ((ids[-1] - ids[0]) // 32 + 1)
    for cluster_id in ids:
        bitmap[(cluster_id - ids[0]) // 32] |= 1 << (cluster_id - ids[0]) % 32
    pos = f"({column} - {ids[0]})"
    return range_filter & expr(
        f"bit_get(get(from_json('{bitmap}', 'array<long>'), {pos} >> 5), {pos} & 31) = 1"
    )


class AppendTable:
    """A table to which each batch appends rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(
        self, df: DataFrame, batch_id: int, cluster_by: str | None = None
    ) -> None:
        """Write one batch. If ``cluster_by`` is set, sort by it and use small pages to enable page skipping."""
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if cluster_by:
            df = df.orderBy(cluster_by)
            options["parquet.page.row.count.limit"] = str(
                get_rows_per_cluster(self.spark)
            )
        df.write.mode("overwrite").options(**options).parquet(
            f"{self.path}/batch={batch_id}"
        )

    def batches(self, after: float = -math.inf, before: float = math.inf) -> list[int]:
        """List the committed batch IDs strictly between ``after`` and ``before``, in ascending order."""
        markers = list_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"batch=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(batch_id for batch_id in batch_ids if after < batch_id < before)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been written to {self.path} yet.")
        partition_paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return self.spark.read.option("basePath", self.path).parquet(*partition_paths)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it writes.

    A batch writes only its changes. Every ``snapshot_every`` batches they are compacted into a snapshot, so a read
    merges one snapshot with a bounded number of change batches. Older partitions are no longer read, and are left to
    the storage's retention policy.

    Args:
        cluster_by: bucket or zone column to sort snapshots by, so that a filter from ``build_cluster_filter`` can skip
            unrelated pages. A clustered table is also compacted whenever its changes exceed the last snapshot in size.
        rearrange: callback that takes a new snapshot and its batch ID, and reassigns the rows' cluster IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 25,
        *,
        cluster_by: str | None = None,
        rearrange: Callable[[DataFrame, int], DataFrame] = lambda df, batch_id: df,
    ) -> None:
        self.keys = keys
        self.snapshot_every = snapshot_every
        self.cluster_by = cluster_by
        self.rearrange = rearrange
        self.snapshots = AppendTable(spark, f"{path}/snapshots")
        self.changes = AppendTable(spark, f"{path}/changes")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of changed rows, compacting into a snapshot when due."""
        self.changes.write(df, batch_id)
        snapshot_ids = self.snapshots.batches(before=batch_id)
        if (batch_id + 1) % self.snapshot_every == 0 or (
            self.cluster_by and self._is_outgrown(snapshot_ids, batch_id)
        ):
            self.write_snapshot(self._merged(snapshot_ids, batch_id + 1), batch_id)

    def write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the table's state after the given batch."""
        self.snapshots.write(self.rearrange(df, batch_id), batch_id, self.cluster_by)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's state before the given batch, or its latest state by default."""
        return self._merged(self.snapshots.batches(before=before), before)

    def _is_outgrown(self, snapshot_ids: list[int], batch_id: int) -> bool:
        uncompacted_ids = self.changes.batches(
            after=max(snapshot_ids, default=-math.inf), before=batch_id + 1
        )
        change_count = self.changes.read_batches(uncompacted_ids).count()
        if change_count <= get_rows_per_cluster(self.changes.spark):
            return False
        return (
            not snapshot_ids
            or change_count > self.snapshots.read_batches(snapshot_ids[-1:]).count()
        )

    def _merged(self, snapshot_ids: list[int], before: float) -> DataFrame:
        batch_ids = self.changes.batches(
            after=max(snapshot_ids, default=-math.inf), before=before
        )
        if not batch_ids:
            return self.snapshots.read_batches(snapshot_ids[-1:]).drop("batch")
        changes = self.changes.read_batches(batch_ids)
        changed_keys = changes.select(struct_of(self.keys).alias("_changed"))
        if len(batch_ids) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*map(named, self.keys)).orderBy(desc("batch"))
            )
            changes = changes.withColumn("_age", recency_rank).filter(col("_age") == 1)
        changes = changes.drop("batch", "_age")
        if not snapshot_ids:
            return changes
        snapshot = self.snapshots.read_batches(snapshot_ids[-1:]).drop("batch")
        return snapshot.join(
            changed_keys, struct_of(self.keys) == col("_changed"), "left_anti"
        ).unionByName(changes)
