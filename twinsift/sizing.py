"""Task and partition sizing, shared by every operator that splits a table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from twinsift.functions.columns import named

ROWS_PER_TASK_SETTING = "spark.twinsift.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MAX_RANGES_SETTING = "spark.twinsift.maxRanges"
DEFAULT_MAX_RANGES = 65_536

# Below this many rows a task costs more to schedule than to run.
_MIN_ROWS_PER_TASK = 2_000
# Typical size of a Parquet row group, the smallest unit that a scan assigns to a task.
_SPLITTABLE_BYTES = 128 * 2**20

# Approximate maximum rows per group passed to a Python worker. A task processes several groups sequentially.
GROUP_ROWS = 25_000

BROADCAST_BYTES = 32 * 2**20
# Per-row hash table overhead, excluding the values.
_ROW_OVERHEAD_BYTES = 32


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_max_ranges(spark: SparkSession) -> int:
    """Return the maximum number of ranges a sort order is split into. The driver holds three rows per range."""
    return int(
        spark.conf.get(
            MAX_RANGES_SETTING,
            str(max(DEFAULT_MAX_RANGES, get_shuffle_partitions(spark))),
        )
    )


def piece_size(spark: SparkSession, total_rows: int) -> int:
    """Return the rows per partition that divide ``total_rows`` into full task waves, capped at the per-task limit."""
    num_cores = spark.sparkContext.defaultParallelism
    max_rows = get_rows_per_task(spark)
    num_waves = max(math.ceil(total_rows / (num_cores * max_rows)), 1)
    return min(
        max(math.ceil(total_rows / (num_cores * num_waves)), _MIN_ROWS_PER_TASK),
        max_rows,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a stage that is compute-heavy relative to its data size.

    An explicit count stops adaptive query execution from coalescing the partitions based on their size in bytes.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_partitions_for_groups(spark: SparkSession, num_groups: int) -> int:
    """Return the partition count for expensive groups: one per group, up to eight times the shuffle partitions."""
    return min(num_groups, 8 * get_shuffle_partitions(spark))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a materialized table before expensive per-row work, unless its scan already uses all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    uses_all_cores = (
        estimated_bytes >= num_cores * _SPLITTABLE_BYTES
        or len(df.inputFiles()) >= num_cores
    )
    return df if uses_all_cores else df.repartition(num_cores)


def rebalance_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a materialized table before expensive per-row work if its scan partitions are skewed."""
    spark = df.sparkSession
    partition_sizes = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_rows = (
        value or 0
        for value in partition_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    is_balanced = max_rows <= 2 * max(
        total_rows / spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_TASK
    )
    return df if is_balanced else df.repartition(get_shuffle_partitions(spark))


def measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return a materialized table's row count and estimated in-memory size in bytes."""
    column_sizes = (
        _estimate_value_bytes(named(field.name), field.dataType) for field in df.schema
    )
    num_rows, size_bytes = df.agg(
        count("*"), F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES)))
    ).first()
    return num_rows, size_bytes or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a materialized table and return whether it is small enough to broadcast."""
    num_rows, size_bytes = measure_table_size(df)
    return (
        num_rows <= get_rows_per_task(df.sparkSession) and size_bytes <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size allows. Otherwise joins shuffle it as usual."""
    return broadcast(df) if fits_broadcast(df) else df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc
                + _estimate_value_bytes(item, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType, MapType)):
        return coalesce(slot_bytes + octet_length(value.cast("string")), slot_bytes)
    return slot_bytes
