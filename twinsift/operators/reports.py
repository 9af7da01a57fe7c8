"""Helpers for small report tables with a fixed set of rows that doesn't depend on the data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in zip(*rows)], names=struct_type.names),
        struct_type,
    )


def fill_missing_counts(counts: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Return a row of counts for each of the given ``values`` of ``column``, filling missing counts with zero."""
    schema = counts.select(column).schema.toDDL()
    return (
        create_report_table(counts.sparkSession, zip(values), schema)
        .join(counts, column, "left")
        .fillna(0)
    )
