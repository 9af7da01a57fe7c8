"""Read and write Parquet tables in a folder. Table ``name`` is stored as the file or folder ``name.parquet``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream of new files. A backlog is processed at ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a direct path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame backed by the written files."""
    path = f"{folder}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal, so reading them doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
