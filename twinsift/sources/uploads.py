"""Parse uploads from a table with one CSV file per row (``file_id``, ``content``), each with its own schema.

All files are processed in one query plan using built-in expressions. Invalid files get a status instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
    zip_with,
)

from twinsift.functions.csv_text import (
    column_names,
    inferred_type,
    is_well_formed,
    missing_as_null,
    split_fields,
    split_records,
    strip_bom,
)
from twinsift.sizing import get_rows_per_task, repartition_across_cores
from twinsift.storage import materialize

STATUS_OK = "ok"


def validate_uploads(files_df: DataFrame) -> DataFrame:
    """Split each file into raw records and assign a ``status``: ok, missing, empty or malformed.

    ``header``, unique ``column_names``, ``column_count``, ``records`` and ``record_count`` are populated for
    readable files and null otherwise.
    """
    parsed_df = (
        repartition_across_cores(files_df)
        .select("file_id", strip_bom(col("content")).alias("text"))
        .withColumn("lines", split_records(col("text")))
        .withColumn("header", split_fields(get("lines", 0)))
    )
    status = (
        when(col("text").isNull(), "missing")
        .when(
            ~is_well_formed(col("text"), coalesce(array_size("header"), lit(1))),
            "malformed",
        )
        .when(col("header").isNull(), "empty")
        .otherwise(STATUS_OK)
    )
    output_exprs = {
        "header": col("header"),
        "column_names": column_names(col("header")),
        "column_count": array_size("header"),
        "records": F.slice("lines", 2, array_size("lines")),
        "record_count": array_size("lines").cast("long") - 1,
    }
    output_columns = (
        when(col("status") == STATUS_OK, expr).alias(name)
        for name, expr in output_exprs.items()
    )
    return parsed_df.withColumn("status", status).select(
        "file_id", "status", *output_columns
    )


def read_uploads(files_df: DataFrame) -> DataFrame:
    """Materialize the result of ``validate_uploads`` as input for the other functions in this module."""
    return materialize(validate_uploads(files_df))


def unreadable_files(uploads_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the ``reason``."""
    return uploads_df.filter(col("status") != STATUS_OK).select(
        "file_id", col("status").alias("reason")
    )


def explode_upload_records(uploads_df: DataFrame) -> DataFrame:
    """Return one row per record: ``file_id``, ``header``, zero-based ``record_no`` and ``fields``.

    Missing values and absent fields are null. Records of large files are repartitioned across tasks before their
    fields are parsed.
    """

    def explode_raw_records(df: DataFrame) -> DataFrame:
        return df.select(
            "file_id", "header", posexplode("records").alias("record_no", "record")
        )

    is_large = col("record_count") > get_rows_per_task(uploads_df.sparkSession) // 50
    repartitioned_df = explode_raw_records(uploads_df.filter(is_large)).repartition(
        "file_id", "record_no"
    )
    fields = zip_with(
        "header", split_fields(col("record")), lambda _, field: missing_as_null(field)
    )
    records_df = explode_raw_records(uploads_df.filter(~is_large)).unionByName(
        repartitioned_df
    )
    return records_df.select(
        "file_id", "header", col("record_no").cast("long"), fields.alias("fields")
    )


def align_records_by_name(uploads_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Align all files to one schema of string columns, using the first exact header match for each name."""
    columns = (
        get("fields", array_position("header", name).cast("int") - 1).alias(name)
        for name in names
    )
    return explode_upload_records(uploads_df).select("file_id", "record_no", *columns)


def describe_upload_columns(uploads_df: DataFrame) -> DataFrame:
    """Return one row per file and column: ``column_no``, ``column_name``, ``column_type`` and ``missing_count``."""
    values_df = explode_upload_records(uploads_df).select(
        "file_id", posexplode("fields").alias("column_no", "value")
    )
    columns_df = uploads_df.select(
        "file_id",
        "record_count",
        posexplode("column_names").alias("column_no", "column_name"),
    )
    record_count = F.max("record_count")
    # Union the header rows with the values so that columns with no values still get a type.
    types_df = (
        values_df.unionByName(columns_df.drop("column_name"), allowMissingColumns=True)
        .groupBy("file_id", "column_no")
        .agg(
            inferred_type(col("value"), record_count).alias("column_type"),
            (record_count - count("value")).alias("missing_count"),
        )
    )
    return columns_df.drop("record_count").join(types_df, ["file_id", "column_no"])
