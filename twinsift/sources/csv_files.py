"""Read and write CSV files with a header row, using the dialect defined in ``functions.csv_text``."""

from __future__ import annotations

import codecs
import logging
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StructType

from twinsift.functions import csv_text
from twinsift.functions.columns import named
from twinsift.functions.keys import format_value
from twinsift.sizing import get_rows_per_task
from twinsift.sources.csv_splits import (
    MalformedInputError,
    split_into_chunks,
    merge_fragments,
    same_splits,
)
from twinsift.storage import materialize, read_file_prefix

logger = logging.getLogger(__name__)

Schema = StructType | str

_FILE_PREFIX_BYTES = 2**16

# Spark's defaults would trim values, escape with backslashes and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class EmptyInputError(ValueError):
    """Raised when the input exists but has no header or records."""


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header fields, reading only the start of the input.

    Raises:
        FileNotFoundError, EmptyInputError, MalformedInputError
    """
    return _parse_header(*_read_lines(spark, path), path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    order_column: str | None = None,
) -> DataFrame:
    """Parse a CSV file with a header, or a folder of files with the same header, once and materialize the result.

    Missing-value markers become null, blank lines are skipped, and short records are padded with nulls. Large files
    are parsed in parallel by their scan tasks, even if fields contain line breaks; see ``csv_splits``.

    Args:
        schema: column names and types, in order. If omitted, names come from the header and types are
            inferred, which drops the leading zeros of all-digit columns.
        order_column: the name of an extra column for sorting the records in input order.

    Raises:
        FileNotFoundError, EmptyInputError, MalformedInputError
    """
    lines, line_sep = _read_lines(spark, path)
    header = _parse_header(lines, line_sep, path)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if schema is not None and len(schema) != len(header):
        raise MalformedInputError(
            f"{path} has {len(header)} columns, but the schema has {len(schema)}."
        )

    with same_splits(spark):
        records = _materialize_records(
            split_into_chunks(lines, line_sep), header, schema
        )
    raw_columns = [col(f"field_{index}") for index in range(len(header))]

    if schema is None:
        inferred_types = records.agg(
            *(
                csv_text.inferred_type(raw_column, F.count("*"))
                for raw_column in raw_columns
            )
        ).first()
        columns = zip(
            csv_text.deduplicate_column_names(header, identity=str.lower),
            map(csv_text.SPARK_TYPES.get, inferred_types),
        )
    else:
        columns = ((field.name, field.dataType) for field in schema)
    order_columns = [col("place").alias(order_column)] if order_column else []
    typed_columns = (
        raw_column.cast(data_type).alias(name)
        for raw_column, (name, data_type) in zip(raw_columns, columns)
    )
    return records.select(*typed_columns, *order_columns)


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``folder/name`` with one UTF-8 CSV file per partition, with headers. Log and re-raise write errors."""
    formatted_columns = {
        field.name: format_value(named(field.name), field.dataType)
        for field in rows.schema
        if isinstance(field.dataType, (BooleanType, FloatType, DoubleType))
    }
    # Without quotes, a record with a single empty field would be a blank line, which readers skip.
    writer = rows.withColumns(formatted_columns).write.options(
        **_WRITE_OPTIONS, quoteAll=len(rows.columns) == 1
    )
    try:
        writer.mode("overwrite").csv(f"{folder}/{name}")
    except Exception as error:
        logger.error("Could not write %s/%s: %s", folder, name, error)
        raise


def _read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the input lines and the line separator, detected from the header of the first file."""
    try:
        lines = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No such input: {path}") from error
        raise
    line_sep = csv_text.detect_line_ending(_read_uncompressed_prefix(lines))
    return (
        lines if line_sep == "\n" else spark.read.text(path, lineSep=line_sep)
    ), line_sep


def _read_uncompressed_prefix(lines: DataFrame) -> str:
    """Return the decoded prefix of the first file, or an empty string if it is compressed or there are no files."""
    files = lines.inputFiles()
    prefix = (
        read_file_prefix(lines.sparkSession, min(files), _FILE_PREFIX_BYTES)
        if files
        else b""
    )
    try:
        return codecs.getincrementaldecoder("utf-8-sig")().decode(prefix)
    except UnicodeDecodeError:
        return ""


def _parse_header(lines: DataFrame, line_sep: str, path: str) -> list[str]:
    spark = lines.sparkSession
    for attempt in count(1):
        first_lines = lines.select(make_valid_utf8("value")).take(16**attempt)
        text = lit(line_sep.join(line for (line,) in first_lines))
        first_record = csv_text.split_fields(get(csv_text.split_records(text), 0))
        header, has_unclosed_quote = (
            spark.sql("VALUES 0")
            .select(first_record, csv_text.ends_inside_quotes(text))
            .first()
        )
        reached_eof = len(first_lines) < 16**attempt
        if header is not None:
            return header
        if has_unclosed_quote and (
            reached_eof or len(first_lines) > get_rows_per_task(spark)
        ):
            raise MalformedInputError(
                f"The header of {path} opens a quote and doesn't close it."
            )
        if reached_eof:
            raise EmptyInputError(f"{path} is empty.")


def _materialize_records(
    chunks: DataFrame, header: list[str], schema: StructType | None
) -> DataFrame:
    """Parse and materialize the complete records in ``chunks``, then those reassembled from their fragments."""
    parsed = materialize(_parse_chunks(chunks, header, schema))
    error_message = concat("place.file_path", lit(" has "), "fault", lit("."))
    errors_and_fragments = parsed.filter("fault IS NOT NULL OR owner IS NOT NULL")
    first_error, num_fragments = errors_and_fragments.agg(
        F.min(error_message), F.count("owner")
    ).first()
    if first_error:
        raise MalformedInputError(first_error)
    records = parsed.filter("owner IS NULL AND NOT is_header")
    if not num_fragments:
        return records
    fragments = parsed.filter("owner IS NOT NULL").withColumnsRenamed(
        {"is_header": "holds_header", "fragment": "text"}
    )
    return records.union(
        _materialize_records(merge_fragments(fragments), header, schema)
    )


def _parse_chunks(
    chunks: DataFrame, header: list[str], schema: StructType | None
) -> DataFrame:
    """Split chunks into records and fields. Each fragment passes through as a single row with its raw text."""
    is_complete = col("owner").isNull()
    record_array = when(is_complete, csv_text.split_records(col("text"))).otherwise(
        array("text")
    )
    records = chunks.select(
        "place",
        "owner",
        "holds_header",
        posexplode(record_array).alias("number", "record"),
    )
    parsed = records.select(
        col("place").withField("record", col("number")).alias("place"),
        "owner",
        when(~is_complete, col("record")).alias("fragment"),
        expr("holds_header AND number = 0").alias("is_header"),
        when(is_complete, csv_text.split_fields(col("record"))).alias("fields"),
    )
    raw_columns = {
        f"field_{index}": csv_text.missing_as_null(get("fields", index))
        for index in range(len(header))
    }
    header_error = when(
        col("fields") != lit(header), "a header that differs from another file's"
    )
    error_reason = when(col("is_header"), header_error)
    error_reason = error_reason.when(
        size("fields") > len(header), "a record with more fields than the header"
    )
    for name, field in zip(raw_columns, schema or ()):
        cast_failed = (
            col(name).isNotNull() & col(name).try_cast(field.dataType).isNull()
        )
        error_reason = error_reason.when(
            cast_failed,
            f"a value in column {field.name} that is no {field.dataType.simpleString()}",
        )
    return (
        parsed.withColumns(raw_columns).withColumn("fault", error_reason).drop("fields")
    )
