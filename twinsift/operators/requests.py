"""Batch matching of requests. A request is a ``request_id``, ``file_id``, ``column_selection`` and ``threshold``.

Column selections and types are treated as data, so a single query plan handles every request and file schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from twinsift.functions.keys import csv_match_key
from twinsift.functions.selection import parse_selection
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.labels import label_counts, label_keyed
from twinsift.operators.skew import salted_join
from twinsift.sources.uploads import (
    STATUS_OK,
    describe_upload_columns,
    explode_upload_records,
)
from twinsift.storage import materialize

# Requests are joined to their file in chunks of this many records, so that a huge file isn't a hot join key.
_RECORDS_PER_CHUNK = 500


def create_request_per_file(
    uploads: DataFrame, selection: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Create one request per file with the same selection and threshold, using the file id as the request id."""
    return uploads.select(
        col("file_id").alias("request_id"),
        "file_id",
        lit(selection).alias("column_selection"),
        lit(threshold).alias("threshold"),
    )


def resolve_selections(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return one row per selection entry on a readable file, with its resolved column or the reason it is ignored."""
    headers = uploads.filter(col("status") == STATUS_OK).select(
        "file_id", "column_names", "column_count"
    )
    entries = parse_selection(col("column_selection"), col("column_count"))
    return (
        salted_join(requests, headers, "file_id", spread_by="request_id")
        .select(
            "request_id", "column_names", posexplode(entries).alias("entry_no", "entry")
        )
        .select(
            "request_id",
            "entry_no",
            "entry.*",
            get("column_names", "entry.column_no").alias("column_name"),
        )
    )


def build_keyed_records(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Materialize one row per request and record of its file, with ``threshold``, ``fields`` and ``match_key``."""
    chunks = _build_request_chunks(requests, uploads)
    records = explode_upload_records(uploads).withColumn(
        "chunk", expr(f"record_no div {_RECORDS_PER_CHUNK}")
    )
    joined = salted_join(
        chunks,
        records,
        ["file_id", "chunk"],
        spread_by="request_id",
        fan_out=_RECORDS_PER_CHUNK,
    )
    key = csv_match_key(_select_chosen_values("fields"), col("chosen_types")).alias(
        "match_key"
    )
    return materialize(
        joined.select("request_id", "file_id", "record_no", "threshold", "fields", key)
    )


def label_requests(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Label each request's records independently of other requests, using that request's threshold."""
    labelled = label_keyed(
        build_keyed_records(requests, uploads),
        "record_no",
        col("threshold"),
        within=["request_id"],
    )
    return labelled.drop("threshold")


def summarize_requests(
    requests: DataFrame, uploads: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Return one row per request with its ``status``, the names of its ``fields``, and reconciled label counts.

    The status is that of the file, or ``unknown_file``. Counts are null for a request that couldn't run.
    """
    files = uploads.select("file_id", "status", "column_names", "record_count")
    joined = salted_join(
        requests.select("request_id", "file_id"),
        files,
        "file_id",
        "left",
        spread_by="request_id",
    )
    counts = labelled.groupBy("request_id").agg(*label_counts())
    count_columns = {
        name: when(col("status") == STATUS_OK, coalesce(name, lit(0)))
        for name in counts.columns[1:]
    }
    return (
        joined.join(counts, "request_id", "left")
        .withColumns(count_columns)
        .withColumn("reconciles", expr("firsts + duplicates + uniques = record_count"))
        .drop("record_count")
        .fillna({"status": "unknown_file"})
    )


def _build_request_chunks(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Materialize one row per runnable request and file ``chunk``, with its ``chosen`` columns and their types."""
    ordered_types = sort_array(collect_list(struct("column_no", "column_type")))[
        "column_type"
    ]
    file_schemas = (
        describe_upload_columns(uploads)
        .groupBy("file_id")
        .agg(ordered_types.alias("types"))
        .join(uploads.select("file_id", "record_count"), "file_id")
    )
    entries = parse_selection(col("column_selection"), size("types"))
    return materialize(
        salted_join(requests, file_schemas, "file_id", spread_by="request_id")
        .withColumn("chosen", array_compact(entries["column_no"]))
        .select(
            "request_id",
            "file_id",
            coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold"),
            "chosen",
            _select_chosen_values("types").alias("chosen_types"),
            explode(expr(f"sequence(0, record_count div {_RECORDS_PER_CHUNK})")).alias(
                "chunk"
            ),
        )
    )


def _select_chosen_values(array_column: str) -> Column:
    return transform("chosen", lambda column_no: get(array_column, column_no))
