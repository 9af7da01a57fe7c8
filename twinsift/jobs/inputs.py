"""Shared setup for single-table jobs: read and count the input, resolve the key columns, and build the match key."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from twinsift.functions.keys import with_match_key
from twinsift.functions.selection import Selection, resolve_columns
from twinsift.operators.labels import validate_no_reserved_columns
from twinsift.sources.csv_files import Schema, read_csv
from twinsift.storage import materialize

logger = logging.getLogger(__name__)

INPUT_ORDER_COLUMN = "_input_order"


@dataclass(frozen=True)
class KeyedInput:
    """An input with its ``match_key``. ``id_columns`` is empty when the input order is used as a surrogate id."""

    rows: DataFrame
    row_count: int
    tiebreak: str
    id_columns: tuple[str, ...]


def open_input(
    spark: SparkSession,
    source: str | DataFrame,
    selection: Selection,
    id_column: str | None,
    schema: Schema | None,
) -> KeyedInput:
    """Load a DataFrame or a CSV with a header. Ties on the key are broken by ``id_column``, or else by input order."""
    if not isinstance(source, DataFrame):
        df = read_csv(
            spark,
            source,
            schema,
            order_column=None if id_column else INPUT_ORDER_COLUMN,
        )
    elif id_column:
        df = source
    else:
        df = materialize(
            source.withColumn(INPUT_ORDER_COLUMN, monotonically_increasing_id())
        )

    columns = [name for name in df.columns if name != INPUT_ORDER_COLUMN]
    validate_no_reserved_columns(df)
    row_count = df.count()
    logger.info(
        "Read %d records (%d with the header) in %d columns.",
        row_count,
        row_count + 1,
        len(columns),
    )
    keyed = with_match_key(df, resolve_columns(columns, selection))
    return KeyedInput(
        keyed,
        row_count,
        id_column or INPUT_ORDER_COLUMN,
        (id_column,) if id_column else (),
    )
