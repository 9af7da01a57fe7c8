"""Parsing of user-supplied column selections: comma-separated, zero-based column indices such as ``2,0,1``.

The selection order determines the key's column order. Entries are deduplicated by exact text, so ``1,1`` selects one
column and ``1, 1`` selects it twice. Invalid entries are ignored, and a reason is reported for each.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract,
    split,
    struct,
    transform,
    when,
    zip_with,
)

logger = logging.getLogger(__name__)

Selection = str | Sequence[int | str]

_INTEGER_PATTERN = r"\s*([+-]?\d+)\s*"


def resolve_columns(columns: Sequence[str], selection: Selection) -> list[str]:
    """Resolve a selection string, or a list of column indices and names, to column names.

    Logs a warning for each ignored entry.

    Raises:
        ValueError: if a list names an unknown column. Silently omitting it from the key would merge distinct records.
    """
    is_string = isinstance(selection, str)
    key_columns = []
    for entry in dict.fromkeys(selection.split(",") if is_string else selection):
        integer_match = re.fullmatch(_INTEGER_PATTERN, str(entry))
        if not is_string and entry in columns:
            key_columns.append(entry)
        elif integer_match is None and not is_string:
            raise ValueError(f"There is no column {entry!r} among {list(columns)}.")
        elif integer_match is None:
            logger.warning(
                "Ignoring %r in the column selection: it is not a whole number.", entry
            )
        elif 0 <= (index := Decimal(integer_match[1])) < len(columns):
            key_columns.append(columns[int(index)])
        else:
            logger.warning(
                "Ignoring %r in the column selection: numbers run from 0 to %d.",
                entry,
                len(columns) - 1,
            )
    logger.info("Key columns: %s", key_columns)
    return key_columns


def parse_selection(selection: Column, column_count: Column) -> Column:
    """Parse a column of selection strings into arrays of (``entry_text``, ``outcome``, ``column_no``) structs.

    The outcome is ``selected``, ``not_integer``, ``negative`` or ``too_large``. Null is parsed as one empty entry.
    """

    def parse_entry(entry: Column, digits: Column) -> Column:
        index = when(digits != "", digits.try_cast("decimal(38, 0)"))
        column_no = when((index >= 0) & (index < column_count), index.try_cast("int"))
        outcome = (
            when(column_no.isNotNull(), "selected")
            .when(digits == "", "not_integer")
            .when(digits.startswith("-"), "negative")
            .otherwise("too_large")
        )
        return struct(
            entry.alias("entry_text"),
            outcome.alias("outcome"),
            column_no.alias("column_no"),
        )

    entries = array_distinct(split(coalesce(selection, lit("")), ","))
    signed_digits = transform(
        entries, lambda entry: regexp_extract(entry, rf"(?U)\A{_INTEGER_PATTERN}\z", 1)
    )
    return zip_with(entries, signed_digits, parse_entry)
