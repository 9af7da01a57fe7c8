"""Column expressions for CSV parsing: records, fields, missing values, type inference and column names.

Fields are separated by commas, and records end at LF, CRLF or CR. A field that starts with a double quote extends
to its closing quote and may contain commas, line breaks and doubled quotes; text after that quote is appended.
Other quotes and all backslashes are literal. Lines containing only spaces and tabs are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    concat,
    count,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substr,
    transform,
    when,
)

# Field values treated as missing, matching the pandas 1.x defaults. "None" is not included.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Maps each inferred column type to its Spark SQL type.
SPARK_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "text": "string",
}

# All quantifiers are possessive, so matching takes linear time and constant stack space on input of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_NEXT_RECORD = rf"\G(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*+)'
_FIRST_RECORD_UP_TO_LONE_CR = re.compile(
    rf"(?:[ \t]*+[\r\n])*+{_FIELD}(?:,{_FIELD})*+\r[^\n]"
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|inf) *+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def detect_line_ending(prefix: str) -> str:
    """Return CR if the first record in a CSV prefix ends with a bare CR, otherwise LF."""
    return "\r" if _FIRST_RECORD_UP_TO_LONE_CR.match(prefix) else "\n"


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, including the header."""
    return regexp_extract_all(text, lit(_NEXT_RECORD))


def split_fields(record: Column) -> Column:
    """Split a raw record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        value = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), value).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD)), unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def is_well_formed(text: Column, column_count: Column) -> Column:
    """Check that every quoted field is closed and no record has more than ``column_count`` fields."""
    max_delimiters = (column_count - 1).cast("string")
    pattern = concat(
        lit(rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"),
        max_delimiters,
        lit(r"}+(?:[\r\n]|\z))*+\z"),
    )
    return regexp_like(text, pattern)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends with an unterminated quoted field."""
    return ~text.rlike(rf"\A(?:{_FIELD}(?:[,\r\n]|\z))*+\z")


def missing_as_null(field: Column) -> Column:
    """Replace empty fields and missing-value markers with null."""
    return when(~field.isin(*MISSING_MARKERS), field)


def inferred_type(value: Column, record_count: Column) -> Column:
    """Return an aggregate expression that infers a column's type: ``integer``, ``float``, ``boolean`` or ``text``.

    Missing values must already be null. Integer columns with nulls and all-null columns are inferred as ``float``.
    """

    def all_non_null_satisfy(condition: Column) -> Column:
        return coalesce(bool_and(when(value.isNotNull(), condition)), lit(True))

    all_integers = all_non_null_satisfy(
        when(value.rlike(_INTEGER), value.try_cast("bigint")).isNotNull()
    )
    return (
        when(record_count == 0, "text")
        .when(all_integers & (count(value) == record_count), "integer")
        .when(all_non_null_satisfy(value.rlike(_NUMBER)), "float")
        .when(all_non_null_satisfy(value.rlike(_BOOLEAN)), "boolean")
        .otherwise("text")
    )


def deduplicate_column_names(
    header: Sequence[str | None], identity: Callable[[str], str] = str
) -> list[str]:
    """Return unique column names, such as ``Unnamed: 3`` for an empty field and ``a.1`` for a duplicate ``a``.

    Two names are duplicates if ``identity`` maps them to the same value.
    """
    names: list[str] = []
    duplicate_counts: dict[str, int] = {}
    for index, field in enumerate(header):
        name = field or f"Unnamed: {index}"
        while (normalized_name := identity(name)) in duplicate_counts:
            duplicate_counts[normalized_name] += 1
            name = f"{name}.{duplicate_counts[normalized_name]}"
        duplicate_counts[normalized_name] = 0
        names.append(name)
    return names


def column_names(header: Column) -> Column:
    """Apply ``deduplicate_column_names`` to a column of header arrays."""

    def deduplicate_batch(headers: pa.Array) -> pa.Array:
        return pa.array(
            (
                fields and deduplicate_column_names(fields)
                for fields in headers.to_pylist()
            ),
            pa.list_(pa.string()),
        )

    return arrow_udf(deduplicate_batch, "array<string>")(header)
