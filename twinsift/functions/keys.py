"""Match keys: the selected columns of a record concatenated into one string.

Formatting affects which values match, so it is standardized here to follow how pandas prints a row:
``nan`` for a missing value, ``True`` and ``False``, and Python's ``repr`` for floats (``7.0``, ``1e+16``).
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    concat_ws,
    forall,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, IntegralType

from twinsift.functions.columns import named

MISSING_TEXT = "nan"

_FLOAT_TYPES = (FloatType, DoubleType)
_NOT_LETTER_OR_NUMBER = re.compile(r"[\W_]+")


def with_match_key(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``match_key`` column that concatenates the given columns in order, separated by single spaces."""
    return records.withColumn("match_key", match_keys(records, [columns])[0])


def match_keys(records: DataFrame, selections: Sequence[Sequence[str]]) -> list[Column]:
    """Return one match key expression for each column selection.

    An integer is formatted as a float if its column contains any null, or if all key columns are numeric and
    at least one is a float. The null check costs one scan and only runs if integer columns are selected.
    """
    types = {
        name: records.schema[name].dataType
        for selection in selections
        for name in selection
    }
    int_columns = [
        name for name, data_type in types.items() if isinstance(data_type, IntegralType)
    ]
    float_columns = {
        name for name, data_type in types.items() if isinstance(data_type, _FLOAT_TYPES)
    }
    if int_columns:
        null_flags = records.agg(
            *(bool_or(named(name).isNull()) for name in int_columns)
        ).first()
        float_columns.update(
            name for name, has_null in zip(int_columns, null_flags) if has_null
        )

    def build_key(selection: Sequence[str]) -> Column:
        widen_all = float_columns.union(int_columns).issuperset(
            selection
        ) and not float_columns.isdisjoint(selection)
        widened = {name for name in int_columns if widen_all or name in float_columns}
        return concat_key_parts(
            [
                format_value(
                    named(name), DoubleType() if name in widened else types[name]
                )
                for name in selection
            ]
        )

    return [build_key(selection) for selection in selections]


def csv_match_key(values: Column, types: Column) -> Column:
    """Build a match key from arrays of CSV values and their inferred types, using the rules of ``match_keys``."""
    widen_all = array_contains(types, "float") & forall(
        types, lambda dtype: dtype.isin("integer", "float")
    )

    def as_float(value: Column, dtype: Column) -> Column:
        widened = when(
            (dtype == "integer") & widen_all, value.try_cast("bigint").cast("double")
        )
        return when(dtype == "float", value.try_cast("double")).otherwise(widened)

    def as_text(value: Column, dtype: Column) -> Column:
        integer_text = value.try_cast("bigint").cast("string")
        return (
            when(dtype == "integer", integer_text)
            .when(dtype == "boolean", initcap(value))
            .otherwise(value)
        )

    key_parts = zip_with(
        format_floats(zip_with(values, types, as_float)),
        zip_with(values, types, as_text),
        lambda float_text, fallback_text: coalesce(float_text, fallback_text),
    )
    return array_join(key_parts, " ", MISSING_TEXT)


def concat_key_parts(parts: Sequence[Column]) -> Column:
    """Concatenate key parts with single spaces, replacing nulls with ``nan``. No parts yields an empty key."""
    return concat_ws(" ", *(coalesce(part, lit(MISSING_TEXT)) for part in parts))


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value of the given type as a string; null and NaN become null."""
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, FloatType):
        # Cast to string before widening so that a single-precision 0.1 doesn't become 0.10000000149011612.
        value = value.cast("string")
    if isinstance(data_type, _FLOAT_TYPES):
        return format_floats(array(value.cast("double")))[0]
    return value.cast("string")


def format_floats(numbers: Column) -> Column:
    """Format each double in an array as the shortest decimal that round-trips; null and NaN become null.

    A plain cast isn't always shortest before Java 19 (2e23 becomes 1.9999999999999998E23), hence the UDF.
    """

    def format_batch(arrays: pa.Array) -> pa.Array:
        texts = (
            None if number is None or number != number else repr(number)
            for number in arrays.values.to_pylist()
        )
        return pa.ListArray.from_arrays(
            arrays.offsets, pa.array(texts, pa.string()), mask=arrays.is_null()
        )

    return arrow_udf(format_batch, "array<string>")(numbers)


def normalized_text(text: Column) -> Column:
    """Case-fold, strip accents, collapse non-alphanumeric characters to single spaces, and trim.

    ASCII text, the common case, is processed entirely in the JVM.
    """

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (value and _normalize_unicode(value) for value in texts.to_pylist()),
            pa.string(),
        )

    is_ascii = octet_length(text) == length(text)
    normalized_ascii = lower(trim(regexp_replace(text, "[^0-9A-Za-z]+", " ")))
    return when(is_ascii, normalized_ascii).otherwise(
        arrow_udf(normalize_batch, "string")(when(~is_ascii, text))
    )


def _normalize_unicode(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    unaccented = "".join(
        character
        for character in decomposed
        if unicodedata.category(character)[0] != "M"
    )
    return _NOT_LETTER_OR_NUMBER.sub(" ", unaccented.casefold()).strip()
