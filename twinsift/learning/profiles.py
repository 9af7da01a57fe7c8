"""Normalize person records and compute the comparison features used by the match model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from twinsift.functions.columns import named
from twinsift.functions.csv_text import missing_as_null
from twinsift.functions.keys import normalized_text
from twinsift.operators.skew import salted_join
from twinsift.sizing import fits_broadcast, repartition_across_cores
from twinsift.storage import materialize

# Placeholder values from forms and manual data entry, as they appear after normalization.
_PLACEHOLDER_NAMES = ("", "none", "test", "test user", "unknown")
_PLACEHOLDERS = {
    "given_name": _PLACEHOLDER_NAMES,
    "surname": _PLACEHOLDER_NAMES,
    "birth_date": ("", "19000101"),
    "phone": ("",),
    "email": ("",),
}
_TITLE_PATTERN = r"\A(?:dr|miss|mr|mrs|ms|prof) "

# A phone number or email address is a dummy if it has more distinct birth dates than a household would, and no date
# dominates (as it would if the rest were typos in one person's records). Neither threshold depends on register size.
_MAX_HOUSEHOLD_BIRTH_DATES = 5
_MIN_OWNER_SHARE = 1 / 3

# Packing is unambiguous: no cleaned field is empty, and only the postcode, which comes last, can contain a capital X.
_FIELDS = (
    "given_name",
    "surname",
    "birth_date",
    "birth_digits",
    "sex",
    "address",
    "phone",
    "email",
    "postcode",
)
_SEPARATOR = "X"

# Each comparison of the profiles `low` and `high` yields a level: the 1-based index of the first true condition.
# Level 0 is reserved for missing values. All conditions are symmetric, so the order within a pair doesn't matter.
COMPARISONS = {
    "given_name": (
        "given_name_distance = 0",
        "given_name_distance <= 0.2",
        "arrays_overlap(split(low.given_name, ' '), split(high.given_name, ' '))",
        "given_name_distance <= 0.35",
        "startswith(low.given_name, high.given_name) OR startswith(high.given_name, low.given_name)",
        "given_name_distance <= 0.55",
        "given_name_distance > 0.55",
    ),
    "surname": (
        "surname_distance = 0",
        "surname_distance <= 0.2",
        "surname_distance <= 0.45",
        "surname_distance > 0.45",
    ),
    "birth_date": (
        "low.birth_date = high.birth_date",
        "low.birth_digits = high.birth_digits",
        "contains(low.birth_date, high.birth_date) OR contains(high.birth_date, low.birth_date)",
        "birth_date_edits = 1",
        "birth_date_edits = 2",
        "birth_date_edits > 2",
    ),
    "sex": ("low.sex = high.sex", "low.sex != high.sex"),
    "home": (
        "low.postcode = high.postcode AND levenshtein(low.address, high.address, 5) >= 0",
        "low.postcode = high.postcode OR levenshtein(low.address, high.address, 2) >= 0",
        "low.postcode != high.postcode OR low.address != high.address",
    ),
    "phone": ("low.phone = high.phone", "low.phone != high.phone"),
    "email": (
        "low.email = high.email",
        "levenshtein(low.email, high.email, 2) >= 0",
        "low.email != high.email",
    ),
}


def build_person_profiles(people: DataFrame, id_column: str) -> DataFrame:
    """Materialize each person's ``id`` and cleaned fields. Null markers, placeholders and dummy contacts become null."""

    def normalize_text(name: str) -> Column:
        return normalized_text(missing_as_null(col(name)))

    def extract_digits(name: str) -> Column:
        return regexp_replace(name, "[^0-9]", "")

    cleaned = repartition_across_cores(people).select(
        named(id_column).alias("id"),
        regexp_replace(normalize_text("given_name"), _TITLE_PATTERN, "").alias(
            "given_name"
        ),
        normalize_text("surname").alias("surname"),
        extract_digits("date_of_birth").alias("birth_date"),
        when(upper("sex").isin("F", "M"), upper("sex")).alias("sex"),
        lower(missing_as_null(col("address"))).alias("address"),
        missing_as_null(trim("postcode")).alias("postcode"),
        extract_digits("phone").alias("phone"),
        lower(missing_as_null(trim("email"))).alias("email"),
    )
    nullified = {
        name: when(~col(name).isin(*values), col(name))
        for name, values in _PLACEHOLDERS.items()
    }
    # Sorted digits are the same in every date format and are unaffected by transposition errors.
    birth_digits = array_join(sort_array(split("birth_date", "")), "")
    profiles = cleaned.withColumns(nullified).withColumn("birth_digits", birth_digits)
    return _nullify_dummy_contacts(materialize(profiles))


def _nullify_dummy_contacts(profiles: DataFrame) -> DataFrame:
    """Nullify dummy contacts in materialized profiles. Small dummy lists are broadcast to avoid rematerializing."""
    is_dummy = (count("*") > _MAX_HOUSEHOLD_BIRTH_DATES) & (
        F.max("count") <= _MIN_OWNER_SHARE * F.sum("count")
    )
    cleaned = profiles
    for contact in ("phone", "email"):
        birth_date_counts = (
            profiles.dropna(subset=[contact, "birth_date"])
            .groupBy(contact, "birth_date")
            .count()
        )
        dummies = materialize(
            birth_date_counts.groupBy(contact)
            .agg(is_dummy.alias("is_dummy"))
            .filter("is_dummy")
        )
        valid_contact = when(isnull("is_dummy"), col(contact)).alias(contact)
        columns = [
            valid_contact if name == contact else name for name in profiles.columns
        ]
        if fits_broadcast(dummies):
            cleaned = cleaned.join(broadcast(dummies), contact, "left").select(columns)
        else:
            cleaned = materialize(
                salted_join(cleaned, dummies, contact, "left", spread_by="id").select(
                    columns
                )
            )
    return cleaned


def pack_profiles(profiles: DataFrame) -> DataFrame:
    """Return each profile's ``id`` and its ``fields`` packed into one delimited string to reduce shuffle size."""
    fields = (coalesce(name, lit("")) for name in _FIELDS)
    return profiles.select("id", concat_ws(_SEPARATOR, *fields).alias("fields"))


def unpack_profiles(pairs: DataFrame) -> DataFrame:
    """Parse the ``low`` and ``high`` sides of each pair from the ``pack_profiles`` format into profile structs."""

    def build_profile(fields: Column) -> Column:
        return struct(
            *(
                when(fields[i] != "", fields[i]).alias(name)
                for i, name in enumerate(_FIELDS)
            )
        )

    # F.transform keeps this step out of the comparisons' generated method, which would become too large to compile.
    field_arrays = {
        side: array(split(f"{side}.fields", _SEPARATOR, len(_FIELDS)))
        for side in ("low", "high")
    }
    return pairs.withColumns(
        {
            side: transform(fields, build_profile)[0]
            for side, fields in field_arrays.items()
        }
    )


def with_comparison_pattern(pairs: DataFrame) -> DataFrame:
    """Replace the profiles ``low`` and ``high`` with their ``pattern``: an array with the level of each comparison."""

    def edit_distance(low_field: str, high_field: str) -> Column:
        return expr(
            f"if(low.{low_field} = high.{high_field}, 0, levenshtein(low.{low_field}, high.{high_field}))"
        )

    def max_length(low_field: str, high_field: str) -> Column:
        return expr(f"greatest(length(low.{low_field}), length(high.{high_field}))")

    def normalized_distance(low_field: str, high_field: str) -> Column:
        return edit_distance(low_field, high_field) / max_length(low_field, high_field)

    def is_near_match(low_field: str, high_field: str) -> Column:
        """Return whether the normalized distance is at most 0.2. Much faster than computing the full distance."""
        max_edits = (max_length(low_field, high_field) / 5).cast("int")
        return (
            call_function(
                "levenshtein",
                col(f"low.{low_field}"),
                col(f"high.{high_field}"),
                max_edits,
            )
            >= 0
        )

    def comparison_level(conditions: Sequence[str]) -> Column:
        branches = (
            f"WHEN {condition} THEN {level}"
            for level, condition in enumerate(conditions, 1)
        )
        return expr(f"CASE {' '.join(branches)} ELSE 0 END")

    direct_distances = array(
        normalized_distance("given_name", "given_name"),
        normalized_distance("surname", "surname"),
    )
    swapped_distances = sort_array(
        array(
            normalized_distance("given_name", "surname"),
            normalized_distance("surname", "given_name"),
        ),
        asc=False,
    )
    # Use the swapped distances when names only match across fields, as when they were entered in the wrong fields.
    has_swapped_match = is_near_match("given_name", "surname") | is_near_match(
        "surname", "given_name"
    )
    is_swapped = expr("coalesce(array_min(straight), 1) > 0.2") & has_swapped_match
    name_distances = when(is_swapped, swapped_distances).otherwise(col("straight"))
    metrics = {
        "given_name_distance": col("names")[0],
        "surname_distance": col("names")[1],
        "birth_date_edits": edit_distance("birth_date", "birth_date"),
    }
    compared = (
        pairs.withColumn("straight", direct_distances)
        .withColumn("names", name_distances)
        .withColumns(metrics)
    )
    passthrough_columns = (
        name for name in pairs.columns if name not in ("low", "high")
    )
    return compared.select(
        *passthrough_columns,
        array(*map(comparison_level, COMPARISONS.values())).alias("pattern"),
    )
