"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

ColumnNames = str | Sequence[str]


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted because CSV headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_name_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def struct_of(names: Iterable[str]) -> Column:
    """Pack columns into a struct. Struct comparison is field by field and treats null fields as equal."""
    return struct(*map(named, dict.fromkeys(names)))


def unordered_pair(left_id: Column, right_id: Column) -> list[Column]:
    """Return two ids in canonical order as ``low_id`` and ``high_id``, so (a, b) and (b, a) are the same pair."""
    return [
        least(left_id, right_id).alias("low_id"),
        greatest(left_id, right_id).alias("high_id"),
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def seeded_uniform(value: Column, seed: int) -> Column:
    """Hash a value and seed to a pseudo-random number in [0, 1] that is stable across retries and partitioning."""
    return xxhash64(lit(seed), value) / 2.0**64 + 0.5
