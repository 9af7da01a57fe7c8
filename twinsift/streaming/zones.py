"""Range partitioning of a stored register into zones: small, contiguous ranges of its sort order.

A micro-batch only affects rows that sort near its own. Stored rows are clustered by zone ID, so a batch reads and
sorts only the neighbouring zones instead of the whole register. The size of zone lists is bounded by the
``spark.twinsift.maxRanges`` setting.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from twinsift.operators.ordering import RANGE_COLUMN, SortRanges
from twinsift.streaming.tables import (
    AppendTable,
    get_rows_per_cluster,
    collect_cluster_ids,
)


@dataclass(frozen=True)
class ZonePartitioning:
    """A range partitioning of a register into zones."""

    ranges: SortRanges

    @classmethod
    def cut(
        cls,
        register: DataFrame,
        order_by: Sequence[str],
        table: AppendTable,
        batch_id: int,
    ) -> ZonePartitioning:
        """Compute zone boundaries for the current register and save them under the given batch ID."""
        ranges = SortRanges.balanced(
            register, order_by, get_rows_per_cluster(table.spark)
        )
        table.write(
            table.spark.range(1, numPartitions=1).select(
                lit("\n".join(ranges.cuts)).alias("cuts")
            ),
            batch_id,
        )
        return cls(ranges)

    @classmethod
    def load(
        cls, order_by: Sequence[str], table: AppendTable, batch_id: int
    ) -> ZonePartitioning:
        """Load the zone boundaries saved under the given batch ID."""
        boundaries = table.read_batches([batch_id]).first().cuts
        return cls(
            SortRanges(
                tuple(order_by), tuple(boundaries.split("\n")) if boundaries else ()
            )
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``zone`` column. Materialize the result before filtering on it."""
        return self.ranges.assign(df).withColumnRenamed(RANGE_COLUMN, "zone")

    def occupied_around(
        self, zones: Collection[int], read: Callable[[set[int]], DataFrame], wanted: int
    ) -> list[int]:
        """List non-empty zones, including the nearest ``wanted`` on either side of each of ``zones``, where available.

        Nearby zones are read first. The search radius grows only for zones with too few non-empty neighbours.
        """
        non_empty: list[int] = []
        radius, num_zones = wanted, self.ranges.count

        def is_search_complete(zone: int) -> bool:
            num_below = bisect_left(non_empty, zone) - bisect_left(
                non_empty, zone - radius
            )
            num_above = bisect_right(non_empty, zone + radius) - bisect_right(
                non_empty, zone
            )
            return (num_below >= wanted or zone <= radius) and (
                num_above >= wanted or zone + radius >= num_zones - 1
            )

        while zones:
            nearby = set().union(
                *(
                    range(max(zone - radius, 0), min(zone + radius + 1, num_zones))
                    for zone in zones
                )
            )
            non_empty = sorted({*non_empty, *collect_cluster_ids(read(nearby), "zone")})
            zones = [zone for zone in zones if not is_search_complete(zone)]
            radius *= 8
        return non_empty


def expand_to_adjacent_zones(
    zones: Collection[int], non_empty: Sequence[int]
) -> set[int]:
    """Return the non-empty ``zones``, plus the nearest non-empty zone on either side of each given zone."""
    expanded: set[int] = set()
    for zone in zones:
        expanded.update(
            non_empty[
                max(bisect_left(non_empty, zone) - 1, 0) : bisect_right(non_empty, zone)
                + 1
            ]
        )
    return expanded
