"""Ranking, row numbering and running aggregates that avoid sorting an entire group in a single task."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.scratch import checkpoint

_SLICE = "_slice"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies limits of up to 1000 within each partition before the shuffle, so large groups add no extra cost.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def get_latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to the `order_by` columns."""
    return first_per_group(rows, [key], [F.desc(column) for column in order_by])


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers in sort order, starting at `after` + 1. Return the rows and the last number assigned.

    Each range partition is numbered locally, and only the partition sizes are collected to the driver. Range bounds are
    sampled, so `rows` is read twice and the partitions are checkpointed before anything depends on them.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
            }
        )
    )
    sizes = dict(partitioned.groupBy(_SLICE).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=after + 1,
        )
    )
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(_SLICE)]
    return (
        partitioned.withColumn(output_col, offset + F.col(output_col)).drop(_SLICE),
        offsets[-1] - 1,
    )


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a combiner that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over ordered groups of any size.

    Rows are range-partitioned by key and sort order into similarly sized slices, so a large group spans many slices.
    A window function runs within each slice, and its result is merged with the group's aggregate over preceding slices.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition `rows`, reading it twice. Keys must be non-null, and ties on `order_by` cannot be split."""
        partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(checkpoint(partitioned), keys, order_by)

    @classmethod
    def presliced(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        slice_col: str,
        order_by: Sequence[str],
    ) -> "OrderedGroups":
        """Slice materialised rows by `slice_col`, which must be the leading sort column and must not be skewed."""
        return cls(rows.withColumn(_SLICE, F.col(slice_col)), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def before(
        self, output_col: str, agg: MergeableAggregate, value: Column
    ) -> "OrderedGroups":
        """Add the aggregate of `value` over the group's preceding rows, excluding the current row."""
        return self._running(output_col, agg, value, F.asc)

    def after(
        self, output_col: str, agg: MergeableAggregate, value: Column
    ) -> "OrderedGroups":
        """Add the aggregate of `value` over the group's following rows, excluding the current row."""
        return self._running(output_col, agg, value, F.desc)

    def where(self, condition: Column) -> "OrderedGroups":
        return OrderedGroups(self.sliced.where(condition), self.keys, self.order)

    def _running(
        self,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> "OrderedGroups":
        def aggregate_preceding(
            expr: Column, keys: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
            return agg.aggregate(expr).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        partition_cols = [_SLICE, *self.keys]
        subtotals = self.sliced.groupBy(*partition_cols).agg(
            agg.aggregate(value).alias("_subtotal")
        )
        # Only one group can cross a slice boundary, so the null filter leaves at most one row per slice.
        carryover = subtotals.select(
            *partition_cols,
            aggregate_preceding(F.col("_subtotal"), self.keys, [_SLICE]).alias(
                "_carried"
            )
        )
        carryover = carryover.where(F.col("_carried").isNotNull())
        rows = (
            self.sliced.withColumn(
                output_col, aggregate_preceding(value, partition_cols, self.order)
            )
            .join(carryover, partition_cols, "left")
            .withColumn(output_col, agg.combine(F.col("_carried"), F.col(output_col)))
        )
        return OrderedGroups(
            rows.select(*self.sliced.columns, output_col), self.keys, self.order
        )
