"""Exact ranks and quantiles for groups of any size.

Unlike Spark's `percentile` and `median`, these functions do not hold all of a group's distinct values in one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.functions.numbers import integer_divide
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import SUM, OrderedGroups


def compute_value_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each distinct value in a group, count the rows `equal` to it, `below` it, and in the group (`total`)."""
    if not keys:
        return compute_value_ranks(
            rows.withColumn("_all", F.lit(0)), ["_all"], value_col
        ).drop("_all")
    counts = OrderedGroups.of(
        rows.groupBy(*keys, value_col).agg(row_count().alias("equal")),
        keys,
        [value_col],
    )
    totals = counts.rows.groupBy(*keys).agg(F.sum("equal").alias("total"))
    return skew_join(counts.before("below", SUM, F.col("equal")).rows, totals, keys)


def get_values_at_positions(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **positions: Callable[[Column], Column]
) -> DataFrame:
    """Return the values at the given 1-based positions in each sorted group. Positions are functions of group size."""
    below = F.col("below")
    equal = F.col("equal")
    total = F.col("total")
    agg_exprs = [
        F.max(
            F.when(
                position_fn(total).between(below + 1, below + equal), F.col(value_col)
            )
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    return compute_value_ranks(rows, keys, value_col).groupBy(*keys).agg(*agg_exprs)


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group, averaging the two middle values when the row count is even."""
    middle_values = get_values_at_positions(
        rows,
        keys,
        value_col,
        low=lambda n: integer_divide(n + 1, 2),
        high=lambda n: integer_divide(n + 2, 2),
    )
    return middle_values.select(
        *keys,
        ((F.col("low").cast("double") + F.col("high").cast("double")) / 2).alias(
            output_col
        )
    )


def compute_quartiles(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the nearest-rank quartiles `q1` and `q3` of each group of n rows, at ranks ceil(n/4) and ceil(3n/4)."""
    return get_values_at_positions(
        rows,
        keys,
        value_col,
        q1=lambda n: integer_divide(n + 3, 4),
        q3=lambda n: integer_divide(3 * n + 3, 4),
    )
