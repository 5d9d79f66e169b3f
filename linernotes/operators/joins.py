"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.scratch import checkpoint_with_count

TILE_ROWS = 100_000
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast threshold. Assumes narrow rows."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Repartitioning with an explicit count stops Spark from coalescing
    partitions that are small but expensive to process."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a `lookup` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle and
    nothing downstream relies on their partitioning. Aggregating on the join key before or after the join silently
    disables this. Adding the key's hash to the join keys forces dedicated shuffles, so the split is always allowed.
    A small lookup table is still broadcast once Spark knows its size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def skew_join_condition(rows: str, lookup: str, key: str) -> str:
    """Return the `skew_join` condition as SQL for two table aliases."""
    return (
        f"{rows}.{key} = {lookup}.{key} AND hash({rows}.{key}) = hash({lookup}.{key})"
    )


def skew_semi_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left semi join `rows` to a `lookup` table with few rows per key."""
    return skew_join(rows, lookup.select(*keys), keys, "left_semi").select(
        *rows.columns
    )


def lacking(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left anti join `rows` to a `lookup` table with few rows per key."""
    return skew_join(rows, lookup.select(*keys), keys, "left_anti").select(
        *rows.columns
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted inner or left join, for hot keys on either or both sides that produce very large results.

    For each hot key, the larger side is split into salt buckets (tiles) by row hash, and the other side is replicated
    to every bucket. Rows should therefore differ in some column. Both sides are read twice and should be cheap to read.
    """
    num_partitions = get_shuffle_partitions(left)
    tagged_keys = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    num_tiles = (
        F.greatest(left_count, F.lit(1.0))
        * F.greatest(right_count, F.lit(1.0))
        / tile_rows
    )
    salt_plan = tagged_keys.groupBy(key).agg(
        F.ceil(F.least(num_tiles, F.lit(4 * num_partitions))).alias("_tiles"),
        (left_count >= right_count).alias("_deal_left"),
    )
    hot_keys, hot_key_count = checkpoint_with_count(
        salt_plan.where(F.col("_tiles") > 1)
    )
    if hot_key_count == 0:
        return skew_join(left, right, key, how)

    def add_salt(rows: DataFrame, is_left: bool) -> DataFrame:
        row_salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_tiles", F.lit(1)))
        salts = F.when(
            F.col("_copied"), F.sequence(F.lit(0), F.col("_tiles") - 1)
        ).otherwise(F.array(row_salt))
        flagged = skew_join(
            rows, broadcast_if_small(hot_keys, hot_key_count), key, "left"
        )
        flagged = flagged.withColumn(
            "_copied", F.col("_deal_left").eqNullSafe(not is_left)
        )
        return flagged.select(*rows.columns, "_copied", F.explode(salts).alias("_tile"))

    salted_right = (
        add_salt(right, is_left=False)
        .withColumnRenamed("_copied", "_matched")
        .hint("merge")
    )
    joined = (
        add_salt(left, is_left=True)
        .repartition(num_partitions, key, "_tile")
        .join(salted_right, [key, "_tile"], how)
    )
    # A replicated left row always matches in some bucket, so an empty bucket must not emit it as unmatched.
    return joined.where(~F.col("_copied") | F.col("_matched").isNotNull()).drop(
        "_tile", "_copied", "_matched"
    )
