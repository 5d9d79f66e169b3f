"""Bloom filter joins that avoid shuffling the non-matching rows of a very large or very wide DataFrame.

Small key sets are broadcast directly. Larger ones are broadcast as a Bloom filter of at most 50 MiB, and only rows that
pass it are shuffled for the exact join. Above roughly 100 million keys the false positive rate is too high, so all rows
are shuffled. The key count affects only the query plan, never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.joins import MAX_BROADCAST_ROWS, skew_join

# Blocked Bloom filter: each row is a block of 64-bit words, and a key sets bits in one word only (Putze et al., 2007).
_BLOCK_WORDS = 32
_BLOCK_BITS = 64 * _BLOCK_WORDS
_NUM_HASHES = 4
# The false positive rate is 1 in 200 at 16 bits per key, and 1 in 6 at 4 bits per key.
_BITS_PER_KEY = 16
MAX_SIEVED_KEYS = MAX_BROADCAST_ROWS * _BLOCK_BITS // 4


def matching(rows: DataFrame, table: DataFrame, count: int, *keys: str) -> DataFrame:
    """Inner join `rows` to a narrow `table` with unique keys and at most `count` rows.

    The join keys must have the same types on both sides. The table may be read twice, so it should be cheap to read.
    """
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys))
    return skew_join(
        bloom_prefilter(rows, table, count, *keys), table.hint("shuffle_hash"), keys
    )


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, count: int, *keys: str
) -> DataFrame:
    """Filter `rows` to the keys in `table`, plus any false positives, without shuffling `rows`."""
    return (
        _add_bloom_match_flag(rows, table, count, keys).where("_likely").drop("_likely")
    )


def unmatched(rows: DataFrame, table: DataFrame, count: int, *keys: str) -> DataFrame:
    """Left anti join `rows` to `table`, keeping null keys. Complements `matching`; both sides may be read twice."""
    table = table.select(*keys, F.lit(True).alias("_found"))
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), "left_anti").select(
            *rows.columns
        )
    # Use an outer join because Catalyst would push an anti join below the Bloom filter.
    return (
        bloom_left_join(rows, table, count, *keys)
        .where("_found IS NULL")
        .drop("_found")
    )


def bloom_left_join(
    rows: DataFrame, table: DataFrame, count: int, *keys: str
) -> DataFrame:
    """Left join `rows` to `table`, appending the table's non-key columns.

    Only the Bloom filter is broadcast, so the table's rows can be arbitrarily wide. Both sides are read twice.
    """
    joined, bypassed = bloom_left_join_parts(rows, table, count, *keys)
    return joined.union(bypassed)


def bloom_left_join_parts(
    rows: DataFrame,
    table: DataFrame,
    count: int,
    *keys: str,
    exempt: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `bloom_left_join` in two parts: rows shuffled for the join, and rows that bypass it.

    Rows where `exempt` is true bypass the join and get nulls, regardless of their key.
    """
    flagged = _add_bloom_match_flag(rows, table, count, keys)
    added_schema = table.drop(*keys).schema
    if exempt is not None:
        flagged = flagged.withColumn(
            "_likely", F.col("_likely") & ~exempt.eqNullSafe(True)
        )
    joined = skew_join(
        flagged.where("_likely"), table.hint("shuffle_hash"), keys, "left"
    )
    bypassed = flagged.where("NOT _likely").select(
        *rows.columns, *[F.lit(None).cast(field.dataType) for field in added_schema]
    )
    return joined.select(*rows.columns, *added_schema.names), bypassed.toDF(
        *rows.columns, *added_schema.names
    )


def _add_bloom_match_flag(
    rows: DataFrame, table: DataFrame, count: int, keys: tuple[str, ...]
) -> DataFrame:
    """Add a `_likely` column that is false only if the row's key is definitely not in `table`."""
    if count > MAX_SIEVED_KEYS:
        return rows.withColumn("_likely", F.lit(True))
    positions = _bloom_positions(
        keys, min(count * _BITS_PER_KEY // _BLOCK_BITS + 1, MAX_BROADCAST_ROWS)
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {word}, _mask, 0))" for word in range(_BLOCK_WORDS)
    )
    # Repartition before aggregating: keys are far smaller than blocks, and each task would otherwise shuffle a full filter.
    blocks = (
        table.withColumns(positions)
        .repartition("_block")
        .groupBy("_block")
        .agg(F.expr(f"array({words_sql}) AS _words"))
    )
    probed = rows.withColumns(positions).join(F.broadcast(blocks), "_block", "left")
    return probed.select(
        *rows.columns, F.expr("(_words[_word] & _mask) <=> _mask AS _likely")
    )


def _bloom_positions(keys: tuple[str, ...], num_blocks: int) -> dict[str, Column]:
    """Derive a key's block index, word index and bit mask from separate bits of its hash."""

    def hash_bucket(shift: int, num_buckets: int) -> Column:
        return F.pmod(
            F.shiftrightunsigned(F.xxhash64(*keys), shift), F.lit(num_buckets)
        ).cast("int")

    mask = F.lit(0).cast("bigint")
    for probe in range(_NUM_HASHES):
        mask = mask.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), hash_bucket(6 * probe, 64)
            )
        )
    return {
        "_block": hash_bucket(32, num_blocks),
        "_word": hash_bucket(6 * _NUM_HASHES, _BLOCK_WORDS),
        "_mask": mask,
    }
