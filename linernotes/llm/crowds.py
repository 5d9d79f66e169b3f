"""Exact set similarity join for LSH forest regions that are too dense for all-pairs comparison.

Prefix filter: with shingles ordered by ascending frequency, the overlap of two sets is limited to the shingles from
their first shared one onward (Xiao et al., 2008). In a cluster of variants of one text, each set's unique shingles sort
first, so this bound prunes most sets before any pairs are generated. The remaining sets are compared only if they are
not already connected.

Bitmap filter: the symmetric difference of two sets is at least as large as the Hamming distance between their parity
bitmaps (Sandes et al., 2020). This bound removes most of the remaining false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, rebatch_by_size, concat_ranges
from linernotes.operators.joins import MAX_BROADCAST_ROWS, skew_join, tiled_join
from linernotes.scratch import checkpoint

_HOT_SHINGLE_MIN_SETS = 32
_BITMAP_WORDS = 16
_BATCH_SHINGLES = 1 << 20
_POSTING_SCHEMA = (
    "node bigint, size bigint, shingle bigint, rest bigint, holders bigint"
)


def postings(
    sets: DataFrame, percent: int, most_hot: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Build an inverted index of the shingles in each set (`node`, `shingles`) that pass the prefix filter.

    Each posting has the `shingle`, its document frequency (`holders`), the `node`, its set `size`, and its `reach`: the
    maximum size of a similar set if this is their first shared shingle. `hub` is the shingle's node of greatest reach.

    Hot shingles make up most of a large cluster. Up to `most_hot` of the most frequent are broadcast and ranked
    map-side; the rest are ranked through a join. The result does not depend on `most_hot`.
    """
    frequency_order = [F.desc("holders"), "shingle"]
    counts = sets.select("shingles").mapInArrow(
        _count_shingles, "shingle bigint, holders bigint"
    )
    shared = checkpoint(
        counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where("holders > 1")
    )
    hot = (
        shared.where(F.col("holders") >= _HOT_SHINGLE_MIN_SETS)
        .orderBy(*frequency_order)
        .limit(most_hot)
        .toArrow()
    )
    rank_hot_shingles = partial(
        _position_hot_shingles, sets.sparkSession.sparkContext.broadcast(hot), percent
    )
    raw_postings = checkpoint(
        sets.select("node", "shingles").mapInArrow(rank_hot_shingles, _POSTING_SCHEMA)
    )
    cold_postings = skew_join(
        raw_postings.where("holders IS NULL").drop("holders"), shared, "shingle"
    )
    cold_rank = F.col("rest") + F.row_number().over(
        Window.partitionBy("node").orderBy(*frequency_order)
    )
    ranked = raw_postings.where("holders IS NOT NULL").unionByName(
        cold_postings.withColumn("rest", cold_rank)
    )
    max_size = F.floor(F.col("rest") * (100 + percent) / percent) - F.col("size")
    prefixes = checkpoint(
        ranked.where(f"100 * rest >= {percent} * size")
        .withColumn("reach", max_size)
        .drop("rest")
    )

    # In a similar pair, the smaller set's `reach` is at least its own size.
    shingle_bounds = prefixes.groupBy("shingle").agg(
        F.min(F.when(F.col("reach") >= F.col("size"), F.col("size"))).alias("smallest"),
        F.max(F.struct("reach", "node")).alias("widest"),
    )
    candidates = skew_join(prefixes, shingle_bounds, "shingle").where(
        "reach >= smallest AND size <= widest.reach"
    )
    return checkpoint(
        candidates.select(*prefixes.columns, F.col("widest.node").alias("hub"))
    )


def hub_pairs(postings_df: DataFrame) -> DataFrame:
    """Pair each set with the hub of its most frequent indexed shingle, usually the text the variants derive from."""
    hubs = (
        postings_df.where("node != hub")
        .groupBy("node")
        .agg(F.max(F.struct("holders", "hub"))["hub"].alias("hub"))
    )
    return hubs.select(
        F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("partner")
    )


def find_candidate_pairs(
    postings_df: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return all cross-group pairs that pass the prefix and bitmap filters. The postings need an extra `group` column.

    Each shingle's largest group is never self-joined, so an already connected cluster generates no pairs.
    """
    group_sizes = postings_df.groupBy("shingle", "group").count().groupBy("shingle")
    stats = group_sizes.agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.count("*").alias("groups"),
    )
    bitmaps = sets.select("node", "shingles").mapInArrow(
        _parity_bitmaps, "node bigint, bitmap array<bigint>"
    )
    multi_group = checkpoint(
        skew_join(postings_df, stats.where("groups > 1"), "shingle").join(
            bitmaps, "node"
        )
    )

    node_struct = F.struct("node", "group", "size", "reach", "bitmap")
    minority_postings = multi_group.where("group != largest").select(
        "shingle", node_struct.alias("a")
    )
    pairs = tiled_join(
        minority_postings,
        multi_group.select("shingle", "largest", node_struct.alias("b")),
        "shingle",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return (
        pairs.where(
            "(b.group = largest OR a.group < b.group) AND a.size <= b.reach AND b.size <= a.reach"
        )
        .where(
            f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"
        )
        .selectExpr(
            "least(a.node, b.node) AS node", "greatest(a.node, b.node) AS partner"
        )
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in rebatch_by_size(
        batches, _BATCH_SHINGLES, lambda batch: batch["shingles"].value_lengths()
    ):
        shingle_lists = batch["shingles"]
        yield batch, Ragged.of_lengths(
            shingle_lists.flatten().to_numpy(), shingle_lists.value_lengths().to_numpy()
        )


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _iter_shingle_sets(batches):
        yield pa.record_batch(
            list(np.unique(sets.values, return_counts=True)), ["shingle", "holders"]
        )


def _position_hot_shingles(
    hot: Broadcast, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield postings for the hot shingles in each set's prefix and for all cold shingles.

    For a hot shingle, `rest` is the length of the set's suffix starting at that shingle. For a cold shingle, `holders`
    is still null and `rest` counts only the set's hot shingles.
    """
    hot_shingles, frequencies = (
        column.combine_chunks() for column in hot.value.columns
    )
    for batch, sets in _iter_shingle_sets(batches):
        set_indices = np.repeat(np.arange(len(sets)), sets.lengths)
        ranks = (
            pc.index_in(sets.values, hot_shingles)
            .fill_null(len(frequencies))
            .to_numpy()
        )
        order = np.argsort(set_indices * (len(frequencies) + 1) + ranks)
        is_cold = ranks[order] == len(frequencies)
        sizes = sets.lengths[set_indices]
        hot_counts = np.bincount(set_indices[~is_cold], minlength=len(sets))
        suffix_lengths = np.minimum(
            concat_ranges(np.ones(len(sets), np.int64), sets.lengths),
            hot_counts[set_indices],
        )
        rows = np.flatnonzero(is_cold | (100 * suffix_lengths >= percent * sizes))
        yield pa.record_batch(
            {
                "node": batch["node"].take(set_indices[rows]),
                "size": sizes[rows],
                "shingle": sets.values[order[rows]],
                "rest": suffix_lengths[rows],
                "holders": frequencies.take(
                    pa.array(ranks[order[rows]], mask=is_cold[rows])
                ),
            }
        )


def _parity_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a parity bitmap for each set by toggling one bit per shingle."""
    for batch, sets in _iter_shingle_sets(batches):
        words = np.zeros((len(sets), _BITMAP_WORDS), np.int64)
        set_indices = np.repeat(np.arange(len(sets)), sets.lengths)
        np.bitwise_xor.at(
            words,
            (set_indices, (sets.values >> 6) % _BITMAP_WORDS),
            1 << (sets.values & 63),
        )
        bitmaps = Ragged.of_lengths(words.ravel(), np.full(len(sets), _BITMAP_WORDS))
        yield pa.record_batch({"node": batch["node"], "bitmap": bitmaps.as_list()})
