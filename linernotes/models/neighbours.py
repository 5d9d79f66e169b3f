"""Approximate nearest-neighbour search over track audio features."""

import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.models import kernels
from linernotes.models.sound import DIMENSIONS, build_track_vectors
from linernotes.operators.columns import create_empty_df
from linernotes.operators.joins import (
    broadcast_if_small,
    skew_join,
    get_shuffle_partitions,
)
from linernotes.operators.ordering import add_row_numbers, top_n_per_group
from linernotes.scratch import checkpoint_with_count, scratch_table

log = logging.getLogger(__name__)

# Number of probe tracks whose exact neighbours are computed. Enough to estimate recall to within about 0.01.
PROBES = 500
_CURVES_PER_PASS = 3
# Number of tracks compared on either side of a track along a curve in the first pass. Each pass adds this many more.
_REACH = 640
_REACHES_PER_BLOCK = 20
_SEED = 7
_NEIGHBOURS_SCHEMA = (
    "track_id bigint, near array<struct<distance double, similar_id bigint>>"
)


def similar_tracks(
    current_tracks: DataFrame, count: int = 5, recall: float = 0.94
) -> DataFrame:
    """Return `count` approximate nearest neighbours per track, ranked by `place`, with exact distances.

    Tracks are sorted along several Z-order curves, each in a randomly rotated feature space, and compared within a
    sliding window (after Zhang, Li and Jestes, 2012). Tasks stay balanced however the vectors are distributed, even if
    many are identical. Each pass adds curves and widens the window, until the recall measured on a sample of probe
    tracks reaches the `recall` target.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    # Each id is transferred six times per curve, so the search uses an order-preserving integer surrogate key.
    indexed, track_count = add_row_numbers(
        build_track_vectors(current_tracks)[0].toDF("name", "sound"),
        ["name"],
        "track_id",
    )
    vectors = indexed.select("track_id", "sound")
    id_lookup = broadcast_if_small(indexed.select("track_id", "name"), track_count)
    kth_distances = _exact_kth_distances(indexed, count)
    rng = np.random.default_rng(_SEED)
    nearest = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))), 1, count
    ).alias("near")
    neighbours = create_empty_df(vectors.sparkSession, _NEIGHBOURS_SCHEMA)
    reach = count
    measured_recall = 0.0
    while measured_recall < recall:
        reach += _REACH
        neighbours = scratch_table(
            neighbours.union(_search_along_curves(vectors, rng, count, reach))
            .groupBy("track_id")
            .agg(nearest)
        )
        probe_distances = neighbours.join(kth_distances, "track_id").selectExpr(
            "limit", "explode(near.distance) AS distance"
        )
        measured_recall = probe_distances.selectExpr(
            "coalesce(avg(int(distance <= limit + 1e-9)), 1)"
        ).first()[0]
        log.info(
            "%.3f of the neighbours found within a reach of %d are among the nearest",
            measured_recall,
            reach,
        )
    ranked = (
        skew_join(neighbours, id_lookup, "track_id")
        .select("name", F.posexplode("near"))
        .select("name", "pos", "col.*")
    )
    ranked = skew_join(
        ranked, id_lookup.toDF("similar_id", "similar_name"), "similar_id"
    )
    return ranked.selectExpr(
        "name AS track_id", "pos + 1 AS place", "similar_name AS similar_id", "distance"
    )


def _exact_kth_distances(indexed: DataFrame, count: int) -> DataFrame:
    """Return each probe's `track_id` and the exact distance to its `count`-th nearest neighbour as `limit`."""
    probes = (
        indexed.orderBy(F.xxhash64("name"))
        .limit(PROBES)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    # Request one extra neighbour because each probe matches itself.
    compute_distances = partial(
        kernels.nearest_to_probes, probes=probes, count=count + 1
    )
    distances = indexed.drop("name").mapInArrow(
        compute_distances, "track_id bigint, distance double"
    )
    nearest = top_n_per_group(distances, ["track_id"], ["distance"], count + 1)
    return broadcast_if_small(
        *checkpoint_with_count(
            nearest.groupBy("track_id").agg(F.max("distance").alias("limit"))
        )
    )


def _search_along_curves(
    vectors: DataFrame, rng: np.random.Generator, count: int, reach: int
) -> DataFrame:
    """Find each track's nearest neighbours within `reach` rows on each of several new random Z-order curves.

    The sorted rows are split into blocks, and rows near a boundary are replicated to the adjacent block. No search
    window is truncated, so the result is independent of partitioning. Only blocks that span partitions are reshuffled.
    """
    frames = np.linalg.qr(rng.normal(size=(_CURVES_PER_PASS, DIMENSIONS, DIMENSIONS)))[
        0
    ]
    add_z_order_keys = partial(
        kernels.on_curves,
        frames=frames,
        offsets=rng.random((_CURVES_PER_PASS, DIMENSIONS)),
    )
    keyed = vectors.mapInArrow(
        add_z_order_keys,
        "track_id bigint, sound array<double>, curve int, position binary",
    )
    numbered, _ = add_row_numbers(keyed, ["curve", "position", "track_id"], "number")
    first_block, own_block, last_block = (
        f"(number + {shift}) div {_REACHES_PER_BLOCK * reach}"
        for shift in (-reach, 0, reach)
    )
    block = F.expr(f"explode(sequence({first_block}, {last_block}))")
    replicated = (
        numbered.drop("position")
        .withColumn("block", block)
        .withColumn("is_lent", F.expr(f"block != {own_block}"))
    )
    partition_starts = numbered.groupBy(F.spark_partition_id()).agg(
        F.min("number").alias("number")
    )
    spans_partitions = F.col("block").isin(
        [row[0] for row in partition_starts.select(block).collect()]
    )
    reshuffled = replicated.where(spans_partitions).repartition(
        get_shuffle_partitions(vectors), "block"
    )
    blocks = (
        replicated.where(~spans_partitions)
        .union(reshuffled)
        .sortWithinPartitions("block", "curve")
    )
    return blocks.mapInArrow(
        partial(kernels.nearest_in_blocks, count=count, reach=reach), _NEIGHBOURS_SCHEMA
    )
