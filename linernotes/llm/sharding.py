"""Partition documents into equal shards with a low edge cut: balanced label propagation (Ugander and Backstrom, 2013).

Only linked documents take part in the propagation. Unlinked documents do not affect the edge cut, so they are assigned
last to fill the remaining capacity.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.corpus import unpack_documents
from linernotes.operators.columns import create_small_df
from linernotes.operators.graphs import symmetrize_edges
from linernotes.operators.joins import (
    broadcast_if_small,
    skew_semi_join,
    lacking,
    skew_join,
)
from linernotes.operators.ordering import add_row_numbers
from linernotes.scratch import checkpoint, checkpoint_with_metrics, scratch_table

# Move quotas are computed on the driver, from a matrix with one entry per pair of shards.
MAX_SHARDS = 1024
_MAX_STALLED_ROUNDS = 3


def links_within_groups(docs: DataFrame, group: Column) -> DataFrame:
    """Return edges (`node`, `partner`) connecting each group as a star around its smallest id. Null groups are ignored."""
    members = docs.select(F.col("doc_id").alias("node"), group.alias("group")).where(
        "group IS NOT NULL"
    )
    hubs = members.groupBy("group").agg(
        F.min("node").alias("partner"), F.count("*").alias("members")
    )
    return (
        skew_join(members, hubs.where("members > 1"), "group")
        .where("node != partner")
        .select("node", "partner")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one. `links` holds undirected edges between the ids `node` and `partner`. In each
    round, documents propose a move to the shard with most of their neighbours, and moves are accepted up to a quota,
    highest gain first. Iteration stops when the edge cut is zero, or when three consecutive rounds fail to reduce it by
    the fraction `tolerance`; the best assignment is used. A group larger than a shard fills one and overflows.

    Texts are not inspected. Rows with a null or duplicate id are treated as unlinked. Self-loops and edges to null,
    duplicate or unknown ids are ignored, and edges are deduplicated. Ties are broken by id. Existing `shard` and `slot`
    columns are overwritten, and all other columns are preserved. Empty input produces empty output.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")
    keyed_docs = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("node"))
    id_counts, metrics = checkpoint_with_metrics(
        keyed_docs.groupBy("node").count(), rows=F.sum("count")
    )
    unique_ids = id_counts.where("count = 1").select(
        "node", F.col("node").alias("partner")
    )
    edges = skew_semi_join(
        skew_semi_join(
            links.select("node", "partner").where("node != partner"), unique_ids, "node"
        ),
        unique_ids,
        "partner",
    )
    capacity = _even_split(metrics["rows"] or 0, num_shards)
    assignments, load = _propagate_labels(
        scratch_table(symmetrize_edges(edges).distinct()), capacity, tolerance
    )
    return _fill_shards(
        skew_join(keyed_docs, assignments.select("node", "shard"), "node", "left"),
        load,
        capacity,
    )


def _even_split(total: int, num_shards: int) -> np.ndarray:
    return total // num_shards + (np.arange(num_shards) < total % num_shards)


def _propagate_labels(
    edges: DataFrame, capacity: np.ndarray, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the `shard` assigned to each linked `node`, and the node count per shard."""
    # Assign round-robin by `rank` (descending degree) so that the hubs of large groups start in different shards.
    ranked_nodes, max_rank = add_row_numbers(
        edges.groupBy("node").count(), [F.desc("count"), "node"], "rank", after=-1
    )
    assignments = ranked_nodes.select(
        "node", "rank", (F.col("rank") % len(capacity)).cast("int").alias("shard")
    )
    load = _even_split(max_rank + 1, len(capacity))
    best_result = (assignments, load)
    best_cut = np.inf
    stalled_rounds = 0
    # Skip first-round moves towards hubs that could fill a shard, so that small groups are placed without being split.
    num_deferred_hubs = ranked_nodes.where(
        2 * F.col("count") > int(capacity.min())
    ).count()
    while True:
        # Moving to a full shard requires a swap. After a stall, exclude full shards so nodes try their next-best target.
        excluded_shards = (
            np.flatnonzero(load >= capacity).tolist() if stalled_rounds % 2 else []
        )
        node_stats, metrics = checkpoint_with_metrics(
            _neighbourhoods(edges, assignments, excluded_shards), cut=F.sum("cut")
        )
        edge_cut = metrics["cut"] or 0
        stalled_rounds = (
            0 if edge_cut < (1 - tolerance) * best_cut else stalled_rounds + 1
        )
        if edge_cut < best_cut:
            best_result = (assignments, load)
            best_cut = edge_cut
        if edge_cut == 0 or stalled_rounds == _MAX_STALLED_ROUNDS:
            return best_result
        moves, flows = _accept_moves(
            _propose_moves(node_stats).where(F.col("leader") >= num_deferred_hubs),
            capacity - load,
        )
        load = load + flows.sum(axis=0) - flows.sum(axis=1)
        num_deferred_hubs = 0
        with_moves = assignments.join(moves, "node", "left")
        assignments = scratch_table(
            with_moves.select(
                "node", "rank", F.coalesce("target", "shard").alias("shard")
            )
        )


def _neighbourhoods(
    edges: DataFrame, assignments: DataFrame, excluded_shards: list[int]
) -> DataFrame:
    """Return each node's `cut` edge count, best other shard (`target`), `gain` and lowest neighbour rank there (`leader`)."""
    neighbours = skew_join(
        edges, assignments.toDF("partner", "leader", "target"), "partner"
    )
    neighbour_counts = neighbours.groupBy("node", "target").agg(
        F.count("*").alias("pull"), F.min("leader").alias("leader")
    )
    is_current_shard = F.col("target") == F.col("shard")
    candidate = F.when(
        ~is_current_shard & ~F.col("target").isin(excluded_shards),
        F.struct(-F.col("pull"), "leader", "target", "pull"),
    )
    node_stats = neighbour_counts.join(assignments, "node").groupBy(
        "node", "rank", "shard"
    )
    node_stats = node_stats.agg(
        F.sum(F.when(is_current_shard, F.col("pull")).otherwise(0)).alias("uncut"),
        F.sum(F.when(is_current_shard, 0).otherwise(F.col("pull"))).alias("cut"),
        F.min(candidate).alias("best"),
    )
    gain = F.col("best.pull") - F.col("uncut")
    return node_stats.select(
        "node", "rank", "shard", "cut", "best.target", "best.leader", gain.alias("gain")
    )


def _propose_moves(node_stats: DataFrame) -> DataFrame:
    """Return nodes with positive gain, except the `leader` of a later-ranked candidate, as the two could swap forever."""
    candidates = node_stats.where("gain > 0")
    return lacking(
        candidates,
        candidates.where("leader < rank")
        .select(F.col("leader").alias("rank"))
        .distinct(),
        "rank",
    )


def _accept_moves(
    proposals: DataFrame, free_capacity: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the `node` and `target` of the proposed moves within quota, and the move count per pair of shards."""
    sort_keys = ["shard", "target", F.desc("gain"), F.desc("leader"), "rank"]
    ranked_moves, _ = add_row_numbers(checkpoint(proposals), sort_keys, "turn")
    shard_pairs = (
        ranked_moves.groupBy("shard", "target")
        .agg(F.count("*").alias("waiting"), F.min("turn").alias("head"))
        .collect()
    )
    requested = np.zeros((len(free_capacity), len(free_capacity)), np.int64)
    for pair in shard_pairs:
        requested[pair.shard, pair.target] = pair.waiting
    flows = compute_move_quotas(requested, free_capacity)
    cutoffs = [
        (pair.shard, pair.target, pair.head + int(flows[pair.shard, pair.target]))
        for pair in shard_pairs
    ]
    cutoffs = broadcast_if_small(
        create_small_df(
            proposals.sparkSession, cutoffs, "shard int, target int, stop bigint"
        ),
        len(cutoffs),
    )
    return (
        ranked_moves.join(cutoffs, ["shard", "target"])
        .where("turn < stop")
        .select("node", "target"),
        flows,
    )


def compute_move_quotas(requested: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return how many `requested` moves to allow per pair of shards, so that no net inflow exceeds `free_capacity`.

    Swaps are always allowed. The remaining moves into an over-capacity shard are scaled down. This reduces the outflow
    of other shards, so the step repeats until every shard is within capacity.
    """
    swaps = np.minimum(requested, requested.T)
    flows = requested - swaps
    while (
        over_capacity := flows.sum(axis=0) > free_capacity + flows.sum(axis=1)
    ).any():
        scale = (free_capacity + flows.sum(axis=1))[over_capacity] / flows.sum(axis=0)[
            over_capacity
        ]
        cumulative_quotas = np.rint(
            np.cumsum(flows[:, over_capacity], axis=0) * scale
        ).astype(np.int64)
        flows[:, over_capacity] = np.diff(cumulative_quotas, axis=0, prepend=0)
    return swaps + flows


def _fill_shards(docs: DataFrame, load: np.ndarray, capacity: np.ndarray) -> DataFrame:
    """Number all rows, assigned ones first, and map two ranges to each shard: its assigned rows and its free capacity."""
    num_shards = len(capacity)
    numbered_docs, _ = add_row_numbers(
        docs,
        [F.asc_nulls_last("shard"), F.xxhash64("node"), "node"],
        "number",
        after=-1,
    )
    range_starts = list(
        accumulate([*load.tolist(), *(capacity - load).tolist()], initial=0)
    )[:-1]
    range_index = (
        F.size(F.filter(F.lit(range_starts), lambda start: start <= F.col("number")))
        - 1
    )
    slot_offsets = F.lit(
        (np.array(range_starts) - np.append(np.zeros_like(load), load)).tolist()
    )
    return unpack_documents(
        numbered_docs.withColumn("stretch", range_index),
        shard=F.col("stretch") % num_shards,
        slot=F.col("number") - slot_offsets[F.col("stretch")],
    )
