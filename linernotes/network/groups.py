"""Connected components and modularity-based community detection on the collaboration graph."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, total
from linernotes.network.graph import Network
from linernotes.operators.graphs import (
    symmetrize_edges,
    connected_groups,
    resolve_components,
    relabel_nodes,
)
from linernotes.operators.joins import broadcast_if_small, skew_join, tiled_join
from linernotes.scratch import (
    prepare_next_iteration,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    scratch_table,
)

log = logging.getLogger(__name__)


def connected_components(network: Network) -> DataFrame:
    """Return each artist's component id (the smallest artist id in the component) and component size."""
    return _label_groups(
        network, connected_groups(network.artists, network.skeleton()), "component"
    )


def detect_communities(network: Network, min_gain: float = 0.02) -> DataFrame:
    """Return each artist's community id (the smallest artist id in the community) and community size.

    Artists start as singletons. Each iteration merges communities into the neighbour with the highest weighted
    modularity gain, so communities stay connected. The loop stops when an iteration gains less than `min_gain`.

    Implicit cliques are weighted exactly: one with a and b `members` in two communities adds a * b edges between them.
    """
    edges = network.links
    merge_maps = []
    modularity = -math.inf
    cliques = (
        None
        if network.crowds is None
        else network.crowds.withColumn("members", F.lit(1).cast("bigint"))
    )
    while True:
        strengths, total_weight, new_modularity = _strengths(edges, cliques)
        if new_modularity < modularity:
            merge_maps.pop()
        if total_weight == 0 or new_modularity < modularity + min_gain:
            log.info(
                "the communities have a modularity of %.3f",
                max(new_modularity, modularity),
            )
            return _label_groups(
                network, resolve_components(network.artists, merge_maps), "community"
            )
        modularity = new_modularity
        pairs = edges.where("node != partner")
        hosts = None
        if cliques is not None:
            hosts = _select_clique_hosts(cliques, strengths)
            pairs = _add_clique_weights(pairs, cliques, hosts, strengths)
        merge_maps.append(
            broadcast_if_small(
                *checkpoint_with_count(
                    _select_merge_targets(pairs, strengths, total_weight, hosts)
                )
            )
        )
        edges = prepare_next_iteration(
            checkpoint(
                _sum_edge_weights(
                    relabel_nodes(edges, merge_maps[-1], "node", "partner")
                )
            ),
            len(merge_maps),
        )
        if cliques is not None:
            merged = relabel_nodes(cliques, merge_maps[-1], "node").groupBy(
                "crowd", "size", "node"
            )
            cliques = scratch_table(merged.agg(F.sum("members").alias("members")))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "partner").agg(F.sum("weight").alias("weight"))


def _strengths(
    edges: DataFrame, cliques: DataFrame | None
) -> tuple[DataFrame, float, float]:
    """Return each community's weighted degree (`strength`), the total strength, and the modularity."""
    contributions = edges.selectExpr(
        "node",
        "double(weight) AS strength",
        "double(if(node = partner, weight, 0)) AS inside",
    )
    if cliques is not None:
        contributions = contributions.union(
            cliques.selectExpr(
                "node", "members * (size - 1d)", "members * (members - 1d)"
            )
        )
    strengths, metrics = checkpoint_with_metrics(
        contributions.groupBy("node").agg(
            F.sum("strength").alias("strength"), F.sum("inside").alias("inside")
        ),
        groups=row_count(),
        weight=total("strength"),
        inside=total("inside"),
        squares=total(F.col("strength") * F.col("strength")),
    )
    total_weight = metrics["weight"]
    modularity = (
        metrics["inside"] / total_weight - metrics["squares"] / total_weight**2
        if total_weight
        else 0.0
    )
    return (
        broadcast_if_small(strengths.drop("inside"), metrics["groups"]),
        total_weight,
        modularity,
    )


def _select_clique_hosts(cliques: DataFrame, strengths: DataFrame) -> DataFrame:
    """Select each clique's host, or candidate merge target (`partner`): the community maximizing members^2/strength."""
    host_rank = F.struct(
        F.col("members") / F.col("strength") * F.col("members"),
        F.xxhash64("node"),
        "node",
    )
    return checkpoint(
        skew_join(cliques, strengths, "node")
        .groupBy("crowd")
        .agg(F.max(host_rank)["node"].alias("partner"))
    )


def _with_strengths(pairs: DataFrame, strengths: DataFrame) -> DataFrame:
    return skew_join(
        skew_join(pairs, strengths, "node"),
        strengths.toDF("partner", "other"),
        "partner",
    )


def _add_clique_weights(
    pairs: DataFrame, cliques: DataFrame, hosts: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Add edges between each clique's communities and its host, then add the weight of shared cliques to all pairs."""
    host_edges = (
        skew_join(cliques, hosts, "crowd")
        .where("node != partner")
        .select("node", "partner", F.lit(0).alias("weight"))
    )
    pairs = checkpoint(
        _sum_edge_weights(pairs.unionByName(symmetrize_edges(host_edges)))
    )
    # Expand each pair by the cliques of its lower-strength community, to avoid fan-out on those in many cliques.
    oriented_pairs = _with_strengths(pairs, strengths).where(
        "strength < other OR (strength = other AND node < partner)"
    )
    source_cliques = tiled_join(
        oriented_pairs.select("node", "partner"), cliques.drop("size"), "node"
    )
    shared_cliques = skew_join(
        source_cliques,
        cliques.selectExpr("node AS partner", "crowd", "members AS others"),
        ["partner", "crowd"],
    )
    clique_edges = symmetrize_edges(
        shared_cliques.selectExpr("node", "partner", "members * others AS weight")
    )
    return _sum_edge_weights(pairs.union(clique_edges))


def _select_merge_targets(
    pairs: DataFrame, strengths: DataFrame, total_weight: float, hosts: DataFrame | None
) -> DataFrame:
    """Return each community's best `target`, if it ranks higher (hosts first, then strength) and is not merging too."""
    candidates = _with_strengths(pairs, strengths)
    source_rank = ["strength", F.xxhash64("node")]
    target_rank = [F.col("other").alias("strength"), F.xxhash64("partner")]
    if hosts is not None:
        host_flags = hosts.select("partner", F.lit(True)).distinct()
        candidates = skew_join(
            candidates, host_flags.toDF("node", "hosts"), "node", "left"
        )
        candidates = skew_join(
            candidates, host_flags.toDF("partner", "other_hosts"), "partner", "left"
        )
        source_rank = ["hosts", *source_rank]
        target_rank = [F.col("other_hosts").alias("hosts"), *target_rank]
    gain = F.col("weight") - F.col("strength") * F.col("other") / total_weight
    target_ranks_higher = F.struct(*target_rank) > F.struct(*source_rank)
    candidate = F.struct(
        gain,
        F.xxhash64("partner"),
        F.col("partner").alias("target"),
        target_ranks_higher.alias("senior"),
    )
    best_candidates = (
        candidates.where(gain > 0).groupBy("node").agg(F.max(candidate).alias("offer"))
    )
    proposed_merges, merge_count = checkpoint_with_count(
        best_candidates.where("offer.senior").select("node", "offer.target")
    )
    merge_sources = broadcast_if_small(
        proposed_merges.select(F.col("node").alias("target")), merge_count
    )
    return skew_join(proposed_merges, merge_sources, "target", "left_anti")


def _label_groups(network: Network, members: DataFrame, prefix: str) -> DataFrame:
    labels = members.groupBy("group").agg(
        F.min("artist_id").alias(f"{prefix}_id"), row_count().alias(f"{prefix}_size")
    )
    return skew_join(members, network.per_node(labels), "group").drop("group", "node")
