"""Per-artist cohesion metrics: k-core numbers, triangle counts and local clustering coefficients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.numbers import integer_divide
from linernotes.network.graph import Network, Partners
from linernotes.operators.columns import union_all
from linernotes.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_semi_join,
    lacking,
    skew_join,
)
from linernotes.scratch import prepare_next_iteration, checkpoint, checkpoint_with_count


def core_numbers(
    network: Network, incremental_threshold: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return each artist's degree (`collaborators`) and `core` number: the largest k for which it is in a k-core.

    Each estimate starts at the node's degree and is lowered to the h-index of its neighbours' estimates until
    convergence (Montresor, De Pellegrini and Miorandi, 2013). In a graph with more than `incremental_threshold` nodes,
    an iteration recomputes only the neighbours of changed nodes, provided that at most 10% of the nodes changed.
    """
    adjacency = network.partners()
    state, changed_count = checkpoint_with_count(
        adjacency.counts().selectExpr("*", "collaborators AS core", "true AS fell")
    )
    iteration = 0
    while changed_count:
        iteration += 1
        state = prepare_next_iteration(state, iteration)
        if network.size <= incremental_threshold or 10 * changed_count > network.size:
            next_state = _update_core_estimates(
                state, adjacency.links, adjacency.cliques, network.per_node(state)
            )
        else:
            affected = broadcast_if_small(
                *checkpoint_with_count(
                    _get_neighbours(
                        broadcast_if_small(state.where("fell"), changed_count),
                        adjacency,
                    )
                )
            )
            nodes = skew_semi_join(state, affected, "node")
            edges = skew_semi_join(adjacency.links, affected, "node")
            unaffected = lacking(state, affected, "node").withColumn(
                "fell", F.lit(False)
            )
            next_state = (
                _update_core_estimates(nodes, edges, adjacency.cliques, state)
                .unionByName(unaffected)
                .hint("rebalance")
            )
        state, changed_count = checkpoint_with_count(next_state, F.col("fell"))
    return network.named(
        state.select("node", "collaborators", F.col("core").cast("int"))
    ).fillna(0)


def triangles(network: Network) -> DataFrame:
    """Return each artist's degree (`collaborators`), triangle count and local `clustering` coefficient."""
    adjacency = network.partners()
    degrees = checkpoint(adjacency.counts())
    partial_counts = [
        _count_explicit_triangles(adjacency.links, network.per_node(degrees))
    ]
    if adjacency.cliques is not None:
        partial_counts.append(_count_clique_triangles(adjacency))
    sums = [F.sum(name).alias(name) for name in ("collaborators", "triangles")]
    counts = network.named(
        union_all([degrees, *partial_counts]).groupBy("node").agg(*sums)
    ).fillna(0)
    return counts.withColumn(
        "clustering", F.try_divide("triangles", _pair_count(F.col("collaborators")))
    )


def _update_core_estimates(
    nodes: DataFrame, edges: DataFrame, cliques: DataFrame | None, state: DataFrame
) -> DataFrame:
    """Compute the next core estimates for `nodes`. `edges` must include all of their explicit edges."""
    neighbour_cores = state.selectExpr("node AS partner", "core AS level")
    parts = [
        skew_join(edges, neighbour_cores, "partner").selectExpr(
            "node", "level", "1L AS partners"
        ),
        nodes.selectExpr(
            "node", "0L AS level", "0L AS partners", "collaborators", "core"
        ),
    ]
    if cliques is not None:
        core_counts = (
            skew_join(cliques, state, "node")
            .groupBy("clique", F.col("core").alias("level"))
            .count()
        )
        members = skew_join(skew_join(cliques, nodes, "node"), core_counts, "clique")
        parts.append(
            members.selectExpr("node", "level", "count - int(level = core) AS partners")
        )

    # Window partitions stay small: a node's neighbours have at most about sqrt(edge count) distinct estimates.
    descending_window = (
        Window.partitionBy("node")
        .orderBy(F.desc("level"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    h_index = F.max(F.least("level", "support"))
    return (
        union_all(parts)
        .groupBy("node", "level")
        .agg(
            F.expr("sum(partners) AS partners"),
            F.expr("max(collaborators) AS degree"),
            F.expr("max(core) AS was"),
        )
        .withColumn("support", F.sum("partners").over(descending_window))
        .groupBy("node")
        .agg(
            F.max("degree").alias("collaborators"),
            h_index.alias("core"),
            (h_index < F.max("was")).alias("fell"),
        )
    )


def _get_neighbours(nodes: DataFrame, adjacency: Partners) -> DataFrame:
    """Return the distinct nodes that share an edge or a clique with any of `nodes`."""
    neighbours = skew_semi_join(adjacency.links, nodes, "node").select(
        F.col("partner").alias("node")
    )
    if adjacency.cliques is not None:
        matched_cliques = (
            skew_semi_join(adjacency.cliques, nodes, "node").select("clique").distinct()
        )
        neighbours = neighbours.union(
            skew_semi_join(adjacency.cliques, matched_cliques, "clique").select("node")
        )
    return neighbours.distinct()


def _count_explicit_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return partial counts per node of the triangles formed only by explicit edges.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree at about sqrt(edge count),
    even for hubs, and finds each triangle once: on the edge between its two lower-ranked nodes.
    """
    with_degrees = skew_join(
        skew_join(edges, degrees, "node"), degrees.toDF("partner", "other"), "partner"
    )
    oriented_edges = with_degrees.where(
        "collaborators < other OR (collaborators = other AND node < partner)"
    )
    successors = checkpoint(
        oriented_edges.groupBy("node").agg(F.collect_list("partner").alias("above"))
    )
    with_successors = skew_join(
        successors.withColumn("partner", F.explode("above")),
        successors.toDF("partner", "beyond"),
        "partner",
    )
    candidates = with_successors.select(
        "node",
        "partner",
        F.explode_outer(F.array_intersect("above", "beyond")).alias("top"),
    )
    triangle_nodes = candidates.where("top IS NOT NULL").select(
        F.explode(F.array("node", "partner", "top")).alias("node")
    )
    return triangle_nodes.withColumn("triangles", F.lit(1))


def _count_clique_triangles(adjacency: Partners) -> DataFrame:
    """Return partial counts per node of the triangles with two or three nodes in the same clique."""
    internal_counts = adjacency.cliques.select(
        "node", _pair_count(F.col("size") - 1).alias("triangles")
    )
    boundary_edges = skew_join(adjacency.links, adjacency.cliques, "node")
    shared_neighbours = (
        boundary_edges.groupBy("partner", "clique").count().where("count > 1")
    )
    external_counts = shared_neighbours.select(
        F.col("partner").alias("node"), _pair_count(F.col("count")).alias("triangles")
    )
    member_counts = skew_join(
        boundary_edges, shared_neighbours, ["partner", "clique"]
    ).selectExpr("node", "count - 1 AS triangles")
    return union_all([internal_counts, external_counts, member_counts])


def _pair_count(count: Column) -> Column:
    return integer_divide(count * (count - 1), 2)
