"""Graph contraction. A graph is a DataFrame of (`node`, `partner`) edges, with each edge stored in both directions."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.joins import broadcast_if_small, skew_join
from linernotes.scratch import prepare_next_iteration, checkpoint, checkpoint_with_count


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = F.struct("node", "partner")
    backward = F.struct(F.col("partner").alias("node"), F.col("node").alias("partner"))
    other_columns = [name for name in edges.columns if name not in ("node", "partner")]
    return edges.select(F.inline(F.array(forward, backward)), *other_columns)


def relabel_nodes(rows: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in the given columns using a `node` to `target` mapping. Unmapped ids are unchanged."""
    for column in columns:
        targets = mapping.select(
            F.col("node").alias(column), F.col("target").alias("_moved")
        )
        joined = skew_join(rows, targets, column, "left")
        rows = joined.withColumn(column, F.coalesce("_moved", column)).select(
            *rows.columns
        )
    return rows


def resolve_components(nodes: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Apply each iteration's mapping in order and add the final label of each `node` as `group`."""
    components = nodes.withColumn("group", F.col("node"))
    for mapping in mappings:
        components = relabel_nodes(components, mapping, "group")
    return checkpoint(components)


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `group` column that identifies the connected component of each `node`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration relabels every node with the minimum
    of itself and its neighbours under a new random ordering. The graph shrinks by a constant factor regardless of its
    topology, so even a path of a million nodes converges in a few dozen iterations.
    """
    mappings = []
    for seed in count():
        node_hash, neighbour_hash = (
            F.xxhash64(name, F.lit(seed)) for name in ("node", "partner")
        )
        candidates = edges.groupBy("node").agg(
            F.min_by("partner", neighbour_hash).alias("target"),
            F.min(neighbour_hash).alias("best"),
        )
        mappings.append(
            broadcast_if_small(
                *checkpoint_with_count(
                    candidates.where(F.col("best") < node_hash).drop("best")
                )
            )
        )
        edges, edge_count = checkpoint_with_count(
            relabel_nodes(edges, mappings[-1], "node", "partner")
            .where("node != partner")
            .distinct()
        )
        if edge_count == 0:
            return resolve_components(nodes, mappings)
        edges = prepare_next_iteration(edges, len(mappings))
