"""Connected components for graphs with mostly small or star-shaped components, such as duplicate clusters."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import rebatch_by_rows
from linernotes.llm.words import mix64
from linernotes.operators.graphs import relabel_nodes
from linernotes.operators.joins import broadcast_if_small
from linernotes.scratch import prepare_next_iteration, checkpoint, checkpoint_with_count

EDGES_PER_TASK = 500_000


def contract_graph(
    edges: DataFrame,
    previous_mappings: Sequence[DataFrame] = (),
    links_per_task: int = EDGES_PER_TASK,
) -> list[DataFrame]:
    """Return mappings (`node`, `target`) that, applied in order, give each connected component a unique label.

    `edges` has bigint `node` and `partner` columns. Each iteration ranks the nodes in a new random order, and each task
    converts a bounded block of edges into stars centered on the lowest-ranked nodes. Each node is then relabeled to the
    lowest-ranked center found for it by any task. Like standard randomized contraction, this shrinks any graph by a
    constant factor per iteration, but usually by much more.

    To add edges to a contracted graph, pass its mappings as `previous_mappings`. The result then starts with them.
    """
    mappings = list(previous_mappings)
    for mapping in mappings:
        edges = relabel_nodes(edges, mapping, "node", "partner")
    edges, edge_count = checkpoint_with_count(
        edges.select("node", "partner").where("node != partner")
    )
    while edge_count:
        coalesced_edges = edges.coalesce(math.ceil(edge_count / links_per_task))
        build_stars = partial(_build_star_edges, len(mappings), links_per_task)
        star_edges = checkpoint(
            coalesced_edges.mapInArrow(
                build_stars, "node bigint, partner bigint, place bigint"
            )
        )
        mapping = star_edges.groupBy("node").agg(
            F.min_by("partner", "place").alias("target")
        )
        mappings.append(broadcast_if_small(*checkpoint_with_count(mapping)))
        relabeled_edges = relabel_nodes(
            star_edges.drop("place"), mappings[-1], "node", "partner"
        )
        edges, edge_count = checkpoint_with_count(
            relabeled_edges.where("node != partner").distinct()
        )
        edges = prepare_next_iteration(edges, len(mappings))
    return mappings


def _build_star_edges(
    seed: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each block, connect every node to its component's lowest-ranked node and emit that rank as `place`."""
    for block in rebatch_by_rows(batches, block_rows):
        endpoints = np.concatenate([block["node"], block["partner"]])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        ranks, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        centers = _label_components(*node_indices.reshape(2, -1), len(ranks))
        leaves = np.flatnonzero(centers != np.arange(len(ranks)))
        yield pa.record_batch(
            {
                "node": nodes[leaves],
                "partner": nodes[centers[leaves]],
                "place": ranks[centers[leaves]],
            }
        )


def _label_components(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Label each node from 0 to `count` - 1 with the smallest node in its connected component."""
    roots = np.arange(count)
    while not np.array_equal(src, dst):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
