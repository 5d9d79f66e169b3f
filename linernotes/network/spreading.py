"""Breadth-first traversals of the collaboration graph: hop distances and label propagation."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.network.graph import Network
from linernotes.operators.columns import union_all
from linernotes.operators.joins import broadcast_if_small, skew_join
from linernotes.plans.catalogue import Catalogue
from linernotes.scratch import prepare_next_iteration, checkpoint, checkpoint_with_count

# Checkpoint layers in batches of this size to keep the final query plan small in deep traversals.
_LAYERS_PER_BATCH = 32


def compute_hop_distances(network: Network) -> DataFrame:
    """Return each artist's `hops` from the highest-degree artist, and its smallest predecessor id (`via_id`)."""
    degrees = network.artists.join(network.partners().counts(), "node", "left")
    source = degrees.orderBy(F.desc_nulls_last("collaborators"), "node").limit(1)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        messages = network.send(frontier.selectExpr("node", "node AS value"), F.min)
        return messages.groupBy("node").agg(F.min("value").alias("via"))

    distances = _breadth_first_search(
        source.selectExpr("node", "bigint(NULL) AS via"), expand_frontier, "hops"
    )
    predecessor_ids = network.per_node(
        network.artists.selectExpr("node AS via", "artist_id AS via_id")
    )
    return network.named(
        skew_join(distances, predecessor_ids, "via", "left").drop("via")
    )


def get_first_genres(catalogue: Catalogue) -> DataFrame:
    """Return the first stored `genre` for each tagged `artist_id`."""
    first_genre = F.min_by("GenreName", F.struct(*catalogue.order, "item_no"))
    return catalogue.artist_genres.groupBy(F.col("ArtistId").alias("artist_id")).agg(
        first_genre.alias("genre")
    )


def propagate_genre_labels(network: Network, seed_labels: DataFrame) -> DataFrame:
    """Return each artist's `genre` and the `round_no` in which it was assigned (0 for artists in `seed_labels`).

    An unlabelled artist gets a genre by a vote of its labelled neighbours, weighted by shared tracks. Labels are final.
    """

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        messages = network.send(
            frontier.selectExpr("node", "genre", "1L AS value"), F.sum, by=["genre"]
        )
        votes = messages.groupBy("node", "genre").agg(
            F.expr("-sum(value * weight) AS against")
        )
        return votes.groupBy("node").agg(
            F.min(F.struct("against", "genre"))["genre"].alias("genre")
        )

    seeds = seed_labels.join(network.per_node(network.artists), "artist_id").select(
        "node", "genre"
    )
    return network.named(_breadth_first_search(seeds, expand_frontier, "round_no"))


def _breadth_first_search(
    seeds: DataFrame, reach: Callable[[DataFrame], DataFrame], depth_column: str
) -> DataFrame:
    """Return the nodes reachable from `seeds` with their depth. `reach` returns a row per neighbour of a frontier.

    Edges are symmetric, so only the current and previous layers need to be checked to exclude visited nodes.
    """
    frontier, frontier_size = checkpoint_with_count(seeds)
    recent, recent_size = frontier, frontier_size
    batches, layers = [], []
    for depth in count():
        layers.append(frontier.withColumn(depth_column, F.lit(depth)))
        if len(layers) == _LAYERS_PER_BATCH:
            batches = [*batches, checkpoint(union_all(layers).hint("rebalance"))]
            layers = []
        visited = broadcast_if_small(recent.select("node"), recent_size)
        next_frontier, next_size = checkpoint_with_count(
            skew_join(
                reach(broadcast_if_small(frontier, frontier_size)),
                visited,
                "node",
                "left_anti",
            )
        )
        if next_size == 0:
            return union_all([*batches, *layers])
        recent = frontier.union(next_frontier)
        recent_size = frontier_size + next_size
        frontier = prepare_next_iteration(next_frontier, depth + 1)
        frontier_size = next_size
