"""A representation of the collaboration graph whose size is linear in the number of credits.

A track with n artists produces n(n-1) directed edges. Most tracks have few artists, so their edges are explicit.
Larger tracks are stored as implicit cliques (`crowds`): membership lists that the algorithms process as a unit.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.concurrency import run_concurrently
from linernotes.functions.aggregates import row_count
from linernotes.operators import joins
from linernotes.operators.columns import union_all
from linernotes.operators.graphs import symmetrize_edges
from linernotes.operators.joins import (
    broadcast_if_small,
    lacking,
    skew_join,
    get_shuffle_partitions,
    tiled_join,
)
from linernotes.scratch import checkpoint, checkpoint_with_count

MAX_EXPLICIT_CLIQUE_SIZE = 64


@dataclass(frozen=True)
class Network:
    """A weighted graph of artists, connected by shared tracks.

    - `artists` maps each `artist_id` to a numeric `node` id with the same sort order; `size` is the node count.
    - `links` holds the explicit edges (`node`, `partner`) in both directions; `weight` counts their small tracks.
    - `crowds` has a row per member `node` of each implicit clique (`crowd`, `size`). It is None if there are none.
    - `hubs` lists each skewed `node` and its number of salt buckets (`tiles`). It is None unless set by `in_place`.
    """

    artists: DataFrame
    size: int
    links: DataFrame
    crowds: DataFrame | None
    hubs: DataFrame | None = None

    @classmethod
    def of(
        cls, credits: DataFrame, largest_listed_cast: int = MAX_EXPLICIT_CLIQUE_SIZE
    ) -> "Network":
        """Build the graph from distinct (TrackId, ArtistId) pairs."""
        credits = checkpoint(credits)
        artist_ids = credits.select("ArtistId").distinct().orderBy("ArtistId")
        track_sizes = credits.groupBy("TrackId").agg(row_count().alias("size"))
        (artists, node_count), (large_tracks, large_track_count) = run_concurrently(
            credits.sparkSession,
            lambda: checkpoint_with_count(
                artist_ids.withColumn("node", F.monotonically_increasing_id())
            ),
            lambda: checkpoint_with_count(
                track_sizes.where(F.col("size") > largest_listed_cast)
            ),
        )
        node_ids = broadcast_if_small(artists, node_count)
        implicit_cliques = None
        if large_track_count:
            large_tracks = broadcast_if_small(large_tracks, large_track_count)
            members = skew_join(
                skew_join(credits, large_tracks, "TrackId"), node_ids, "ArtistId"
            )
            implicit_cliques = checkpoint(
                members.selectExpr("TrackId AS crowd", "size", "node")
            )
            credits = lacking(credits, large_tracks, "TrackId")

        pairs = skew_join(
            skew_join(_build_explicit_edges(credits), node_ids, "ArtistId"),
            node_ids.toDF("other", "partner"),
            "other",
        )
        edges = checkpoint(symmetrize_edges(pairs.select("node", "partner", "weight")))
        return cls(
            artists.withColumnRenamed("ArtistId", "artist_id"),
            node_count,
            edges,
            implicit_cliques,
        )

    def per_node(self, df: DataFrame) -> DataFrame:
        """Broadcast `df` if the graph is small. It must have at most one narrow row per node."""
        return broadcast_if_small(df, self.size)

    def named(self, df: DataFrame) -> DataFrame:
        """Left join all artists to `df`, replacing `node` with `artist_id`."""
        return self.artists.join(self.per_node(df), "node", "left").drop("node")

    @contextmanager
    def in_place(self) -> Iterator["Network"]:
        """Yield the graph with its edges partitioned and cached, so that repeated `send` calls shuffle only messages.

        The edges of high-degree nodes are salted. A small graph is yielded unchanged, as its messages are broadcast.
        """
        if self.size <= joins.MAX_BROADCAST_ROWS:
            yield self
            return
        bucket_counts = self.links.groupBy("node").agg(
            F.ceil(row_count() / joins.TILE_ROWS).alias("tiles")
        )
        hubs = broadcast_if_small(
            *checkpoint_with_count(bucket_counts.where("tiles > 1"))
        )
        salt = F.expr("pmod(xxhash64(partner), coalesce(tiles, 1)) AS tile")
        edges = skew_join(self.links, hubs, "node", "left").select(
            *self.links.columns, salt
        )
        edges = edges.repartition(
            get_shuffle_partitions(edges), "node", "tile"
        ).sortWithinPartitions("node", "tile")
        try:
            # Spark only uses the partitioning of a cached DataFrame once it has been materialized.
            edges.persist().count()
            yield replace(self, links=edges, hubs=hubs)
        finally:
            edges.unpersist()

    def send(
        self,
        messages: DataFrame,
        agg_func: Callable[[str], Column],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Send each node's `value` to its neighbours, returning the receiving `node`, `by`, `value` and `weight`.

        Within an implicit clique, values are pre-aggregated per `by` key. This includes the receiver's own value.
        """
        edge_messages = self._along_links(messages).select(
            F.col("partner").alias("node"), *by, "value", "weight"
        )
        if self.crowds is None:
            return edge_messages
        clique_messages = (
            skew_join(self.crowds, messages, "node")
            .groupBy("crowd", *by)
            .agg(agg_func("value").alias("value"))
        )
        return edge_messages.union(
            skew_join(self.crowds, clique_messages, "crowd").select(
                "node", *by, "value", F.lit(1)
            )
        )

    def _along_links(self, messages: DataFrame) -> DataFrame:
        if self.hubs is None:
            return skew_join(self.links, messages, "node")
        salts = F.expr("explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile")
        replicated = skew_join(messages, self.hubs, "node", "left").select(
            *messages.columns, salts
        )
        return self.links.join(replicated.hint("merge"), ["node", "tile"])

    def skeleton(self) -> DataFrame:
        """Return unweighted edges that preserve connectivity: an implicit clique becomes a star on its lowest node."""
        if self.crowds is None:
            return self.links.drop("weight")
        centres = self.crowds.groupBy("crowd").agg(F.min("node").alias("partner"))
        star_edges = (
            skew_join(self.crowds, centres, "crowd")
            .select("node", "partner")
            .where("node != partner")
        )
        return checkpoint(
            self.links.drop("weight")
            .unionByName(symmetrize_edges(star_edges))
            .distinct()
        )

    def partners(self) -> "Partners":
        """Return the unweighted graph as disjoint cliques plus the remaining edges."""
        if self.crowds is None:
            return Partners(self.links.drop("weight"), None)
        assignments = checkpoint(
            self.crowds.groupBy("node").agg(
                F.max(F.struct("size", "crowd"))["crowd"].alias("clique")
            )
        )
        cliques = skew_join(
            assignments,
            assignments.groupBy("clique").agg(row_count().alias("size")),
            "clique",
        )

        # Within a `crowd`, any pair assigned to different cliques has at least one node outside the most common clique.
        members = skew_join(self.crowds.drop("size"), assignments, "node")
        member_counts = members.groupBy("crowd", "clique").count()
        dominant_cliques = member_counts.groupBy("crowd").agg(
            F.max(F.struct("count", "clique"))["clique"].alias("clique")
        )
        other_members = lacking(
            members, dominant_cliques, "crowd", "clique"
        ).selectExpr("crowd", "node AS partner")
        expanded_edges = symmetrize_edges(
            tiled_join(self.crowds, other_members, "crowd").select("node", "partner")
        )

        pairs = skew_join(
            expanded_edges.union(self.links.drop("weight")), assignments, "node", "left"
        )
        pairs = skew_join(
            pairs, assignments.toDF("partner", "other"), "partner", "left"
        )
        non_clique_edges = (
            pairs.where("NOT coalesce(clique = other, false)")
            .select("node", "partner")
            .distinct()
        )
        return Partners(checkpoint(non_clique_edges), checkpoint(cliques))


@dataclass(frozen=True)
class Partners:
    """The unweighted graph. Adjacent nodes either have an edge in `links` or share a clique, never both.

    `cliques` maps a `node` to its single `clique` and that clique's `size`. It is None if there are no cliques.
    """

    links: DataFrame
    cliques: DataFrame | None

    def counts(self) -> DataFrame:
        """Return the degree (`collaborators`) of each non-isolated `node`."""
        parts = [self.links.select("node", F.lit(1).alias("partners"))]
        if self.cliques is not None:
            parts.append(self.cliques.selectExpr("node", "size - 1 AS partners"))
        return (
            union_all(parts)
            .groupBy("node")
            .agg(F.sum("partners").alias("collaborators"))
        )


def _build_explicit_edges(credits: DataFrame) -> DataFrame:
    """Count the shared tracks of each pair with `ArtistId` < `other`. Assumes that every track has few artists."""
    artist_lists = (
        credits.groupBy("TrackId")
        .agg(F.collect_list("ArtistId").alias("cast"))
        .where(F.size("cast") > 1)
    )
    pairs = artist_lists.withColumn("ArtistId", F.explode("cast")).select(
        "ArtistId", F.explode("cast").alias("other")
    )
    return (
        pairs.where("ArtistId < other")
        .groupBy("ArtistId", "other")
        .agg(row_count().alias("weight"))
    )
