"""Recommend future collaborators for each artist using link prediction.

Candidates are two hops away in the collaboration graph. Each path scores the candidate's degree divided by the common
neighbour's degree: well-connected artists take on more work, and a low-degree neighbour indicates a stronger tie. A
candidate gets its highest path score. A virtual node connected to every artist provides fallback candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import set_fingerprint
from linernotes.models.evaluation import Predictions, Score
from linernotes.network.collaborations import artist_pairs
from linernotes.network.graph import MAX_EXPLICIT_CLIQUE_SIZE, Network, Partners
from linernotes.operators.columns import union_all
from linernotes.operators.graphs import symmetrize_edges
from linernotes.operators.joins import (
    broadcast_if_small,
    skew_semi_join,
    skew_join,
    get_shuffle_partitions,
)
from linernotes.operators.ordering import SUM, OrderedGroups, top_n_per_group
from linernotes.scratch import checkpoint, checkpoint_with_count

# Candidate groups are split into pages of this many members, so that most lookups need only one row in the join.
_PAGE_SIZE = 16


def recommend(
    credits: DataFrame,
    cutoff_year: int = 2020,
    count: int = 10,
    largest_listed_cast: int = MAX_EXPLICIT_CLIQUE_SIZE,
) -> Predictions:
    """Recommend up to `count` collaborators, ranked by `place`, for each artist with an edge before `cutoff_year`.

    `credits` holds distinct (TrackId, ArtistId) pairs with the track's ReleaseYear. Training uses tracks before the
    cutoff. The score is recall on later new pairs, against a baseline that recommends the highest-degree artists.
    """
    is_training = F.col("ReleaseYear") < cutoff_year
    network = Network.of(
        credits.where(is_training).select("TrackId", "ArtistId"), largest_listed_cast
    )
    partners = network.partners()
    ids = network.per_node(network.artists)
    degrees, candidate_count = checkpoint_with_count(
        partners.counts().toDF("node", "degree")
    )
    degrees = network.per_node(degrees)

    candidates = generate_candidates(partners, degrees, candidate_count, count).where(
        "partner != node"
    )
    scored = checkpoint(
        _exclude_explicit_edges(
            candidates,
            partners,
            F.max("worth").alias("worth"),
            F.max("degree").alias("busyness"),
        )
    )
    test_credits = skew_semi_join(
        skew_join(
            credits.where(~is_training), ids.toDF("ArtistId", "node"), "ArtistId"
        ),
        degrees,
        "node",
    )
    test_edges = artist_pairs(
        test_credits.selectExpr("TrackId", "node AS ArtistId", "ReleaseYear")
    )
    test_edges = checkpoint(
        _exclude_collaborators(
            test_edges.selectExpr("artist_a AS node", "artist_b AS partner"), partners
        )
    )

    def select_top(df: DataFrame, score_column: str) -> DataFrame:
        return top_n_per_group(df, ["node"], [F.desc(score_column), "partner"], count)

    test_candidates = skew_semi_join(
        scored,
        broadcast_if_small(
            *checkpoint_with_count(
                symmetrize_edges(test_edges).select("node").distinct()
            )
        ),
        "node",
    )
    recommendations = skew_join(
        skew_join(select_top(scored, "worth"), ids, "node"),
        ids.toDF("suggested_id", "partner"),
        "partner",
    )
    score = _evaluate(
        test_edges,
        select_top(test_candidates, "worth"),
        select_top(test_candidates, "busyness"),
    )
    return Predictions(
        recommendations.select("artist_id", "place", "suggested_id"), score
    )


def generate_candidates(
    partners: Partners, degrees: DataFrame, candidate_count: int, count: int
) -> DataFrame:
    """Return every `partner` that could rank in a `node`'s top `count`, with its `degree` and path score (`worth`).

    Candidates are ranked within groups (`circle`). Each artist reads the top `count` members of a group, plus as many
    as it may have to exclude, so the result is exact for any group size. Paths through a clique's members are merged,
    paths within the clique are skipped, and artists with identical neighbours share one group. Large casts therefore
    cost no more than their pairs. Artists in the same clique (`home`) are never candidates for each other.
    """
    partner_degrees = degrees.toDF("partner", "other")
    artist_columns = ("node", "home")
    if partners.cliques is None:
        degrees = degrees.withColumn("home", F.lit(None).cast("string"))
    else:
        node_cliques = partners.cliques.selectExpr("node", "clique AS home")
        degrees = broadcast_if_small(
            checkpoint(skew_join(degrees, node_cliques, "node", "left")),
            candidate_count,
        )
    edges = checkpoint(
        skew_join(
            skew_join(partners.links, partner_degrees, "partner"), degrees, "node"
        )
    )
    group_keys = edges.groupBy("partner").agg(
        _candidate_group_key("partners", set_fingerprint("node"))
    )
    neighbour_groups = (
        skew_join(edges, group_keys, "partner")
        .groupBy("circle", *artist_columns, "degree")
        .agg(F.min("other").alias("other"))
    )
    global_group = degrees.select(
        F.lit("everybody").alias("circle"),
        *artist_columns,
        "degree",
        F.lit(candidate_count).alias("other"),
    )
    entries = [global_group, checkpoint(neighbour_groups)]
    lookups = [
        df.selectExpr(
            "circle", *artist_columns, "degree + 1 AS excluded", "other AS divisor"
        )
        for df in entries
    ]
    entries = [
        df.selectExpr("circle", *artist_columns, "degree", "double(degree) AS merit")
        for df in entries
    ]
    if partners.cliques is not None:
        clique_members = skew_join(partners.cliques, degrees, "node")
        clique_neighbours = skew_join(
            edges, partners.cliques.selectExpr("node AS partner", "clique"), "partner"
        )
        clique_neighbours = clique_neighbours.groupBy(
            "clique", *artist_columns, "degree"
        ).agg(F.min("other").alias("other"))
        members_key = _candidate_group_key("members of", F.col("clique"))
        neighbours_key = _candidate_group_key("guests of", F.col("clique"))
        entries += [
            clique_members.select(
                members_key,
                *artist_columns,
                "degree",
                F.col("degree").cast("double").alias("merit"),
            ),
            clique_neighbours.select(
                neighbours_key,
                *artist_columns,
                "degree",
                (F.col("degree") / F.col("other")).alias("merit"),
            ),
        ]
        lookups += [
            clique_neighbours.select(
                members_key,
                *artist_columns,
                F.col("degree").alias("excluded"),
                F.col("other").alias("divisor"),
            ),
            clique_members.select(
                neighbours_key,
                *artist_columns,
                F.expr("degree - size + 1 AS excluded"),
                F.lit(1).alias("divisor"),
            ),
        ]

    group_members = checkpoint(
        union_all(entries)
        .withColumn("order", -F.col("merit"))
        .withColumnRenamed("node", "partner")
    )
    ranked = (
        OrderedGroups.of(group_members, ["circle"], ["order", "partner"])
        .before("position", SUM, F.lit(1))
        .rows
    )
    member = F.struct(
        "position", "partner", "degree", "merit", F.col("home").alias("their_home")
    )
    pages = ranked.groupBy("circle", F.expr(f"position div {_PAGE_SIZE} AS page"))
    pages = checkpoint(pages.agg(F.collect_list(member).alias("members")))

    def explode_pages(df: DataFrame) -> DataFrame:
        df = df.withColumn("depth", F.least(F.col("excluded") + count, F.col("count")))
        return df.withColumn(
            "page", F.expr(f"explode(sequence(0, (depth - 1) div {_PAGE_SIZE}))")
        )

    # Every artist reads the first pages of the global group, so broadcast them if they are small enough.
    last_page = ((degrees.agg(F.max("degree")).first()[0] or 0) + count) // _PAGE_SIZE
    global_pages = pages.where(
        (F.col("circle") == "everybody") & (F.col("page") <= last_page)
    )
    global_pages = broadcast_if_small(global_pages, (last_page + 1) * _PAGE_SIZE)
    global_lookups = (
        lookups[0]
        .withColumn("count", F.lit(candidate_count))
        .repartition(get_shuffle_partitions(edges), "node")
    )
    group_lookups = skew_join(
        union_all(lookups[1:]), group_members.groupBy("circle").count(), "circle"
    )
    joined_pages = [
        skew_join(explode_pages(df), pages_df, ["circle", "page"])
        for df, pages_df in ((global_lookups, global_pages), (group_lookups, pages))
    ]
    candidates = union_all(joined_pages).select(
        *artist_columns, "depth", "divisor", F.inline("members")
    )
    candidates = candidates.where(
        "position < depth AND NOT coalesce(home = their_home, false)"
    )
    return candidates.selectExpr(
        "node", "partner", "degree", "merit / divisor AS worth"
    )


def _candidate_group_key(prefix: str, group_id: Column) -> Column:
    return F.concat_ws(" ", F.lit(prefix), group_id).alias("circle")


def _exclude_explicit_edges(
    pairs: DataFrame, partners: Partners, *aggregates: Column
) -> DataFrame:
    """Return the distinct (`node`, `partner`) pairs that have no explicit edge, with `aggregates` for each pair.

    Edges and pairs share one shuffle. A pair's rows are rarely co-located, so map-side aggregation is skipped.
    """
    combined = union_all(
        [pairs, partners.links.withColumn("linked", F.lit(True))]
    ).repartition("node", "partner")
    aggregated = combined.groupBy("node", "partner").agg(
        F.count("linked").alias("links"), *aggregates
    )
    return aggregated.where("links = 0").drop("links")


def _exclude_collaborators(pairs: DataFrame, partners: Partners) -> DataFrame:
    """Return the (`node`, `partner`) pairs that have not already collaborated."""
    unlinked = _exclude_explicit_edges(pairs, partners)
    if partners.cliques is None:
        return unlinked
    node_cliques = partners.cliques.select("node", "clique")
    with_cliques = skew_join(
        skew_join(unlinked, node_cliques, "node", "left"),
        node_cliques.toDF("partner", "other"),
        "partner",
        "left",
    )
    return with_cliques.where("NOT coalesce(clique = other, false)").select(
        *pairs.columns
    )


def _evaluate(
    test_edges: DataFrame, predictions: DataFrame, baseline: DataFrame
) -> Score:
    for name, df in (("model", predictions), ("baseline", baseline)):
        edges = df.selectExpr(
            "least(node, partner) AS node", "greatest(node, partner) AS partner"
        )
        test_edges = test_edges.join(
            edges.distinct().withColumn(name, F.lit(1)), ["node", "partner"], "left"
        )
    metrics = test_edges.selectExpr(
        "count(*)", "avg(coalesce(model, 0))", "avg(coalesce(baseline, 0))"
    ).first()
    return Score("collaborators", "share of new links found", *metrics)
