"""Entity resolution: find the artist ids that refer to the same artist.

A name match is not enough, because many artists share a name. Ids whose normalized names are equal or one edit apart
are therefore compared on features (the `clue` column): collaborators, a track's full co-artist set, and genre-decades.

A shared feature's weight is the product of its relative frequency for each id, divided by its global frequency. It
therefore weighs less on tracks with many artists, and almost nothing for the most common genre or collaborator.
The sum is divided by the number of competing ids for the name. Fuzzy name matches are discounted, more heavily for
shorter names. The result is interpreted as the odds that the two ids are the same artist.

Matches are transitive, so each cluster is a connected component. Its surviving id is the one with the most followers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, set_fingerprint
from linernotes.functions.dates import decade
from linernotes.functions.text import plain_name
from linernotes.operators.columns import union_all
from linernotes.operators.graphs import symmetrize_edges, connected_groups
from linernotes.operators.joins import skew_semi_join, lacking, skew_join, tiled_join
from linernotes.operators.sieve import matching
from linernotes.plans.catalogue import Catalogue
from linernotes.quality.artist_names import find_single_edit_pairs
from linernotes.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    scratch_table,
)

# Normalized names that do not identify a specific artist.
PLACEHOLDER_NAMES = (
    "",
    "n/a",
    "null",
    "unknown",
    "unknown artist",
    "various",
    "various artists",
)
# At this name length, a single edit is as likely to be a different name as a typo.
_AMBIGUOUS_NAME_LENGTH = 6
# Added to the denominator of global frequencies, since otherwise no feature looks rare in a small catalogue.
_SMOOTHING_COUNT = 1000
MIN_ODDS = 20.0
# Upper bounds are summed in a different order than the odds, and must not fall below them through rounding error.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Candidates:
    """The `ArtistId` and `name` of the artists with an exact or fuzzy name match, and their row `count`."""

    artists: DataFrame
    count: int

    def among(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the candidate artists and add their `name`. Rows of other artists are not shuffled."""
        return matching(df, self.artists, self.count, "ArtistId")


def resolve(catalogue: Catalogue, least_odds: float = MIN_ODDS) -> DataFrame:
    """Return each stored artist with its cluster's `surviving_id`, surviving name and size."""
    normalized_name = plain_name(F.col("ArtistName")).alias("name")
    artists = checkpoint(
        catalogue.current_artists.select(
            "ArtistId", "ArtistName", "Followers", normalized_name
        )
    )
    pairs = compute_match_odds(
        artists.where(~F.col("name").isin(*PLACEHOLDER_NAMES)), catalogue, least_odds
    )
    members = _cluster_artists(artists, pairs, least_odds)

    survivor_sort_key = F.struct(
        (-F.col("Followers").cast("bigint")).alias("obscurity"), "node", "ArtistName"
    )
    clusters = members.groupBy("group").agg(
        F.min(survivor_sort_key).alias("survivor"), row_count().alias("group_size")
    )
    return skew_join(members, clusters, "group").selectExpr(
        "node AS artist_id",
        "ArtistName AS artist_name",
        "survivor.node AS surviving_id",
        "survivor.ArtistName AS surviving_name",
        "group_size",
    )


def compute_match_odds(
    artists: DataFrame, catalogue: Catalogue, least_odds: float = MIN_ODDS
) -> DataFrame:
    """Return the match `odds` of id pairs (`node`, `partner`), given artists with `ArtistId` and a normalized `name`.

    A pair is scored on all its shared features, and omitted only if it is below `least_odds` or already connected by
    other matches, so the clusters equal those from scoring all pairs. Pass one compares each id with each feature's
    anchor (`keeper`), the similarly named id with the highest share. Pass two scores ids that could extend its cluster.
    """
    name_counts = checkpoint(artists.groupBy("name").agg(row_count().alias("bearers")))
    max_length = F.greatest(F.length("a.name"), F.length("b.name"))
    typo_weight = 1 / (1 + F.pow(_AMBIGUOUS_NAME_LENGTH / max_length, 4))
    fuzzy_matches = find_single_edit_pairs(name_counts).select(
        "a.name", "b.name", typo_weight / (F.col("a.bearers") + F.col("b.bearers") - 1)
    )
    exact_matches = name_counts.where("bearers > 1").selectExpr(
        "name", "name AS other", "1 / (bearers - 1) AS prior"
    )
    name_pairs = checkpoint(exact_matches.union(fuzzy_matches))
    candidate_names = name_pairs.select(
        F.explode(F.array("name", "other")).alias("name")
    ).distinct()
    candidates = _Candidates(
        *checkpoint_with_count(
            skew_semi_join(artists, candidate_names, "name").select("ArtistId", "name")
        )
    )

    credits = checkpoint(catalogue.credited_tracks("ReleaseYear"))
    features = scratch_table(
        union_all(
            [
                _genre_decade_features(candidates, credits, catalogue.genres),
                *_collaborator_features(candidates, credits),
            ]
        )
    )
    anchors = features.groupBy(F.col("name").alias("other"), "clue")
    anchors = anchors.agg(
        F.max(F.struct("share", "ArtistId")).alias("keeper"),
        row_count().alias("holders"),
    )
    anchor_links = skew_join(
        tiled_join(features, name_pairs, "name"), anchors, ["other", "clue"]
    ).where("ArtistId != keeper.ArtistId")
    anchor_links = scratch_table(anchor_links)
    initial_scores = scratch_table(
        _score_pairs(_canonical_pairs(anchor_links, "keeper.ArtistId"), features)
    )

    blocking_keys, count = checkpoint_with_count(
        _select_blocking_keys(anchor_links, least_odds)
    )
    if count == 0:
        return initial_scores
    clusters = _cluster_artists(
        candidates.artists, initial_scores, least_odds
    ).selectExpr("node AS ArtistId", "group")
    unscored_pairs = lacking(
        _generate_candidate_pairs(blocking_keys, features, clusters),
        initial_scores,
        "node",
        "partner",
    )
    return scratch_table(initial_scores.union(_score_pairs(unscored_pairs, features)))


def _cluster_artists(
    artists: DataFrame, pairs: DataFrame, least_odds: float
) -> DataFrame:
    """Assign each artist (`node`) to a connected component (`group`), using pairs of at least `least_odds` as edges."""
    edges = checkpoint(
        symmetrize_edges(pairs.where(F.col("odds") >= least_odds).drop("odds"))
    )
    return connected_groups(artists.withColumnRenamed("ArtistId", "node"), edges)


def _canonical_pairs(df: DataFrame, partner_col: str) -> DataFrame:
    id_cols = "ArtistId", partner_col
    return df.select(
        F.least(*id_cols).alias("node"), F.greatest(*id_cols).alias("partner"), "prior"
    ).distinct()


def _score_pairs(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each pair's `odds`, joining from the id with fewer features to the id with more."""
    for id_col in ("node", "partner"):
        feature_counts = features.groupBy(F.col("ArtistId").alias(id_col)).agg(
            row_count().alias(f"{id_col}_clues")
        )
        pairs = skew_join(pairs, feature_counts, id_col)
    ordered_ids = F.expr(
        "if(node_clues <= partner_clues, array(node, partner), array(partner, node))"
    )
    pairs = checkpoint(
        pairs.select(
            "node",
            "partner",
            "prior",
            ordered_ids[0].alias("ArtistId"),
            ordered_ids[1].alias("larger"),
        )
    )
    other_features = features.selectExpr(
        "ArtistId AS larger", "clue", "struct(share, is_own) AS their"
    )
    shared_features = skew_join(
        tiled_join(pairs, features.drop("name"), "ArtistId"),
        other_features,
        ["larger", "clue"],
    )
    weight = F.expr(
        "prior * (times - int(is_own) - int(their.is_own)) * share * their.share / commonness"
    )
    return shared_features.groupBy("node", "partner").agg(F.sum(weight).alias("odds"))


def _select_blocking_keys(anchor_links: DataFrame, least_odds: float) -> DataFrame:
    """Select each id's blocking features. An unscored id of the `other` name must share one to reach `least_odds`.

    An unscored pair cannot share a feature held only by the id and the anchor, and no share exceeds the anchor's.
    Features with the lowest weight per holder are pruned while their cumulative upper bound, computed at the anchor's
    share, stays below `least_odds`. This is prefix filtering (Bayardo et al., 2007) and has no false negatives.
    """
    max_weight = F.expr(
        "prior * (times - int(is_own)) * share * keeper.share / commonness"
    )
    window = Window.partitionBy("ArtistId", "other").orderBy(
        max_weight / F.col("holders"), "clue"
    )
    bounds = anchor_links.where("holders > 1 + int(name = other)").withColumn(
        "bound", F.sum(max_weight).over(window)
    )
    return bounds.where(
        F.col("bound") * (1 + _ROUNDING_TOLERANCE) >= least_odds
    ).select("ArtistId", "other", "clue", "prior")


def _generate_candidate_pairs(
    blocking_keys: DataFrame, features: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Pair each id with every id in another cluster (`group`) that shares one of its blocking keys.

    The largest cluster in a block is never joined to itself, so an already connected block generates no pairs.
    """
    members = features.selectExpr("ArtistId", "name AS other", "clue")
    members = skew_semi_join(
        members, blocking_keys.select("other", "clue").distinct(), "other", "clue"
    )
    members = checkpoint(skew_join(members, clusters, "ArtistId"))
    cluster_sizes = (
        members.groupBy("other", "clue", "group").count().groupBy("other", "clue")
    )
    largest_clusters = cluster_sizes.agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )

    # Ids in the largest cluster get a separate join key, which matches only block members outside that cluster.
    join_key = F.struct("other", "clue", "of_largest").alias("meeting")
    blocking_keys = skew_join(
        skew_join(blocking_keys, clusters, "ArtistId"),
        largest_clusters,
        ["other", "clue"],
    )
    blocking_keys = blocking_keys.withColumn(
        "of_largest", F.expr("group <=> largest")
    ).select(join_key, "ArtistId", "group", "prior")
    join_flags = F.explode(
        F.expr("if(group = largest, array(false), array(false, true))")
    )
    members = skew_join(members, largest_clusters, ["other", "clue"]).withColumn(
        "of_largest", join_flags
    )
    members = members.select(join_key, F.struct("ArtistId", "group").alias("holder"))
    joined = tiled_join(checkpoint(blocking_keys), checkpoint(members), "meeting")
    return _canonical_pairs(joined.where("group != holder.group"), "holder.ArtistId")


def _compute_value_shares(
    df: DataFrame,
    candidates: _Candidates,
    value_col: str,
    unseen: int = _SMOOTHING_COUNT,
) -> DataFrame:
    """Return each `value_col` value's relative frequency per candidate (`share`) and across all rows (`commonness`)."""
    global_freqs, metrics = checkpoint_with_metrics(
        df.groupBy(value_col).count(), rows=F.sum("count")
    )
    global_freqs = global_freqs.select(
        value_col,
        (F.col("count") / ((metrics["rows"] or 1) + unseen)).alias("commonness"),
    )
    artist_counts, num_rows = checkpoint_with_count(
        candidates.among(df).groupBy("ArtistId", "name", value_col).count()
    )
    global_freqs = matching(
        global_freqs, artist_counts.select(value_col).distinct(), num_rows, value_col
    )
    artist_counts = skew_join(
        artist_counts,
        artist_counts.groupBy("ArtistId").agg(F.sum("count").alias("all")),
        "ArtistId",
    )
    return skew_join(artist_counts, global_freqs, value_col).selectExpr(
        "ArtistId", "name", value_col, "count / all AS share", "commonness"
    )


def _genre_decade_features(
    candidates: _Candidates, credits: DataFrame, genres: DataFrame
) -> DataFrame:
    decades = _compute_value_shares(
        credits.withColumn("decade", decade(F.col("ReleaseYear"))),
        candidates,
        "decade",
        unseen=0,
    )
    decades = checkpoint(
        decades.select(
            "ArtistId", F.struct("decade", "share", "commonness").alias("era")
        )
    )
    return tiled_join(
        checkpoint(_compute_value_shares(checkpoint(genres), candidates, "GenreName")),
        decades,
        "ArtistId",
    ).selectExpr(
        "ArtistId",
        "name",
        "concat(era.decade, ' ', GenreName) AS clue",
        "share * era.share AS share",
        "commonness * era.commonness AS commonness",
        "1 AS times",
        "false AS is_own",
    )


def _collaborator_features(
    candidates: _Candidates, credits: DataFrame
) -> list[DataFrame]:
    """Return two feature DataFrames: the full co-artist sets of tracks, and individual collaborators.

    Artists with identical sets of multi-artist tracks, such as choir members, are collapsed into one ensemble (`troupe`).
    It is a single feature weighted by its size (`times`), minus one for each compared id that is a member (`is_own`).
    """
    lineups = credits.groupBy("TrackId").agg(
        row_count().alias("size"), F.bit_xor(F.xxhash64("ArtistId")).alias("cast")
    )
    collab_credits, num_credits = checkpoint_with_count(
        skew_join(credits.drop("ReleaseYear"), lineups.where("size > 1"), "TrackId")
    )
    co_artist_key = F.concat(
        F.lit("among "), F.hex(F.col("cast").bitwiseXOR(F.xxhash64("ArtistId")))
    )
    co_artist_features = _compute_value_shares(
        collab_credits.withColumn("clue", co_artist_key), candidates, "clue"
    ).selectExpr("*", "1 AS times", "false AS is_own")

    fingerprints = collab_credits.groupBy("ArtistId").agg(
        set_fingerprint("TrackId").alias("troupe"), row_count().alias("tracks")
    )
    relevant_credits = matching(
        collab_credits,
        *checkpoint_with_count(
            candidates.among(collab_credits).select("TrackId").distinct()
        ),
        "TrackId",
    )
    collab_credits = checkpoint(
        skew_join(relevant_credits.drop("cast"), fingerprints, "ArtistId")
    )
    global_freq = (F.col("tracks") / (num_credits + _SMOOTHING_COUNT)).alias(
        "commonness"
    )
    ensembles = collab_credits.groupBy(
        "TrackId", F.col("troupe").alias("clue"), global_freq
    ).agg(row_count().alias("times"))
    cooccurrences = tiled_join(candidates.among(collab_credits), ensembles, "TrackId")
    cooccurrences = cooccurrences.groupBy(
        "ArtistId",
        "name",
        "clue",
        "commonness",
        "times",
        F.expr("clue = troupe AS is_own"),
    )
    return [
        co_artist_features,
        cooccurrences.agg(
            F.sum(1 / (F.col("size") - 1) / F.col("tracks")).alias("share")
        ),
    ]
