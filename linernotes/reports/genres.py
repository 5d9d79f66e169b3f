"""Reports on genres. A track is counted once per genre, even if several of its artists share that genre.

To limit join fan-out, tracks are pre-aggregated into two kinds of *pool* before being joined to genres. A lead pool
groups tracks by their lead artist (the one with the most genres) and maps to that artist's genres. A lineup pool groups
tracks with the same artist set and maps only to the genres that the other artists add. An artist's genres are therefore
listed only once, even if that artist has every genre and appears in every lineup.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, set_fingerprint
from linernotes.functions.dates import decade
from linernotes.operators.columns import union_all
from linernotes.operators.joins import skew_semi_join, lacking, skew_join, tiled_join
from linernotes.plans.catalogue import Catalogue
from linernotes.scratch import checkpoint


def genre_summary(catalogue: Catalogue) -> DataFrame:
    """Return each genre's artist count, total followers, track count, mean popularity and audio statistics."""
    artist_genres = checkpoint(catalogue.genres)
    artist_stats = (
        skew_join(artist_genres, catalogue.current_artists, "ArtistId")
        .groupBy(F.col("GenreName").alias("genre"))
        .agg(row_count().alias("artists"), F.sum("Followers").alias("followers"))
    )
    measures = {
        "mean_popularity": F.col("Popularity"),
        "mean_energy": F.col("Energy"),
        "mean_tempo": F.col("Tempo"),
        "high_dance_share": F.col("Danceability") == "High",
    }
    tracks, genres = _build_genre_pools(catalogue, artist_genres)
    pool_totals = tracks.groupBy("pool").agg(
        row_count().alias("tracks"),
        *[F.sum(value.cast("double")).alias(name) for name, value in measures.items()]
    )
    means = [(F.sum(name) / F.sum("tracks")).alias(name) for name in measures]
    track_stats = (
        skew_join(genres, pool_totals, "pool")
        .groupBy("genre")
        .agg(F.sum("tracks").alias("tracks"), *means)
    )
    return artist_stats.join(track_stats, "genre", "left").fillna(0, "tracks")


def most_energetic_by_year(catalogue: Catalogue) -> DataFrame:
    """Return the track count and highest-energy track per genre and release year, using only artists with followers."""
    followed = catalogue.current_artists.where("Followers > 0")
    tracks, genres = _build_genre_pools(
        catalogue, checkpoint(skew_semi_join(catalogue.genres, followed, "ArtistId"))
    )
    yearly_stats = tracks.groupBy(
        "pool", F.col("ReleaseYear").cast("int").alias("release_year")
    ).agg(
        row_count().alias("candidates"),
        F.min(F.struct((-F.col("Energy")).alias("calm"), "TrackId", "TrackName")).alias(
            "best"
        ),
    )
    top_track = F.min("best")
    return (
        skew_join(yearly_stats, genres, "pool")
        .groupBy("genre", "release_year")
        .agg(
            F.sum("candidates").alias("candidates"),
            (-top_track["calm"]).cast("double").alias("energy"),
            top_track["TrackId"].alias("track_id"),
            top_track["TrackName"].alias("track_name"),
        )
    )


def share_by_decade(catalogue: Catalogue) -> DataFrame:
    """Return each genre's track count, rank by track count (`place`) and weighted share per decade.

    For the share, each track has a weight of 1, split evenly across its genres.
    """
    tracks, genres = _build_genre_pools(catalogue, checkpoint(catalogue.genres))
    pool_totals = tracks.groupBy(
        "pool", decade(F.col("ReleaseYear")).alias("decade")
    ).agg(row_count().alias("tracks"), F.sum(1 / F.col("genres")).alias("votes"))
    totals = checkpoint(
        skew_join(genres, pool_totals, "pool")
        .groupBy("decade", "genre")
        .agg(F.sum("tracks").alias("tracks"), F.sum("votes").alias("votes"))
    )

    # Window over each decade's distinct track counts, whose number grows only as the square root of their sum.
    histogram = totals.groupBy("decade", "tracks").agg(
        row_count().alias("genres"), F.sum("votes").alias("votes")
    )
    window = Window.partitionBy("decade")
    n_above = F.sum("genres").over(window.orderBy(F.desc("tracks"))) - F.col("genres")
    ranks = histogram.select(
        "decade",
        "tracks",
        F.round(F.sum("votes").over(window)).alias("voters"),
        (n_above + 1).cast("int").alias("place"),
    )
    share = (F.col("votes") / F.col("voters")).alias("share")
    return skew_join(totals, ranks, ["decade", "tracks"]).select(
        "decade", "genre", "tracks", share, "place"
    )


def _build_genre_pools(
    catalogue: Catalogue, artist_genres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the current tracks (one row per `pool`, with their genre count in `genres`) and a pool-to-genre lookup."""
    genre_lookup = artist_genres.selectExpr("ArtistId", "GenreName AS genre")
    credits = checkpoint(
        skew_join(
            catalogue.credits, genre_lookup.groupBy("ArtistId").count(), "ArtistId"
        )
    )
    lineup_key = F.when(row_count() > 1, set_fingerprint("ArtistId")).alias("lineup")
    lineups = checkpoint(
        credits.groupBy("TrackId").agg(
            lineup_key, F.max(F.struct("count", "ArtistId")).alias("lead")
        )
    )

    by_lineup = lineups.where("lineup IS NOT NULL").groupBy(
        "lineup", F.col("lead.ArtistId").alias("lead")
    )
    non_leads = skew_join(
        credits, by_lineup.agg(F.min("TrackId").alias("TrackId")), "TrackId"
    ).where("ArtistId != lead")
    non_lead_genres = tiled_join(
        checkpoint(non_leads.select("ArtistId", "lineup", "lead")),
        genre_lookup,
        "ArtistId",
    )
    extra_genres = lacking(
        non_lead_genres, genre_lookup.toDF("lead", "genre"), "lead", "genre"
    )
    extra_genres = checkpoint(extra_genres.select("lineup", "genre").distinct())

    extra_counts = extra_genres.groupBy("lineup").agg(row_count().alias("more"))
    collaborations = skew_join(
        lineups.where("lineup IS NOT NULL"), extra_counts, "lineup", "left"
    )
    genre_counts = union_all([collaborations, lineups.where("lineup IS NULL")])
    pools = F.array(
        F.concat(F.lit("led by "), "lead.ArtistId"),
        F.when(F.col("more") > 0, F.col("lineup")),
    )
    tracks = catalogue.current_tracks.join(genre_counts, "TrackId").withColumn(
        "pool", F.explode(F.array_compact(pools))
    )
    genres = genre_lookup.select(
        F.concat(F.lit("led by "), "ArtistId").alias("pool"), "genre"
    ).union(extra_genres)
    return (
        tracks.withColumn("genres", F.col("lead.count") + F.coalesce("more", F.lit(0))),
        genres,
    )
