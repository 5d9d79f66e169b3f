"""Trends in audio features and popularity by release period and follower count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import mean, row_count
from linernotes.functions.dates import decade
from linernotes.functions.numbers import integer_divide
from linernotes.operators.joins import skew_semi_join
from linernotes.operators.quantiles import compute_medians, compute_value_ranks
from linernotes.plans.catalogue import Catalogue
from linernotes.scratch import checkpoint

TREND_COLUMNS = ("ReleaseYear", "Energy", "Loudness", "Acousticness", "DurationMS")


def yearly_audio_trends(current_tracks: DataFrame) -> DataFrame:
    """Return each release year's feature means, median duration, and prior-year and five-year rolling mean energy."""
    year = F.col("ReleaseYear").cast("int").alias("release_year")
    tracks = checkpoint(current_tracks.select(year, *TREND_COLUMNS[1:]))
    yearly_stats = tracks.groupBy("release_year").agg(
        row_count().alias("tracks"),
        mean("Energy").alias("mean_energy"),
        mean("Loudness").alias("mean_loudness"),
        mean("Acousticness").alias("mean_acousticness"),
    )
    # Explode each year into the rolling windows it contributes to: its own and those of the next four calendar years.
    rolling_stats = (
        yearly_stats.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(4))))
        .groupBy((F.col("release_year") + F.col("age")).alias("release_year"))
        .agg(
            F.max(F.when(F.col("age") == 1, F.col("mean_energy"))).alias(
                "previous_energy"
            ),
            (F.sum(F.col("mean_energy") * F.col("tracks")) / F.sum("tracks")).alias(
                "energy_5y"
            ),
        )
    )
    median_durations = compute_medians(
        tracks, ["release_year"], "DurationMS", "median_duration_ms"
    )
    return yearly_stats.join(median_durations, "release_year").join(
        rolling_stats, "release_year"
    )


def danceability_cube(catalogue: Catalogue) -> DataFrame:
    """Return track counts and mean popularity by decade, danceability and explicit flag, with all subtotals.

    The `followed` column counts tracks with at least one artist that has followers.
    """
    followed_artists = (
        catalogue.artists.where("Followers > 0").select("ArtistId").distinct()
    )
    followed_tracks = (
        skew_semi_join(catalogue.track_artists, followed_artists, "ArtistId")
        .select("TrackId")
        .distinct()
    )
    tracks = catalogue.current_tracks.join(
        followed_tracks.withColumn("followed", F.lit(1)), "TrackId", "left"
    )
    # Pre-aggregate at the finest grain so the cube does not expand every track into eight rows.
    base_totals = tracks.groupBy(
        decade(F.col("ReleaseYear")).alias("decade"), "Danceability", "Explicit"
    ).agg(
        row_count().alias("tracks"),
        F.count("followed").alias("followed"),
        F.sum(F.col("Popularity").cast("double")).alias("popularity"),
    )
    dimensions = ("decade", "danceability", "explicit")
    cube = base_totals.cube(*dimensions).agg(
        F.sum("tracks").alias("tracks"),
        F.sum("followed").alias("followed"),
        (F.sum("popularity") / F.sum("tracks")).alias("mean_popularity"),
    )
    return cube.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit("all"))
            for name in dimensions
        }
    )


def popularity_by_reach(track_followers: DataFrame) -> DataFrame:
    """Summarize popularity in the followers view by follower decile and danceability. Ties share a decile."""
    tracks = checkpoint(
        track_followers.selectExpr(
            "Followers", "Danceability AS danceability", "Popularity"
        )
    )
    decile = (1 + integer_divide(10 * F.col("below"), F.col("total"))).cast("int")
    # Safe to collect: at most ten rows, one per decile with its minimum follower count.
    lower_bounds = (
        compute_value_ranks(tracks, [], "Followers")
        .groupBy(decile)
        .agg(F.min("Followers"))
        .collect()
    )
    cases = [
        F.when(F.col("Followers") >= bound, number)
        for number, bound in sorted(lower_bounds, reverse=True)
    ]

    binned = tracks.withColumn("decile", F.coalesce(*cases, F.lit(1)))
    group_keys = ["decile", "danceability"]
    stats = binned.groupBy(*group_keys).agg(
        row_count().alias("track_rows"),
        F.min("Followers").alias("min_followers"),
        F.max("Followers").alias("max_followers"),
        mean("Popularity").alias("mean_popularity"),
    )
    return stats.join(
        compute_medians(binned, group_keys, "Popularity", "median_popularity"),
        group_keys,
    )
