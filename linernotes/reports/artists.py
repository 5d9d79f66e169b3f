"""Reports on artist careers. Each track is counted once, using its current row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import mean, row_count
from linernotes.operators.ordering import top_n_per_group
from linernotes.plans.catalogue import Catalogue


def artist_summary(catalogue: Catalogue) -> DataFrame:
    """Return each stored artist's genre, track and solo track counts, year range, and mean popularity and energy."""
    artist_counts = catalogue.credits.groupBy("TrackId").agg(
        row_count().alias("cast_size")
    )
    career_stats = (
        catalogue.current_tracks.join(artist_counts, "TrackId")
        .join(catalogue.credits, "TrackId")
        .groupBy("ArtistId")
        .agg(
            row_count().alias("tracks"),
            F.count_if(F.col("cast_size") == 1).alias("solo_tracks"),
            F.min("ReleaseYear").cast("int").alias("first_year"),
            F.max("ReleaseYear").cast("int").alias("last_year"),
            mean("Popularity").alias("mean_popularity"),
            mean("Energy").alias("mean_energy"),
        )
    )
    genre_counts = catalogue.genres.groupBy("ArtistId").agg(row_count().alias("genres"))
    artists = catalogue.current_artists.selectExpr(
        "ArtistId", "ArtistName AS artist_name", "Followers AS followers"
    )
    return (
        artists.join(genre_counts, "ArtistId", "left")
        .join(career_stats, "ArtistId", "left")
        .fillna(0, ["genres", "tracks", "solo_tracks"])
        .withColumnRenamed("ArtistId", "artist_id")
    )


def top_tracks(catalogue: Catalogue, limit: int = 3) -> DataFrame:
    """Return each credited artist's `limit` most popular tracks, breaking ties by ascending track id."""
    tracks = catalogue.credited_tracks("TrackName", "Popularity")
    return top_n_per_group(
        tracks, ["ArtistId"], [F.desc("Popularity"), "TrackId"], limit
    ).selectExpr(
        "ArtistId AS artist_id",
        "place",
        "TrackId AS track_id",
        "TrackName AS track_name",
        "Popularity AS popularity",
    )


def active_spells(catalogue: Catalogue) -> DataFrame:
    """Return each credited artist's runs of consecutive release years, with the track count and preceding gap.

    Tracks are pre-aggregated, so the gaps-and-islands windows process at most one row per artist and year.
    """
    year = F.col("ReleaseYear").cast("int").alias("year")
    yearly_counts = (
        catalogue.credited_tracks("ReleaseYear")
        .groupBy(F.col("ArtistId").alias("artist_id"), year)
        .count()
    )
    artist_window = Window.partitionBy("artist_id")
    active_periods = (
        yearly_counts.withColumn(
            "spell", F.col("year") - F.row_number().over(artist_window.orderBy("year"))
        )
        .groupBy("artist_id", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("count").alias("tracks"),
        )
    )
    gap_years = (
        F.col("first_year")
        - F.lag("last_year").over(artist_window.orderBy("first_year"))
        - 1
    )
    return active_periods.withColumn("pause_years", gap_years).drop("spell")
