"""Detect songs released under multiple track ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, set_fingerprint
from linernotes.functions.text import plain_name
from linernotes.operators.joins import skew_join
from linernotes.plans.catalogue import Catalogue
from linernotes.schemas import DATE_PARTS
from linernotes.scratch import checkpoint


def reissued_tracks(catalogue: Catalogue) -> DataFrame:
    """Return tracks that share a normalized title and artist set, each mapped to its group's earliest release."""
    artist_sets = catalogue.credits.groupBy("TrackId").agg(
        set_fingerprint("ArtistId").alias("cast")
    )
    titles = catalogue.current_tracks.select(
        "TrackId", plain_name(F.col("TrackName")).alias("title"), *DATE_PARTS
    )
    song_keys = ["title", "cast"]
    tracks = checkpoint(titles.join(artist_sets, "TrackId")).where(F.col("title") != "")
    groups = tracks.groupBy(*song_keys).agg(
        F.min(F.struct(*DATE_PARTS, "TrackId")).alias("original"),
        row_count().alias("group_size"),
    )
    return skew_join(tracks, groups.where("group_size > 1"), song_keys).select(
        F.col("TrackId").alias("track_id"),
        F.col("original.TrackId").alias("original_id"),
        "group_size",
        (F.col("ReleaseYear").cast("int") - F.col("original.ReleaseYear")).alias(
            "years_later"
        ),
    )
