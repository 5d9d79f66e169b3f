"""Pairwise artist collaborations. The pairs are the output here, so all of them must be materialized."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.operators.joins import skew_semi_join, skew_join, tiled_join
from linernotes.operators.sieve import bloom_prefilter
from linernotes.plans.catalogue import Catalogue
from linernotes.scratch import checkpoint, checkpoint_with_count


def dated_credits(catalogue: Catalogue) -> DataFrame:
    """Add the current track's release year to each credit and checkpoint the result."""
    return checkpoint(catalogue.credited_tracks("ReleaseYear"))


def multi_artist_credits(catalogue: Catalogue) -> DataFrame:
    """Return the dated credits of multi-artist tracks. A few Bloom filter false positives remain, but add no edges."""
    track_hash = F.xxhash64("TrackId")
    credit_counts = catalogue.track_artists.groupBy(track_hash.alias("digest")).count()
    multi_artist_hashes, hash_count = checkpoint_with_count(
        credit_counts.where("count > 1").select("digest")
    )
    tracks, track_artists = (
        bloom_prefilter(
            df.withColumn("digest", track_hash),
            multi_artist_hashes,
            hash_count,
            "digest",
        ).drop("digest")
        for df in (catalogue.tracks, catalogue.track_artists)
    )
    return dated_credits(replace(catalogue, tracks=tracks, track_artists=track_artists))


def artist_pairs(credits: DataFrame) -> DataFrame:
    """Return the shared track count and the first and last release year for each pair of collaborating artists."""
    credits = checkpoint(
        skew_semi_join(
            credits, credits.groupBy("TrackId").count().where("count > 1"), "TrackId"
        )
    )
    left = credits.withColumnRenamed("ArtistId", "artist_a")
    right = credits.select("TrackId", F.col("ArtistId").alias("artist_b"))
    return (
        tiled_join(left, right, "TrackId")
        .where("artist_a < artist_b")
        .groupBy("artist_a", "artist_b")
        .agg(
            row_count().alias("shared_tracks"),
            F.min("ReleaseYear").cast("int").alias("first_year"),
            F.max("ReleaseYear").cast("int").alias("last_year"),
        )
    )


def collaborations(catalogue: Catalogue) -> DataFrame:
    """Return the artist pairs with their `overlap`: the Jaccard similarity of the two artists' track sets."""
    credits = dated_credits(catalogue)
    pairs = artist_pairs(credits)
    track_counts = credits.groupBy("ArtistId").count()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            track_counts.toDF(f"artist_{side}", f"tracks_{side}"),
            f"artist_{side}",
        )
    jaccard = F.col("shared_tracks") / (
        F.col("tracks_a") + F.col("tracks_b") - F.col("shared_tracks")
    )
    return pairs.select(
        "artist_a",
        "artist_b",
        "shared_tracks",
        "first_year",
        "last_year",
        jaccard.alias("overlap"),
    )
