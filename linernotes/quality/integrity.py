"""Integrity checks for tables without primary or foreign keys: unknown artists, duplicate ids and distorted totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, has_multiple_values
from linernotes.functions.lists import credit_items, strip_list_syntax
from linernotes.functions.text import ascii_lower, cell, trim_white_space
from linernotes.operators.columns import evaluate_once, concat_matching_names
from linernotes.operators.joins import skew_semi_join, lacking, skew_join
from linernotes.plans.catalogue import Catalogue
from linernotes.plans.staging import stage_valid_tracks
from linernotes.plans.views import TRACK_FOLLOWERS
from linernotes.schemas import Table


def find_dangling_credits(catalogue: Catalogue, artist_records: DataFrame) -> DataFrame:
    """Return credited ids missing from the Artists table, with their link row count, track count and likely cause.

    The cause is `rejected` if the export has a record with that id, `near_match` if it has one that differs only in
    surrounding whitespace or case (`near_id`), and `missing` otherwise.
    """
    non_empty_credits = catalogue.track_artists.where(F.col("ArtistId") != "")
    dangling = (
        lacking(
            non_empty_credits,
            catalogue.artists.select("ArtistId").distinct(),
            "ArtistId",
        )
        .groupBy(F.col("ArtistId").alias("artist_id"))
        .agg(
            row_count().alias("link_rows"), F.count_distinct("TrackId").alias("tracks")
        )
    )
    raw_ids = artist_records.select(cell("id").alias("artist_id")).distinct()
    normalized_id = ascii_lower(trim_white_space(F.col("artist_id"))).alias("loose_id")
    near_match_lookup = raw_ids.groupBy(normalized_id).agg(
        F.min("artist_id").alias("near_id")
    )
    with_exact_match = dangling.join(
        raw_ids.withColumn("exact", F.lit(True)), "artist_id", "left"
    )
    cause = (
        F.when(F.col("exact"), "rejected")
        .when(F.col("near_id").isNotNull(), "near_match")
        .otherwise("missing")
    )
    near_id = F.when(F.col("exact").isNull(), F.col("near_id"))
    with_near_match = with_exact_match.select("*", normalized_id).join(
        near_match_lookup, "loose_id", "left"
    )
    return with_near_match.select(
        *dangling.columns, cause.alias("cause"), near_id.alias("near_id")
    )


def find_conflicting_ids(df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate id with its row count, distinct row count and the columns whose values differ."""
    duplicate_ids = df.groupBy(table.key).count().where("count > 1")
    versions = (
        skew_semi_join(df, duplicate_ids, table.key).groupBy(*table.names).count()
    )
    diff_cols = concat_matching_names(
        {name: has_multiple_values(name) for name in table.names if name != table.key}
    )
    return versions.groupBy(
        F.lit(table.name).alias("relation"), F.col(table.key).alias("entity_id")
    ).agg(
        F.sum("count").alias("row_count"),
        row_count().alias("versions"),
        diff_cols.alias("differing_columns"),
    )


def follower_overcount(catalogue: Catalogue) -> DataFrame:
    """Return tracks whose total in the followers view differs from the sum over their distinct current artists."""
    reported = (
        TRACK_FOLLOWERS.of(catalogue)
        .groupBy("TrackId")
        .agg(F.max("Followers").alias("reported"))
    )
    matched = skew_join(
        catalogue.credits,
        catalogue.current_artists.select("ArtistId", "Followers"),
        "ArtistId",
    )
    corrected = matched.groupBy("TrackId").agg(F.sum("Followers").alias("corrected"))
    return (
        reported.join(corrected, "TrackId", "left")
        .fillna(0, "corrected")
        .withColumn("excess", F.col("reported") - F.col("corrected"))
        .where("excess != 0")
        .withColumnRenamed("TrackId", "track_id")
    )


def find_credit_name_mismatches(
    track_records: DataFrame, current_artists: DataFrame
) -> DataFrame:
    """Return the (artist id, credited name) pairs on stored tracks that do not match the artist's stored name.

    Names are paired with ids by position, so records whose name and id lists differ in length are skipped.
    """
    valid_tracks = stage_valid_tracks(
        track_records.withColumn("listed", cell("artists"))
    )
    credit_lists = evaluate_once(
        valid_tracks,
        credited_name=credit_items(F.col("listed")),
        artist_id=F.col("items"),
    )
    aligned = credit_lists.where(F.size("credited_name") == F.size("artist_id"))
    credits = aligned.select(
        F.inline_outer(F.array_distinct(F.arrays_zip("artist_id", "credited_name")))
    )
    credit_counts = (
        credits.where("artist_id != '' AND credited_name != ''")
        .groupBy("artist_id", "credited_name")
        .agg(row_count().alias("records"))
    )
    names = current_artists.select(
        F.col("ArtistId").alias("artist_id"), F.col("ArtistName").alias("stored_name")
    )
    expected_name = trim_white_space(strip_list_syntax(F.col("stored_name")))
    case_only = (F.lower("credited_name") == F.lower(expected_name)).alias("case_only")
    mismatches = skew_join(credit_counts, names, "artist_id").where(
        F.col("credited_name") != expected_name
    )
    return mismatches.select(
        "artist_id", "credited_name", "stored_name", "records", case_only
    )
