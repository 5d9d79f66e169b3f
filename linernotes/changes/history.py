"""Artist follower history and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.functions.aggregates import total
from linernotes.functions.times import utc_week_start
from linernotes.operators.asof import with_latest_event
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import MAX, MIN, OrderedGroups, top_n_per_group
from linernotes.plans.staging import stage_artists, stage_tracks
from linernotes.scratch import checkpoint

HISTORY_TABLE = "ArtistFollowerHistory"


def follower_history(artist_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's followers and popularity.

    `valid_to` is null for the current version. A message with unchanged values does not start a new version.
    """
    applicable = stage_artists(artist_feed).where(
        messages.is_applicable() & (F.col("ArtistId") != "")
    )
    values = F.when(~F.col("is_deleted"), F.struct("Followers", "Popularity"))
    changes = applicable.groupBy("ArtistId", "changed_at").agg(
        F.max_by(values, "message_id").alias("values")
    )
    versions = (
        OrderedGroups.of(changes, ["ArtistId"], ["changed_at"])
        .before("previous", MAX, F.struct("changed_at", "values"))
        .where(~F.col("values").eqNullSafe(F.col("previous.values")))
        .after("valid_to", MIN, F.col("changed_at"))
    )
    return versions.rows.where(F.col("values").isNotNull()).select(
        F.col("ArtistId").alias("artist_id"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("values.Followers").alias("followers"),
        F.col("values.Popularity").alias("popularity"),
    )


def fastest_growing(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top artists per UTC week by net follower gain, summing the deltas between contiguous versions."""
    # Where one version ends and the next starts, the sum is the delta: new followers minus old followers.
    endpoints = F.array(
        F.struct(
            F.col("valid_from").alias("at"),
            F.col("followers").cast("bigint").alias("change"),
        ),
        F.struct(
            F.col("valid_to").alias("at"),
            (-F.col("followers").cast("bigint")).alias("change"),
        ),
    )
    boundaries = history.select("artist_id", F.inline(endpoints)).groupBy(
        "artist_id", "at"
    )
    deltas = boundaries.agg(
        F.sum("change").alias("step"), F.count("change").alias("versions")
    ).where("versions = 2")
    gains = deltas.groupBy(
        utc_week_start(F.col("at")).alias("week_start"), "artist_id"
    ).agg(F.sum("step").alias("gain"))
    top_artists = top_n_per_group(
        gains.where("gain > 0"), ["week_start"], [F.desc("gain"), "artist_id"], limit
    )
    return top_artists.select("week_start", "place", "artist_id", "gain")


def followers_at_change_time(
    track_feed: DataFrame, artist_feed: DataFrame, current_artists: DataFrame
) -> DataFrame:
    """Sum the credited artists' followers for each track upsert as of its change time, ignoring later values.

    Each artist's count comes from its latest message up to that time (0 for a delete), or else from its stored row.
    """
    upserts = stage_tracks(track_feed).where(messages.is_upsert())
    artist_id = F.explode_outer(messages.credited_artist_ids()).alias("ArtistId")
    credits = checkpoint(
        upserts.select("message_id", "TrackId", "changed_at", artist_id).distinct()
    )

    followers = (
        F.when(F.col("is_deleted"), 0).otherwise(F.col("Followers")).alias("followers")
    )
    applicable = stage_artists(artist_feed).where(messages.is_applicable())
    events = applicable.select(
        "ArtistId", *messages.VERSION_COLUMNS, followers
    ).distinct()
    asof_joined = with_latest_event(
        credits, events, "ArtistId", F.col("changed_at"), messages.VERSION_COLUMNS
    )
    return (
        skew_join(
            asof_joined,
            current_artists.select("ArtistId", "Followers"),
            "ArtistId",
            "left",
        )
        .groupBy("message_id", F.col("TrackId").alias("track_id"))
        .agg(
            F.count("ArtistId").alias("artists"),
            F.count("event").alias("from_feed"),
            total(F.coalesce("event.followers", "Followers")).alias("followers"),
        )
    )
