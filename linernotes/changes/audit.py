"""Audit reports on the change feeds: change logs and message arrival statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.functions.aggregates import row_count
from linernotes.functions.text import cell
from linernotes.functions.times import microseconds, utc_date
from linernotes.operators.columns import concat_matching_names, union_all
from linernotes.operators.ordering import MIN, OrderedGroups
from linernotes.plans.staging import stage_tracks
from linernotes.schemas import TRACKS


def track_change_log(current_tracks: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each track's latest change as added, removed, absent, unchanged or changed, listing changed columns."""
    row = F.struct(*TRACKS.names)
    old, new = F.col("old"), F.col("new")
    latest = messages.get_latest_messages(stage_tracks(feed), "TrackId")
    joined = latest.select(
        "TrackId", "message_id", F.when(messages.is_upsert(), row).alias("new")
    ).join(current_tracks.select("TrackId", row.alias("old")), "TrackId", "left")
    effect = (
        F.when(old.isNull(), F.when(new.isNull(), "absent").otherwise("added"))
        .when(new.isNull(), "removed")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in TRACKS.names}
    )
    return joined.select(
        F.col("TrackId").alias("track_id"),
        "message_id",
        effect.alias("effect"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns)
        .otherwise("")
        .alias("changed_columns"),
        old["Popularity"].alias("old_popularity"),
        new["Popularity"].alias("new_popularity"),
    )


def feed_lateness_stats(
    feeds: dict[str, DataFrame], late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count distinct, duplicate, late and out-of-order messages per feed and UTC change date.

    A message is `overtaken` (out of order) if a later change to the same id arrived before it.
    """
    metadata = union_all(
        feed.select(
            F.lit(name).alias("dataset"),
            cell("id").alias("id"),
            "changed_at",
            "arrived_at",
            "message_id",
        )
        for name, feed in feeds.items()
    )
    deduplicated = metadata.groupBy(*metadata.columns).agg(
        (row_count() - 1).alias("extra_copies")
    )
    # Break ties on changed_at by arrival time, so simultaneous changes are not counted as out of order.
    by_id = OrderedGroups.of(
        deduplicated, ["id", "dataset"], ["changed_at", "arrived_at", "message_id"]
    )
    lag = F.unix_micros("arrived_at") - F.unix_micros("changed_at")
    return (
        by_id.after("next_arrival", MIN, F.col("arrived_at"))
        .rows.groupBy("dataset", utc_date(F.col("changed_at")).alias("change_date"))
        .agg(
            row_count().alias("messages"),
            F.sum("extra_copies").alias("extra_copies"),
            F.count_if(lag > microseconds(late_after)).alias("late"),
            F.count_if(F.col("next_arrival") < F.col("arrived_at")).alias("overtaken"),
            (F.max(lag) / 1e6).alias("max_lag_seconds"),
        )
    )
