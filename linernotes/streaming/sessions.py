"""Group each artist's track messages into sessions, such as an album delivered track by track.

A late message can extend a stored session or merge two of them. The sessions table is therefore a change log, in which
a row with `sign` -1 retracts an earlier row. Each batch reads and recomputes only the time range it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.functions.aggregates import row_count
from linernotes.functions.times import (
    from_microseconds,
    microseconds,
    period_number,
    shift_timestamp,
)
from linernotes.operators.joins import skew_join
from linernotes.plans.staging import stage_tracks
from linernotes.scratch import checkpoint_with_metrics
from linernotes.sinks.store import TableStore, Update
from linernotes.streaming.runner import StreamJob, first_seen

SESSIONS = "DeliverySessions"
_EVENTS = "DeliverySessionsEvents"
SESSION_GAP = timedelta(minutes=30)

_EVENT_SCHEMA = "artist_id string, changed_at timestamp, TrackId string"
_SESSION_SCHEMA = "artist_id string, first_at timestamp, last_at timestamp, messages bigint, tracks bigint"


def sessions_job(
    feed: DataFrame, store: TableStore, session_gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Create a job that maintains each artist's sessions. Only a gap longer than `session_gap` ends a session."""

    def build_update(batch: DataFrame) -> Update:
        new_messages, seen_update = first_seen(batch, store, f"{SESSIONS}Seen")
        events = new_messages.select(
            F.explode("artists").alias("artist_id"), "changed_at", "TrackId"
        )
        return seen_update | Update(
            append={
                _EVENTS: events,
                SESSIONS: _recompute_sessions(events, store, session_gap),
            }
        )

    tracks = stage_tracks(feed).where(messages.is_upsert())
    tracks_with_artists = tracks.select(
        *messages.VERSION_COLUMNS,
        "TrackId",
        messages.credited_artist_ids().alias("artists"),
    )
    return StreamJob("delivery_sessions", tracks_with_artists, store, build_update)


def sessions(store: TableStore) -> DataFrame:
    """Return each artist's sessions with their first and last event times, message count and distinct track count."""
    change_log = store.read(SESSIONS, f"{_SESSION_SCHEMA}, sign int")
    return (
        change_log.groupBy(*change_log.columns[:-1])
        .agg(F.sum("sign").alias("sign"))
        .where("sign > 0")
        .drop("sign")
    )


def sessionize(events: DataFrame, session_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group events into sessions per artist.

    Events are assigned to time buckets of width `session_gap`, so a bucket never holds two sessions of one artist. The
    window runs over an artist's buckets (17,520 per year by default) rather than its potentially billions of events.
    """
    bucketed = events.withColumn(
        "slot", period_number(F.col("changed_at"), session_gap)
    )
    time_bounds = [
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    ]
    artist_window = Window.partitionBy("artist_id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(artist_window)
    )
    bucket_sessions = (
        bucketed.groupBy("artist_id", "slot")
        .agg(*time_bounds)
        .withColumn("opens", gap_micros > microseconds(session_gap))
        .select(
            "artist_id",
            "slot",
            F.count_if("opens").over(artist_window).alias("session"),
        )
    )
    return (
        skew_join(bucketed, bucket_sessions, ["artist_id", "slot"])
        .groupBy("artist_id", "session")
        .agg(
            *time_bounds,
            row_count().alias("messages"),
            F.count_distinct("TrackId").alias("tracks"),
        )
        .drop("session")
    )


def _recompute_sessions(
    events: DataFrame, store: TableStore, session_gap: timedelta
) -> DataFrame:
    """Retract the stored sessions that new events may affect, and recompute them with those events included."""
    if not store.folders(SESSIONS):
        return sessionize(events, session_gap).withColumn("sign", F.lit(1))

    event_time = F.col("changed_at")
    event_ranges, bounds = _compute_time_ranges(
        events,
        shift_timestamp(event_time, -session_gap),
        shift_timestamp(event_time, session_gap),
    )
    overlapping = sessions(store).where(
        (F.col("last_at") >= bounds["low"]) & (F.col("first_at") <= bounds["high"])
    )
    affected = (
        skew_join(overlapping, event_ranges, "artist_id")
        .where("last_at >= low AND first_at <= high")
        .drop("low", "high")
    )

    session_ranges, bounds = _compute_time_ranges(
        affected, F.col("first_at"), F.col("last_at")
    )
    stored_events = store.read(_EVENTS, _EVENT_SCHEMA).where(
        event_time.between(bounds["low"], bounds["high"])
    )
    prior_events = (
        skew_join(stored_events, session_ranges, "artist_id")
        .where(event_time.between(F.col("low"), F.col("high")))
        .drop("low", "high")
    )
    recomputed = sessionize(events.unionByName(prior_events), session_gap)
    return recomputed.withColumn("sign", F.lit(1)).unionByName(
        affected.withColumn("sign", F.lit(-1))
    )


def _compute_time_ranges(
    df: DataFrame, start: Column, end: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Return each artist's range from earliest `start` to latest `end`, and the overall bounds as literals."""
    ranges = df.groupBy("artist_id").agg(
        F.min(start).alias("low"), F.max(end).alias("high")
    )
    ranges, bounds = checkpoint_with_metrics(
        ranges, low=F.unix_micros(F.min("low")), high=F.unix_micros(F.max("high"))
    )
    return ranges, {name: from_microseconds(micros) for name, micros in bounds.items()}
