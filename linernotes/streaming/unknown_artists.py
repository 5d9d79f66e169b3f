"""Match tracks that credit an unknown artist with that artist's record on the artist feed.

Either side may arrive first, with unbounded delay. Each batch matches its new credits against both new and stored
artist events, and its new artist events against stored credits. Only the earliest match is needed, so candidates are
simply appended and the earliest is selected at read time, whichever batch found it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.functions.times import from_microseconds, shift_timestamp
from linernotes.operators.asof import with_next_event
from linernotes.operators.columns import union_all
from linernotes.operators.joins import skew_semi_join, lacking
from linernotes.plans.staging import stage_artists, stage_tracks
from linernotes.scratch import checkpoint_with_metrics, scratch_table
from linernotes.sinks.store import TableStore, Update
from linernotes.streaming.runner import StreamJob

MATCHES = "UnknownArtistMatches"
_EVENTS = "UnknownArtistEvents"
MATCH_WINDOW = timedelta(hours=168)

_ARTIST_EVENT_SCHEMA = "changed_at timestamp, message_id bigint, Followers int"
_EVENT_SCHEMA = f"is_credit boolean, ArtistId string, {_ARTIST_EVENT_SCHEMA}"
_MATCH_SCHEMA = (
    f"message_id bigint, ArtistId string, event struct<{_ARTIST_EVENT_SCHEMA}>"
)


def unknown_artists_job(
    track_feed: DataFrame,
    artist_feed: DataFrame,
    known_artists: DataFrame,
    store: TableStore,
    reach: timedelta = MATCH_WINDOW,
) -> StreamJob:
    """Create a job that matches credited IDs not in `known_artists` to artist messages within `reach` of the track."""
    known_ids = scratch_table(known_artists.select("ArtistId").distinct())

    def build_update(batch: DataFrame) -> Update:
        event_micros = F.unix_micros("changed_at")
        new_events, bounds = checkpoint_with_metrics(
            lacking(batch, known_ids, "ArtistId").distinct(),
            first=F.min(event_micros),
            last=F.max(event_micros),
        )
        if not store.folders(_EVENTS):
            return Update(
                append={
                    _EVENTS: new_events,
                    MATCHES: _match_credits(new_events, new_events, reach),
                }
            )
        min_time = from_microseconds(bounds["first"])
        max_time = from_microseconds(bounds["last"])
        in_window = F.col("changed_at").between(
            shift_timestamp(min_time, -reach), shift_timestamp(max_time, reach)
        )
        prior_events = skew_semi_join(
            store.read(_EVENTS, _EVENT_SCHEMA).where(in_window),
            new_events.select("ArtistId").distinct(),
            "ArtistId",
        )
        prior_credit_matches = _match_credits(prior_events, new_events, reach).where(
            F.col("event").isNotNull()
        )
        matches = _match_credits(
            new_events, new_events.unionByName(prior_events), reach
        ).unionByName(prior_credit_matches)
        return Update(append={_EVENTS: new_events, MATCHES: matches})

    def select_events(
        staged: DataFrame, is_credit: bool, *columns: Column | str
    ) -> DataFrame:
        credit_flag = F.lit(is_credit).alias("is_credit")
        return staged.where(messages.is_upsert()).select(
            credit_flag, *messages.VERSION_COLUMNS, *columns
        )

    credits = select_events(
        stage_tracks(track_feed),
        True,
        F.explode(messages.credited_artist_ids()).alias("ArtistId"),
    )
    artist_events = select_events(
        stage_artists(artist_feed), False, "ArtistId", "Followers"
    )
    return StreamJob(
        "unknown_artists", union_all([credits, artist_events]), store, build_update
    )


def read_resolutions(store: TableStore) -> DataFrame:
    """Return the earliest matching artist message per track message and unknown artist, or nulls if unresolved."""
    earliest = F.min("event")
    return (
        store.read(MATCHES, _MATCH_SCHEMA)
        .groupBy("message_id", F.col("ArtistId").alias("artist_id"))
        .agg(
            earliest["message_id"].alias("artist_message_id"),
            earliest["changed_at"].alias("artist_changed_at"),
            earliest["Followers"].alias("followers"),
        )
    )


def _match_credits(
    left_events: DataFrame, right_events: DataFrame, reach: timedelta
) -> DataFrame:
    """Join each credit in `left_events` to the earliest artist `event` in `right_events` within `reach`, if any."""
    credits = left_events.where("is_credit").select(
        "ArtistId", *messages.VERSION_COLUMNS
    )
    artist_events = right_events.where("NOT is_credit").drop("is_credit")
    event_time = F.col("changed_at")
    joined = with_next_event(
        credits,
        artist_events,
        "ArtistId",
        shift_timestamp(event_time, -reach),
        messages.VERSION_COLUMNS,
    )
    event_in_window = F.when(
        F.col("event.changed_at") <= shift_timestamp(event_time, reach), F.col("event")
    )
    return joined.select("message_id", "ArtistId", event_in_window.alias("event"))
