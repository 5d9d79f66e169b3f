"""Incrementally maintain the highest-energy track per year as tracks are inserted, updated and deleted.

Tracks are never rewritten: the job stores an initial snapshot once and appends to a change log. Each batch looks up
the years of its changed tracks, and rescans only the years whose current leader is among those tracks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.operators.columns import union_all
from linernotes.operators.joins import broadcast_if_small, skew_semi_join, lacking
from linernotes.operators.ordering import get_latest_per_key
from linernotes.operators.sieve import matching
from linernotes.plans.staging import stage_tracks
from linernotes.schemas import TRACKS
from linernotes.scratch import checkpoint_with_count
from linernotes.sinks.store import TableStore, Update
from linernotes.streaming.runner import StreamJob

LEADERS = "YearLeaders"
_STARTING_TRACKS = "YearLeadersStart"
_CHANGES = "YearLeadersChanges"

_TRACK_COLUMNS = ("TrackId", "TrackName", "ReleaseYear", "Energy")
_TRACK_SCHEMA = TRACKS.ddl_of(_TRACK_COLUMNS)
_LEADER_SCHEMA = f"{_TRACK_SCHEMA}, track_rows bigint"
_CHANGE_SCHEMA = (
    f"{_TRACK_SCHEMA}, changed_at timestamp, message_id bigint, adds boolean"
)


def year_leaders_job(
    feed: DataFrame, initial_tracks: DataFrame, store: TableStore
) -> StreamJob:
    """Create a job that applies track messages to the leaders table. `initial_tracks` is read only for a new store."""
    if not store.folders(LEADERS):
        # Sort by year so that later scans of one year can skip the others.
        tracks = store.save(
            _STARTING_TRACKS,
            initial_tracks.select(*_TRACK_COLUMNS).sortWithinPartitions("ReleaseYear"),
        )
        store.save(LEADERS, _compute_leaders(tracks.withColumn("track_rows", F.lit(1))))
    return StreamJob(
        "year_leaders",
        stage_tracks(feed),
        store,
        lambda batch: _build_update(batch, store),
    )


def year_leaders(store: TableStore) -> DataFrame:
    """Return the name and energy of each release year's highest-energy track, with the year's track count."""
    return store.read(LEADERS, _LEADER_SCHEMA).select(
        "TrackName", "ReleaseYear", "Energy", "track_rows"
    )


def _build_update(staged: DataFrame, store: TableStore) -> Update:
    change_log = store.read(_CHANGES, _CHANGE_SCHEMA)
    snapshot = store.read(_STARTING_TRACKS, _TRACK_SCHEMA)
    changes = messages.get_unapplied_messages(
        *checkpoint_with_count(
            staged.select(
                *_TRACK_COLUMNS, *messages.VERSION_COLUMNS, "is_deleted", "outcome"
            )
        ),
        change_log,
        "TrackId",
    )
    changes, count = checkpoint_with_count(
        changes.select(
            *_TRACK_COLUMNS,
            *messages.VERSION_COLUMNS,
            messages.is_upsert().alias("adds"),
        )
    )
    changed_ids = broadcast_if_small(changes.select("TrackId"), count)

    leaders = store.read(LEADERS, _LEADER_SCHEMA)
    # Safe to collect: there is at most one row per year, and the year is a smallint.
    stale_years = [
        row.ReleaseYear
        for row in skew_semi_join(leaders, changed_ids, "TrackId").collect()
    ]
    is_stale_year = F.col("ReleaseYear").isin(stale_years)
    candidates = union_all(
        [
            leaders.select(*_TRACK_COLUMNS),
            _tracks(snapshot.where(is_stale_year), change_log).where(is_stale_year),
        ]
    )
    previous_versions = _tracks(
        *[
            matching(df, changes.select("TrackId"), count, "TrackId")
            for df in (snapshot, change_log)
        ]
    )
    candidates_and_counts = [
        lacking(candidates, changed_ids, "TrackId"),
        leaders.select("ReleaseYear", "track_rows"),
        previous_versions.select("ReleaseYear", F.lit(-1).alias("track_rows")),
        changes.where("adds").select(*_TRACK_COLUMNS, F.lit(1).alias("track_rows")),
    ]
    return Update(
        {LEADERS: _compute_leaders(union_all(candidates_and_counts))},
        append={_CHANGES: changes},
    )


def _tracks(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply the change log to the initial snapshot and return the current tracks."""
    latest = get_latest_per_key(change_log, "TrackId", messages.VERSION_COLUMNS)
    return lacking(snapshot, latest, "TrackId").unionByName(
        latest.where("adds").select(*_TRACK_COLUMNS)
    )


def _compute_leaders(candidates_and_counts: DataFrame) -> DataFrame:
    """Return the top track and total `track_rows` per non-empty year. Rows with no `TrackId` only affect the total."""
    sort_key = F.struct(
        (-F.col("Energy")).alias("calm"), "TrackId", "TrackName", "Energy"
    )
    top_track = F.min(F.when(F.col("TrackId").isNotNull(), sort_key))
    columns = [
        top_track[name].alias(name) for name in ("TrackId", "TrackName", "Energy")
    ]
    leaders = candidates_and_counts.groupBy("ReleaseYear").agg(
        *columns, F.sum("track_rows").alias("track_rows")
    )
    return leaders.where("track_rows > 0")
