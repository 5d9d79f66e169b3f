"""Streaming jobs that upsert feed messages into the warehouse tables.

A merge writes only the changes, but it has to scan previously applied messages. To amortize that scan, the two
single-feed jobs can buffer several micro-batches, at the cost of a small append each, and merge them together.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import credited_artists, merge
from linernotes.operators.columns import union_all
from linernotes.sinks.store import Update
from linernotes.sinks.warehouse import Warehouse
from linernotes.streaming.runner import StreamJob


@dataclass(frozen=True)
class _Backlog:
    """Raw messages buffered in a warehouse staging table until the next merge."""

    table: str
    schema: str
    warehouse: Warehouse
    changes_for: Callable[[DataFrame], Update]
    merge_every: int

    def add(self, batch: DataFrame) -> Update:
        pending_batches = self.warehouse.mark(self.table) + 1
        if pending_batches < self.merge_every:
            return Update(
                append={self.table: batch}, marks={self.table: pending_batches}
            )
        return self.merge(batch)

    def merge(self, batch: DataFrame | None = None) -> Update:
        pending_df = self.warehouse.read(self.table, self.schema)
        changes = self.changes_for(
            pending_df if batch is None else pending_df.unionByName(batch)
        )
        return changes | Update({self.table: None}, marks={self.table: 0})


@dataclass(frozen=True, kw_only=True)
class UpsertJob(StreamJob):
    """A streaming job that merges feed messages into a warehouse."""

    backlog: _Backlog

    def catch_up(self) -> Warehouse:
        """Process all available messages, then merge any remaining backlog."""
        warehouse = self.backlog.warehouse
        super().catch_up()
        if warehouse.mark(self.backlog.table):
            warehouse.apply(self.backlog.merge())
        return warehouse


def tracks_job(
    feed: DataFrame, warehouse: Warehouse, merge_every: int = 1
) -> UpsertJob:
    """Create a job that merges track messages into Tracks and TrackArtists every `merge_every` batches."""
    return _create_upsert_job(
        "TrackUpserts",
        feed,
        warehouse,
        lambda batch: merge.build_track_update(warehouse, batch),
        merge_every,
    )


def artists_job(
    feed: DataFrame,
    warehouse: Warehouse,
    credited_ids: DataFrame | None = None,
    merge_every: int = 1,
) -> UpsertJob:
    """Create a job that merges artist messages into Artists and ArtistGenres every `merge_every` batches.

    Only artists in `credited_ids` are changed. The default is those credited in the last load or already in Artists.
    """

    def build_update(batch: DataFrame) -> Update:
        return merge.build_artist_update(warehouse, batch, credited_ids)

    return _create_upsert_job(
        "ArtistUpserts", feed, warehouse, build_update, merge_every
    )


def catalogue_job(
    track_feed: DataFrame, artist_feed: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Create a job that merges both feeds into all four tables, inserting and deleting artists as credits change.

    Every step of a batch is idempotent, so each is committed as soon as it completes.
    """

    def process_batch(batch: DataFrame) -> Update:
        tracks, artists = (
            batch.where(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in batch.columns
        )
        credited_artists.merge_feeds(warehouse, tracks, artists)
        return Update()

    feeds = [
        track_feed.select(F.struct("*").alias("track")),
        artist_feed.select(F.struct("*").alias("artist")),
    ]
    return StreamJob("CatalogueSync", union_all(feeds), warehouse, process_batch)


def _create_upsert_job(
    name: str,
    feed: DataFrame,
    warehouse: Warehouse,
    build_update: Callable[[DataFrame], Update],
    merge_every: int,
) -> UpsertJob:
    backlog = _Backlog(
        f"{name}Waiting", feed.schema.toDDL(), warehouse, build_update, merge_every
    )
    return UpsertJob(name, feed, warehouse, backlog.add, backlog=backlog)
