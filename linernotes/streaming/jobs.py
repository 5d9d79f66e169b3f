"""Create streaming jobs by name for a given warehouse."""

from pyspark.sql import DataFrame

from linernotes.schemas import ARTISTS, TRACKS
from linernotes.sinks.store import TableStore
from linernotes.sinks.warehouse import Warehouse
from linernotes.sources.datasets import stream_dataset
from linernotes.streaming import (
    drop_folder,
    leaders,
    loads,
    monitoring,
    sessions,
    unknown_artists,
    upserts,
)
from linernotes.streaming.runner import StreamJob

NAMES = (
    "sync-catalogue",
    "upsert-tracks",
    "upsert-artists",
    "csv-drops",
    "track-versions",
    "enriched-tracks",
    "year-leaders",
    "hourly-counts",
    "sessions",
    "unknown-artists",
)


def create(
    name: str, source: str, warehouse: Warehouse, merge_every: int = 1
) -> StreamJob:
    """Create the named job. `source` is the data directory containing the feeds or, for csv-drops, the drop folder.

    The first three jobs write to the warehouse itself. Every other job has its own store, at `streams/<name>` under
    the warehouse location, so that they can all run concurrently.
    """
    spark = warehouse.spark
    store = TableStore(spark, f"{warehouse.location}/streams/{name}")

    def read_feed(entity: str) -> DataFrame:
        return stream_dataset(spark, source, f"{entity}_feed")

    match name:
        case "sync-catalogue":
            return upserts.catalogue_job(
                read_feed("track"), read_feed("artist"), warehouse
            )
        case "upsert-tracks":
            return upserts.tracks_job(read_feed("track"), warehouse, merge_every)
        case "upsert-artists":
            return upserts.artists_job(
                read_feed("artist"), warehouse, merge_every=merge_every
            )
        case "csv-drops":
            return drop_folder.drop_folder_job(source, store)
        case "track-versions":
            return loads.track_versions_job(read_feed("track"), store)
        case "enriched-tracks":
            return loads.enriched_tracks_job(
                read_feed("track"), warehouse.rows(ARTISTS), store
            )
        case "year-leaders":
            return leaders.year_leaders_job(
                read_feed("track"), warehouse.rows(TRACKS), store
            )
        case "hourly-counts":
            return monitoring.hourly_counts_job(read_feed("track"), store)
        case "sessions":
            return sessions.sessions_job(read_feed("track"), store)
        case "unknown-artists":
            return unknown_artists.unknown_artists_job(
                read_feed("track"), read_feed("artist"), warehouse.rows(ARTISTS), store
            )
    raise ValueError(f"no streaming job is called {name!r}")
