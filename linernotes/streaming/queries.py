"""Queries that run the streaming jobs to completion on a data directory's raw datasets, writing to a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators.columns import cast_decimals_to_double
from linernotes.plans.export import Export, read_tracks
from linernotes.plans.load import load
from linernotes.schemas import ARTIST_GENRES, ARTISTS, TRACK_ARTISTS, TRACKS
from linernotes.scratch import scratch_table
from linernotes.sinks.store import create_scratch_store
from linernotes.sinks.warehouse import create_scratch_warehouse
from linernotes.sources.datasets import stream_dataset
from linernotes.sources.deliveries import dataset_texts
from linernotes.streaming import (
    leaders,
    loads,
    monitoring,
    sessions,
    unknown_artists,
    upserts,
)


def stream_load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate track messages, and write each to an append-only table exactly once."""
    job = loads.track_versions_job(
        stream_dataset(spark, data_dir, "track_feed"), create_scratch_store(spark)
    )
    return cast_decimals_to_double(loads.track_versions(job.catch_up()))


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered track file once as it arrives, skipping invalid and duplicate files."""
    job = loads.deliveries_job(
        dataset_texts(stream_dataset(spark, data_dir, "track_files")),
        create_scratch_store(spark),
    )
    return cast_decimals_to_double(loads.read_delivered_tracks(job.catch_up()))


def stream_track_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming track with the total followers of its artists."""
    feed = stream_dataset(spark, data_dir, "track_feed")
    artists = Export.read(spark, data_dir).stored_artists()
    job = loads.enriched_tracks_job(feed, artists, create_scratch_store(spark))
    return cast_decimals_to_double(loads.enriched_tracks(job.catch_up()))


def stream_upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the Artists table, handling late, duplicate and out-of-order messages."""
    export = Export.read(spark, data_dir)
    warehouse = load(export, create_scratch_warehouse(spark), [ARTISTS, ARTIST_GENRES])
    feed = stream_dataset(spark, data_dir, "artist_feed")
    credited_ids = scratch_table(export.credited_ids())
    upserts.artists_job(feed, warehouse, credited_ids).catch_up()
    return warehouse.rows(ARTISTS).select(*ARTISTS.names, "message_id")


def stream_upsert_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the Tracks table and its credits, handling late, duplicate and out-of-order messages."""
    warehouse = load(
        Export.read(spark, data_dir),
        create_scratch_warehouse(spark),
        [TRACKS, TRACK_ARTISTS],
    )
    upserts.tracks_job(
        stream_dataset(spark, data_dir, "track_feed"), warehouse
    ).catch_up()
    return cast_decimals_to_double(warehouse.rows(TRACKS).select(*TRACKS.names))


def stream_annual_energising_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the highest-energy track per year as tracks are inserted, updated and deleted."""
    feed = stream_dataset(spark, data_dir, "track_feed")
    job = leaders.year_leaders_job(
        feed, read_tracks(spark, data_dir), create_scratch_store(spark)
    )
    return cast_decimals_to_double(leaders.year_leaders(job.catch_up()))


def stream_hourly_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track messages per hour by category: deletes, filtered out, rejected or stored."""
    job = monitoring.hourly_counts_job(
        stream_dataset(spark, data_dir, "track_feed"), create_scratch_store(spark)
    )
    return monitoring.hourly_counts(job.catch_up())


def stream_artist_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each artist's track messages into sessions with gaps of at most 30 minutes."""
    job = sessions.sessions_job(
        stream_dataset(spark, data_dir, "track_feed"), create_scratch_store(spark)
    )
    return sessions.sessions(job.catch_up())


def stream_resolve_unknown_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming credits of unknown artists against the artist feed, keeping unresolved credits in the result."""
    feeds = [
        stream_dataset(spark, data_dir, name) for name in ("track_feed", "artist_feed")
    ]
    known_artists = Export.read(spark, data_dir).stored_artists()
    job = unknown_artists.unknown_artists_job(
        *feeds, known_artists, create_scratch_store(spark)
    )
    return unknown_artists.read_resolutions(job.catch_up())
