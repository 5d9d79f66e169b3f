"""Change feed jobs that run on the raw datasets in a data directory. Tables are written to a scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.changes import (
    audit,
    credited_artists,
    followers_table,
    history,
    merge,
    tidying,
)
from linernotes.concurrency import run_concurrently
from linernotes.operators.columns import cast_decimals_to_double, union_all
from linernotes.operators.joins import skew_semi_join
from linernotes.operators.ordering import get_latest_per_key
from linernotes.plans import staging
from linernotes.plans.export import Export
from linernotes.plans.load import load
from linernotes.schemas import ARTISTS, TABLES, TRACK_ARTISTS, TRACKS, Table
from linernotes.scratch import scratch_table
from linernotes.sinks.store import create_scratch_store
from linernotes.sinks.warehouse import create_scratch_warehouse
from linernotes.sources.datasets import read_dataset


def upsert_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Tracks table, then apply the feed's inserts, updates and deletes to it."""
    return _merged(spark, data_dir, TRACKS)


def merge_track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the TrackArtists table, then replace the links of changed tracks without renumbering the others."""
    return _merged(spark, data_dir, TRACK_ARTISTS)


def sync_credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the track feed, then add newly credited artists and remove those no longer credited."""
    warehouse = load(Export.read(spark, data_dir), create_scratch_warehouse(spark))
    warehouse.apply(
        merge.build_track_update(warehouse, read_dataset(spark, data_dir, "track_feed"))
    )
    return credited_artists.sync_artists(warehouse)


def compact_catalogue(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Apply the track feed in batches, compact the tables, replay the feed and report the effect on files and rows."""
    warehouse = load(Export.read(spark, data_dir), create_scratch_warehouse(spark))
    feed = read_dataset(spark, data_dir, "track_feed")
    for batch in range(num_batches):
        warehouse.apply(
            merge.build_track_update(
                warehouse,
                feed.where(F.pmod(F.hash("message_id"), num_batches) == batch),
            )
        )
    snapshots = run_concurrently(
        spark, *[partial(scratch_table, warehouse.rows(table)) for table in TABLES]
    )
    stats_before = tidying.get_storage_stats(warehouse.prepare()).selectExpr(
        "relation", "files AS files_before"
    )

    tidying.compact_tables(spark, warehouse.location)
    warehouse.refresh()
    stats_after = tidying.get_storage_stats(warehouse).toDF(
        "relation", "rows_in_files", "files_after"
    )
    warehouse.apply(merge.build_track_update(warehouse, feed))
    row_stats = union_all(
        tidying.compare_snapshots(table, old, warehouse.relation(table))
        for table, old in zip(TABLES, snapshots)
    )
    report = row_stats.join(stats_before, "relation").join(stats_after, "relation")
    return report.select(
        *row_stats.columns, "rows_in_files", "files_before", "files_after"
    )


def refresh_track_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the followers view, apply both feeds, refresh the view and return the diff."""
    export = Export.read(spark, data_dir)
    tables = [TRACKS, TRACK_ARTISTS, ARTISTS]
    track_feed, artist_feed = (
        read_dataset(spark, data_dir, name) for name in ("track_feed", "artist_feed")
    )
    warehouse = load(export, create_scratch_warehouse(spark), tables)
    track_update, artist_update, _ = run_concurrently(
        spark,
        lambda: merge.build_track_update(warehouse, track_feed, tables),
        lambda: merge.build_artist_update(
            warehouse, artist_feed, export.credited_ids(), tables
        ),
        lambda: followers_table.rebuild(warehouse),
    )
    warehouse.apply(track_update | artist_update)
    return cast_decimals_to_double(followers_table.refresh(warehouse))


def track_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the track feed's effect on each track: insert, delete, column update or no-op."""
    export = Export.read(spark, data_dir)
    feed = read_dataset(spark, data_dir, "track_feed")
    # Filter first, so only the few records referenced by the feed are parsed.
    feed_ids = feed.select(staging.track_id().alias("mentioned")).distinct()
    records = skew_semi_join(
        export.tracks.withColumn("mentioned", staging.track_id()), feed_ids, "mentioned"
    )
    return audit.track_change_log(
        get_latest_per_key(
            staging.stage_valid_tracks(records), "TrackId", export.order
        ),
        feed,
    )


def artist_follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each version of an artist's followers and popularity with its validity period."""
    versions = history.follower_history(read_dataset(spark, data_dir, "artist_feed"))
    return create_scratch_store(spark).save(history.HISTORY_TABLE, versions)


def fastest_growing_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists that gained the most followers in each week."""
    return history.fastest_growing(
        history.follower_history(read_dataset(spark, data_dir, "artist_feed"))
    )


def followers_at_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credited artists' total followers as of each track change."""
    track_feed, artist_feed = (
        read_dataset(spark, data_dir, name) for name in ("track_feed", "artist_feed")
    )
    return history.followers_at_change_time(
        track_feed, artist_feed, Export.read(spark, data_dir).current_artists()
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of late, duplicate and out-of-order messages for both feeds."""
    feeds = {"tracks": "track_feed", "artists": "artist_feed"}
    return audit.feed_lateness_stats(
        {
            dataset: read_dataset(spark, data_dir, name)
            for dataset, name in feeds.items()
        }
    )


def _merged(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = load(
        Export.read(spark, data_dir), create_scratch_warehouse(spark), [table]
    )
    warehouse.apply(
        merge.build_track_update(
            warehouse, read_dataset(spark, data_dir, "track_feed"), [table]
        )
    )
    return cast_decimals_to_double(warehouse.rows(table).select(*table.names))
