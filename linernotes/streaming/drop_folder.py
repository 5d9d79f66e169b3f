"""Ingest track files from a drop folder, regardless of their size, age or name.

Spark's file source identifies files by path alone and skips zero-byte files, so the stream here serves only as a
polling trigger. Each trigger lists the folder, and a file is new if the store has not recorded its combination of path,
length and modification time. Files must appear atomically, for example by being moved into the folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import filesystem
from linernotes.functions.aggregates import set_fingerprint
from linernotes.operators.joins import broadcast_if_small, skew_semi_join
from linernotes.schemas import TRACK
from linernotes.scratch import checkpoint_with_count
from linernotes.sinks.store import TableStore, Update
from linernotes.sources.deliveries import EMPTY, Delivery, scan_listing
from linernotes.sources.large_csv import read_split_records, scan_lines
from linernotes.streaming.loads import DELIVERED_TRACKS, build_append_update
from linernotes.streaming.runner import StreamJob, first_seen

_ARRIVALS_TABLE = f"{DELIVERED_TRACKS}Arrivals"
_ARRIVAL_SCHEMA = "file string, length bigint, modified bigint"


@dataclass(frozen=True, kw_only=True)
class DropFolderJob(StreamJob):
    """A streaming job that processes up to `files_per_batch` new files per trigger."""

    files_per_batch: int

    def catch_up(self) -> TableStore:
        """Process batches until one has fewer than `files_per_batch` files."""
        self.store.refresh()
        while True:
            processed_count = self.store.mark(_ARRIVALS_TABLE)
            if (
                super().catch_up().mark(_ARRIVALS_TABLE)
                < processed_count + self.files_per_batch
            ):
                return self.store


def drop_folder_job(
    folder: str, store: TableStore, files_per_batch: int = 10_000
) -> DropFolderJob:
    """Create a job that appends the valid tracks of each new file, deduplicating files by content."""
    spark = store.spark

    def build_update(_: DataFrame) -> Update:
        processed_files = store.read(_ARRIVALS_TABLE, _ARRIVAL_SCHEMA)
        pending_files = _list_files(spark, folder).join(
            processed_files, processed_files.columns, "left_anti"
        )
        batch_files, count = checkpoint_with_count(pending_files.limit(files_per_batch))
        if count == 0:
            return Update()
        progress_update = Update(
            append={_ARRIVALS_TABLE: batch_files.drop("path")},
            marks={_ARRIVALS_TABLE: store.mark(_ARRIVALS_TABLE) + count},
        )
        return progress_update | _build_load_update(batch_files, count, store)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return DropFolderJob(
        "drop_folder",
        trigger_stream,
        store,
        build_update,
        files_per_batch=files_per_batch,
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each `file` in the folder with its `length`, `modified` time and, if it is non-empty, its `path`."""
    listing = scan_listing(spark, filesystem.as_pattern(spark, folder))
    non_empty_files = listing.selectExpr(
        "_metadata.file_path file",
        "length",
        "unix_micros(modificationTime) modified",
        "path",
    )
    return (
        filesystem.listed_files(listing).join(non_empty_files, "file", "left").fillna(0)
    )


def _build_load_update(batch_files: DataFrame, count: int, store: TableStore) -> Update:
    paths = [
        filesystem.escape_glob(row.path)
        for row in batch_files.where("length > 0").collect()
    ]
    quoting_checks, records = read_split_records(scan_lines(store.spark, *paths))
    delivery = Delivery.from_split_records(quoting_checks, records, TRACK.fields)

    fingerprints = records.groupBy("file").agg(
        set_fingerprint(F.struct("record_no", "cells")).alias("content")
    )
    digests = fingerprints.join(batch_files, "file").select(
        "file", F.concat_ws("-", "content", "length").alias("digest")
    )
    new_files, seen_update = first_seen(
        digests, store, f"{DELIVERED_TRACKS}Seen", "digest"
    )
    file_statuses = (
        batch_files.select("file")
        .join(delivery.judged, "file", "left")
        .fillna(EMPTY, "status")
    )
    return seen_update | build_append_update(
        Delivery(
            file_statuses,
            skew_semi_join(
                delivery.bound, broadcast_if_small(new_files, count), "file"
            ),
        )
    )
