"""Tests that streaming jobs produce the expected results regardless of input order, batching or interruptions."""

import gzip
import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linernotes.changes import credited_artists
from linernotes.operators.columns import cast_decimals_to_double
from linernotes.plans.export import Export
from linernotes.plans.load import load
from linernotes.schemas import ARTISTS
from linernotes.sinks.store import TableStore
from linernotes.sinks.warehouse import Warehouse
from linernotes.sources.datasets import stream_dataset
from linernotes.sources.deliveries import dataset_texts
from linernotes.streaming import drop_folder, jobs, leaders, loads, sessions
from tests.compare import assert_matches_reference, get_reference_rows, to_sorted_tuples
from tests.records import (
    create_arrow_table,
    artist,
    at,
    csv_text,
    create_dataset_df,
    make_feed_message,
    track,
    write_datasets,
)


class StreamingSourceDir:
    """A streaming source directory whose datasets are appended to one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def add(self, name, table):
        self.files += 1
        (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, self.folder / f"{name}.parquet" / f"{self.files}.parquet")

    def stream(self, name):
        return stream_dataset(self.spark, str(self.folder), name, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSourceDir(spark, tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def run_roughly(inbox, awkward_dir):
    """Run a job on three random splits of each dataset, simulating a crash just after the first batch is published."""

    def run(make_job, *dataset_names):
        splits = {
            name: random_split_in_three(pq.read_table(f"{awkward_dir}/{name}.parquet"))
            for name in dataset_names
        }
        for name in dataset_names:
            inbox.add(name, splits[name][0])
        job = make_job()
        job.catch_up()
        delete_checkpoint_commits(job)
        for name in dataset_names:
            inbox.add(name, splits[name][1])
            inbox.add(name, splits[name][2])
        return make_job().catch_up()

    return run


def random_split_in_three(table):
    indices = random.Random(1).sample(range(len(table)), len(table))
    return [table.take(indices[start::3]) for start in range(3)]


def backdate_file(path, days):
    os.utime(path, (path.stat().st_mtime - days * 86_400,) * 2)


def get_checkpoint_dir(job):
    return Path(job.checkpoint_location.removeprefix("file:"))


def delete_checkpoint_commits(job):
    """Delete the checkpoint's commit log to simulate a crash after a batch is published but before Spark commits it."""
    shutil.rmtree(get_checkpoint_dir(job) / "commits")


def test_deliveries_job_matches_reference_after_crash(
    run_roughly, inbox, store, awkward_dir
):
    run_roughly(
        lambda: loads.deliveries_job(dataset_texts(inbox.stream("track_files")), store),
        "track_files",
    )
    assert_matches_reference(
        cast_decimals_to_double(loads.read_delivered_tracks(store)),
        awkward_dir,
        "tracks_of_distinct_files",
    )


@pytest.mark.parametrize(
    "order", [("upsert-tracks", "upsert-artists"), ("upsert-artists", "upsert-tracks")]
)
def test_feed_order_does_not_change_or_drop_artists(spark, tmp_path, order):
    data_dir = write_datasets(
        tmp_path / "data",
        raw_tracks=[track("t1", "a", "unknown")],
        raw_artists=[artist("a")],
        track_feed=[make_feed_message(1, 1, track("t2", "new"))],
        artist_feed=[
            make_feed_message(1, 1, artist("new")),
            make_feed_message(2, 1, artist("unknown")),
            make_feed_message(3, 1, artist("idle")),
        ],
    )
    warehouse = load(
        Export.read(spark, data_dir), Warehouse(spark, str(tmp_path / "warehouse"))
    )
    for job_name in order:
        jobs.create(job_name, data_dir, warehouse).catch_up()
    assert to_sorted_tuples(warehouse.rows(ARTISTS).select("ArtistId")) == [
        ("a",),
        ("unknown",),
    ]
    assert to_sorted_tuples(credited_artists.sync_artists(warehouse)) == [
        ("new", "add", 1, 0)
    ]


def test_month_old_feed_file_is_ingested(inbox, store):
    for i in (1, 2):
        inbox.add(
            "track_feed",
            create_arrow_table("track_feed", [make_feed_message(i, 1, track("t"))]),
        )
        backdate_file(
            inbox.folder / "track_feed.parquet" / f"{i}.parquet", days=30 * (i - 1)
        )
        loads.track_versions_job(inbox.stream("track_feed"), store).catch_up()
    assert to_sorted_tuples(loads.track_versions(store).select("message_id")) == [
        (1,),
        (2,),
    ]


def test_late_message_merges_two_sessions(inbox, store):
    def run_batch(*minutes):
        inbox.add(
            "track_feed",
            create_arrow_table(
                "track_feed",
                [make_feed_message(m, m, track(f"t{m % 60}", "a")) for m in minutes],
            ),
        )
        return to_sorted_tuples(
            sessions.sessions(
                sessions.sessions_job(inbox.stream("track_feed"), store).catch_up()
            )
        )

    assert len(run_batch(0, 20, 40, 100, 131)) == 3
    merged_sessions = [("a", at(0), at(100), 5, 4), ("a", at(131), at(131), 1, 1)]
    assert run_batch(70) == merged_sessions
    assert run_batch(70) == merged_sessions


def test_stored_timestamps_have_parquet_statistics(inbox, store):
    inbox.add(
        "track_feed",
        create_arrow_table("track_feed", [make_feed_message(1, 1, track("t", "a"))]),
    )
    sessions.sessions_job(inbox.stream("track_feed"), store).catch_up()
    (file,) = Path(store.folders(sessions.SESSIONS)[0].removeprefix("file:")).glob(
        "*.parquet"
    )
    column = pq.read_metadata(file).row_group(0).column(1)
    assert (
        column.path_in_schema == "first_at"
        and column.physical_type == "INT64"
        and column.statistics.has_min_max
    )


def test_year_leaders_are_updated_and_empty_years_removed(spark, inbox, store):
    records = [
        track("best", energy="0.9"),
        track("next", energy="0.8"),
        track("alone", release_date="1950"),
    ]
    initial_tracks = Export(
        create_dataset_df(spark, "raw_tracks", records),
        create_dataset_df(spark, "raw_artists", []),
    ).kept_tracks()

    def run_batch(*messages):
        inbox.add("track_feed", create_arrow_table("track_feed", messages))
        leaders.year_leaders_job(
            inbox.stream("track_feed"), initial_tracks, store
        ).catch_up()
        return to_sorted_tuples(leaders.year_leaders(store).drop("Energy"))

    year_update = make_feed_message(1, 10, track("alone", energy="0.85"))
    assert run_batch(year_update) == [("Song best", 2001, 3)]
    assert run_batch(make_feed_message(2, 10, track("best", energy="0.1"))) == [
        ("Song alone", 2001, 3)
    ]
    stale_update = make_feed_message(4, 5, track("best", energy="1"))
    assert run_batch(
        make_feed_message(3, 20, track("alone"), deleted=True),
        stale_update,
        year_update,
    ) == [("Song next", 2001, 2)]


def test_drop_folder_load_is_idempotent_after_checkpoint_loss(spark, tmp_path, store):
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    job = drop_folder.drop_folder_job(str(drop_dir), store)
    (drop_dir / "first.csv").write_text(csv_text([track("t1"), track("t1")]))
    job.catch_up()

    shutil.rmtree(get_checkpoint_dir(job))
    (drop_dir / "resent.csv").write_text((drop_dir / "first.csv").read_text())
    (drop_dir / "broken.csv").write_text("id;name\n")
    (drop_dir / "second.csv").write_text(csv_text([track("t1"), track("t2", tempo="")]))
    job.catch_up()

    assert (
        to_sorted_tuples(loads.read_delivered_tracks(store).select("TrackId"))
        == [("t1",)] * 3
    )
    warehouse = Warehouse(spark, store.location)
    assert to_sorted_tuples(warehouse.broken_files().select("status")) == [
        ("bad_header",)
    ]
    assert to_sorted_tuples(warehouse.quarantine().select("column_name")) == [
        ("Tempo",)
    ]


def test_drop_folder_processes_files_regardless_of_age_name_or_size(
    spark, tmp_path, store, configure
):
    configure(**{"spark.sql.files.maxPartitionBytes": 4000})
    drop_dir = tmp_path / "drops [new]"
    drop_dir.mkdir()
    job = drop_folder.drop_folder_job(str(drop_dir), store, files_per_batch=3)
    assert job.catch_up().live_folders() == []
    (drop_dir / "daily.csv").write_text("")
    delete_checkpoint_commits(job)
    job.catch_up()

    (drop_dir / "daily.csv").write_text(csv_text([track("monday")]))
    (drop_dir / "old.csv.gz").write_bytes(
        gzip.compress(csv_text([track("old")]).encode())
    )
    backdate_file(drop_dir / "old.csv.gz", days=30)
    (drop_dir / "large[1].csv").write_text(
        csv_text([track("large", name="two\nlines")] * 200)
    )
    (drop_dir / "cut.csv").write_text(csv_text([track("cut")]) + '"')
    job.catch_up()
    (drop_dir / "daily.csv").write_text(csv_text([track("friday")]))
    job.catch_up()

    track_counts = to_sorted_tuples(
        loads.read_delivered_tracks(store).groupBy("TrackId").count()
    )
    assert track_counts == [("friday", 1), ("large", 200), ("monday", 1), ("old", 1)]
    rejected_files = [
        (Path(file).name, status)
        for _, file, status in to_sorted_tuples(
            Warehouse(spark, store.location).broken_files()
        )
    ]
    assert rejected_files == [("cut.csv", "bad_quoting"), ("daily.csv", "empty")]
