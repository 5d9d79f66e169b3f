"""Tests that merges produce the same tables regardless of message batching, ordering or duplication."""

from pathlib import Path

import pytest

from linernotes.changes import (
    credited_artists,
    followers_table,
    merge,
    queries,
    tidying,
)
from linernotes.plans.export import Export
from linernotes.plans.load import load
from linernotes.plans.views import TRACK_FOLLOWERS
from linernotes.schemas import ARTIST_GENRES, ARTISTS, TRACK_ARTISTS, TRACKS
from linernotes.sinks import keyed
from linernotes.sinks.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.records import artist, create_dataset_df, make_feed_message, track

ARTIST_RECORDS = [
    artist("a", "pop"),
    artist("b", "folk", followers="5"),
    artist("c", "jazz", "soul", followers="1"),
]


@pytest.fixture
def export(spark):
    tracks = [track("t1", "a"), track("t2", "a"), track("t3", "b", "b")]
    return Export(
        create_dataset_df(spark, "raw_tracks", tracks),
        create_dataset_df(spark, "raw_artists", ARTIST_RECORDS),
    )


@pytest.fixture
def warehouse(spark, export, tmp_path):
    return load(export, Warehouse(spark, str(tmp_path)))


def merge_tracks(warehouse, *messages):
    warehouse.apply(
        merge.build_track_update(
            warehouse, create_dataset_df(warehouse.spark, "track_feed", messages)
        )
    )


def stored(warehouse, table):
    return to_sorted_tuples(warehouse.rows(table).select(*table.names))


def test_deleted_link_ids_are_not_reused_and_invalid_rows_are_quarantined(warehouse):
    merge_tracks(warehouse, make_feed_message(1, 10, track("t3"), deleted=True))
    invalid_message = make_feed_message(4, 20, track("t1", energy=""))
    stale_message = make_feed_message(2, 5, track("t3", "a"))
    oversized_id_message = make_feed_message(3, 20, track("t4", "x" * 23, "c"))
    merge_tracks(
        warehouse, stale_message, oversized_id_message, invalid_message, invalid_message
    )

    assert stored(warehouse, TRACK_ARTISTS) == [
        (1, "t1", "a"),
        (2, "t2", "a"),
        (5, "t4", "c"),
    ]
    assert to_sorted_tuples(warehouse.quarantine().select("message_id", "target")) == [
        (3, "TrackArtists"),
        (4, "Tracks"),
    ]


def test_full_load_resets_applied_message_state(warehouse, export):
    delete_message = make_feed_message(1, 10, track("t3"), deleted=True)
    merge_tracks(warehouse, delete_message)
    merge_tracks(load(export, warehouse), delete_message)
    assert to_sorted_tuples(warehouse.rows(TRACKS).select("TrackId")) == [
        ("t1",),
        ("t2",),
    ]


def test_sync_updates_artist_tables_to_match_credits(warehouse):
    merge_tracks(warehouse, make_feed_message(1, 10, track("t3", "c", "unknown")))

    assert to_sorted_tuples(credited_artists.sync_artists(warehouse)) == [
        ("b", "remove", 1, 1),
        ("c", "add", 1, 2),
    ]
    assert [row[0] for row in stored(warehouse, ARTISTS)] == ["a", "c"]
    assert stored(warehouse, ARTIST_GENRES) == [
        (1, "a", "pop"),
        (3, "c", "jazz"),
        (4, "c", "soul"),
    ]
    assert credited_artists.sync_artists(warehouse).count() == 0


def test_sync_does_not_restore_deleted_artist(spark, warehouse):
    feed = create_dataset_df(
        spark, "artist_feed", [make_feed_message(1, 10, artist("b"), deleted=True)]
    )
    warehouse.apply(merge.build_artist_update(warehouse, feed))
    assert credited_artists.sync_artists(warehouse).count() == 0


def test_materialized_view_refresh_applies_changes_from_both_feeds(spark, warehouse):
    followers_table.rebuild(warehouse)
    merge_tracks(
        warehouse,
        make_feed_message(1, 10, track("t1", "a")),
        make_feed_message(2, 10, track("t2"), deleted=True),
    )
    feed = create_dataset_df(
        spark, "artist_feed", [make_feed_message(1, 10, artist("b", followers="6"))]
    )
    warehouse.apply(merge.build_artist_update(warehouse, feed))

    changes_df = followers_table.refresh(warehouse).select(
        "TrackId", "action", "Followers"
    )
    assert to_sorted_tuples(changes_df) == [
        ("t2", "removed", 100),
        ("t3", "added", 12),
        ("t3", "removed", 10),
    ]
    assert to_sorted_tuples(followers_table.read(warehouse)) == to_sorted_tuples(
        TRACK_FOLLOWERS.of(warehouse.catalogue())
    )

    folders = warehouse.live_folders()
    assert (
        followers_table.refresh(warehouse).count() == 0
        and warehouse.live_folders() == folders
    )
    merge_tracks(warehouse, make_feed_message(3, 20, track("t9", "b")))
    followers_table.refresh(warehouse)
    materialized_view = warehouse.track_followers
    assert to_sorted_tuples(
        materialized_view.changed_since(materialized_view.revision - 1)
    ) == [("t9",)]


def test_materialized_view_refresh_reflects_full_load(spark, warehouse, export):
    followers_table.rebuild(warehouse)
    load(
        Export(
            create_dataset_df(
                spark, "raw_tracks", [track("t1", "a"), track("t7", "c")]
            ),
            export.artists,
        ),
        warehouse,
    )

    changes_df = followers_table.refresh(warehouse).select("TrackId", "action")
    assert to_sorted_tuples(changes_df) == [
        ("t2", "removed"),
        ("t3", "removed"),
        ("t7", "added"),
    ]
    assert to_sorted_tuples(
        followers_table.read(warehouse).select("TrackId", "Followers")
    ) == [("t1", 100), ("t7", 1)]


def test_merge_writes_only_changed_rows_and_views_reflect_them(warehouse):
    (initial_folder,) = warehouse.prepare().folders(TRACKS.name)
    merge_tracks(warehouse, make_feed_message(1, 10, track("t1", "b")))

    base_folder, delta_folder = warehouse.folders(TRACKS.name)
    assert (
        base_folder == initial_folder
        and warehouse.spark.read.parquet(delta_folder).count() == 1
    )
    followers = warehouse.relation(TRACK_FOLLOWERS).select("TrackId", "Followers")
    assert to_sorted_tuples(followers) == [("t1", 5), ("t2", 100), ("t3", 10)]


def test_table_auto_compacts_when_log_exceeds_threshold(warehouse, monkeypatch):
    followers_table.rebuild(warehouse.prepare())
    monkeypatch.setattr(keyed, "_LARGE_LOG_BYTES", 0)
    monkeypatch.setattr(keyed, "_LARGE_LOG_SHARE", 0)
    merge_tracks(warehouse, make_feed_message(1, 10, track("t1"), deleted=True))

    assert to_sorted_tuples(
        warehouse.keyed(TRACKS).stored_rows().select("TrackId")
    ) == [("t2",), ("t3",)]
    assert warehouse.relation(TRACKS).count() == 2
    assert to_sorted_tuples(
        followers_table.refresh(warehouse).select("TrackId", "action")
    ) == [("t1", "removed")]


def test_compaction_preserves_results_and_removes_only_managed_folders(
    spark, warehouse, tmp_path
):
    merge_tracks(
        warehouse.prepare(),
        make_feed_message(1, 10, track("t3"), deleted=True),
        make_feed_message(2, 10, track("t1", "b")),
    )
    (tmp_path / "Tracks" / "yesterday.0").mkdir()
    for _ in range(2):
        assert [
            Path(folder).name for folder in tidying.compact_tables(spark, str(tmp_path))
        ] == ["yesterday.0"]
    warehouse.refresh()
    assert to_sorted_tuples(tidying.get_storage_stats(warehouse))[2:] == [
        ("TrackArtists", 2, 1),
        ("Tracks", 2, 1),
    ]

    merge_tracks(
        warehouse,
        make_feed_message(0, 5, track("t3", "a")),
        make_feed_message(3, 20, track("t4", "a")),
    )
    assert to_sorted_tuples(warehouse.relation(TRACK_ARTISTS)) == [
        (2, "t2", "a"),
        (5, "t1", "b"),
        (6, "t4", "a"),
    ]
