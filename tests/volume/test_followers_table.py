from linernotes.changes import followers_table, merge
from linernotes.operators import sieve
from linernotes.plans.export import Export
from linernotes.plans.load import load
from linernotes.sinks import keyed
from linernotes.sinks.warehouse import create_scratch_warehouse
from tests.cluster import count_shuffled_rows, stored_steps
from tests.compare import to_sorted_tuples
from tests.records import artist, create_dataset_df, make_feed_message, track


def test_refresh_of_most_tracks_avoids_join_in_write_task(spark, monkeypatch):
    tracks = create_dataset_df(
        spark, "raw_tracks", [track(f"t{i}", "star") for i in range(50)]
    )
    warehouse = load(
        Export(tracks, create_dataset_df(spark, "raw_artists", [artist("star")])),
        create_scratch_warehouse(spark),
    )
    followers_table.rebuild(warehouse)
    feed = create_dataset_df(
        spark, "artist_feed", [make_feed_message(1, 0, artist("star", followers="7"))]
    )
    warehouse.apply(merge.build_artist_update(warehouse, feed))
    monkeypatch.setattr(keyed, "_LARGE_LOG_BYTES", 0)
    with stored_steps(spark) as steps:
        followers_table.refresh(warehouse)
    assert warehouse.track_followers.is_settled
    assert [row.Followers for row in followers_table.read(warehouse).collect()] == [
        7
    ] * 50
    assert count_shuffled_rows(steps[-1], "TrackName") == 0


def test_refresh_of_many_tracks_shuffles_links_only_for_artist_join(spark, monkeypatch):
    track_ids = sorted(f"t{i}" for i in range(50))
    tracks = create_dataset_df(
        spark,
        "raw_tracks",
        [
            track("other", "guest"),
            *[track(track_id, "star", "guest") for track_id in track_ids],
        ],
    )
    artists = create_dataset_df(
        spark, "raw_artists", [artist("star"), artist("guest", followers="1")]
    )
    warehouse = load(Export(tracks, artists), create_scratch_warehouse(spark))
    followers_table.rebuild(warehouse)
    feed = create_dataset_df(
        spark, "artist_feed", [make_feed_message(1, 0, artist("star", followers="7"))]
    )
    warehouse.apply(merge.build_artist_update(warehouse, feed))
    monkeypatch.setattr(sieve, "MAX_BROADCAST_ROWS", 10)
    # With the Bloom filter disabled, the unchanged track's link is not filtered out.
    monkeypatch.setattr(sieve, "MAX_SIEVED_KEYS", 10)
    with stored_steps(spark) as steps:
        diff_df = followers_table.refresh(warehouse).select(
            "TrackId", "action", "Followers"
        )
    assert to_sorted_tuples(diff_df) == [
        (track_id, *change)
        for track_id in track_ids
        for change in [("added", 8), ("removed", 101)]
    ]
    stored_df = followers_table.read(warehouse).select("TrackId", "Followers")
    assert to_sorted_tuples(stored_df) == [
        ("other", 1),
        *[(track_id, 8) for track_id in track_ids],
    ]
    recomputed_df = next(step for step in steps if "Followers" in step.columns)
    assert 100 <= count_shuffled_rows(recomputed_df, "ArtistId") < 110
