"""End-to-end tests of the ingest job on small CSV files, checked against hand-computed values."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linernotes.plans import ingest, queries, views
from linernotes.plans.export import Export
from linernotes.plans.load import LoadRun, load
from linernotes.reports.artists import artist_summary
from linernotes.schemas import (
    ARTIST_GENRES,
    ARTISTS,
    TABLES,
    TRACK,
    TRACK_ARTISTS,
    TRACKS,
)
from linernotes.sinks.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.records import artist, csv_text, create_dataset_df, track

TRACK_RECORDS = [
    track("t1", "a1", energy="0.9"),
    track("t2", "a1", "a2", energy="0.9", duration_ms="60000", release_date="2001-03"),
    track("t3", "a4", name=""),
    track("t4", "a4", duration_ms="59999"),
    track("t5", release_date="1999"),
    track("t6", "a2", "a2", "a9", release_date="2000-13-40"),
    track("t7", "a1", "x" * 23, release_date="2002"),
    track("t7", "a1", release_date="2002"),
    track("t8", "a5", duration_ms=""),
]
ARTIST_RECORDS = [
    artist("a1"),
    artist("a2", followers="12.9", genres="[rock pop]", popularity=""),
    artist("a4", "folk"),
    artist("a5", "dance pop", "children's music", followers=""),
]


def write_csv(directory, **contents_by_name):
    directory.mkdir(exist_ok=True)
    for name, content in contents_by_name.items():
        (directory / f"{name}.csv").write_text(content)
    return str(directory)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    tracks_dir = write_csv(
        input_dir / "tracks",
        a=csv_text(TRACK_RECORDS[:4]),
        b=csv_text(TRACK_RECORDS[4:]),
    )
    return tracks_dir, write_csv(input_dir / "artists", all=csv_text(ARTIST_RECORDS))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the label's warehouse"))


def column(warehouse, relation, *column_names):
    return to_sorted_tuples(warehouse.relation(relation).select(*column_names))


def test_ingest_reports_counts_and_populates_tables_views_and_quarantine(
    inputs, warehouse
):
    assert ingest.ingest_exports(*inputs, warehouse) == ingest.IngestReport(7, 6, 3, [])

    expected_artists = [
        ("a1", "Act a1", 100, 10),
        ("a2", "Act a2", 12, 0),
        ("a5", "Act a5", 0, 10),
    ]
    assert to_sorted_tuples(warehouse.relation(ARTISTS)) == expected_artists
    expected_genres = [
        ("a2", "rock"),
        ("a2", "pop"),
        ("a5", "dance pop"),
        ("a5", "children's music"),
    ]
    assert to_sorted_tuples(warehouse.relation(ARTIST_GENRES)) == [
        (row_id, *row) for row_id, row in enumerate(expected_genres, 1)
    ]
    expected_artist_ids = ["a1", "a1", "a2", "", "a2", "a2", "a9", "a1", "a1"]
    assert column(warehouse, TRACK_ARTISTS, "TrackArtistRelId", "ArtistId") == list(
        enumerate(expected_artist_ids, 1)
    )

    expected_followers = [("t1", 100), ("t2", 112), ("t5", 0), ("t6", 24), ("t7", 400)]
    assert (
        column(warehouse, views.TRACK_FOLLOWERS, "TrackId", "Followers")
        == expected_followers
    )
    expected_followed_tracks = [("t1", 4), ("t2", None), ("t6", 40), ("t7", None)]
    assert (
        column(warehouse, views.FOLLOWED_TRACKS, "TrackId", "ReleaseDay")
        == expected_followed_tracks
    )
    assert [
        tuple(row)
        for row in warehouse.relation(views.ANNUAL_ENERGISING_TRACK).collect()
    ] == [
        ("Song t7", 2002, Decimal("0.5")),
        ("Song t1", 2001, Decimal("0.9")),
        ("Song t6", 2000, Decimal("0.5")),
        ("Song t5", 1999, Decimal("0.5")),
    ]

    quarantine_df = warehouse.quarantine().select(
        F.get_json_object("record", "$.id"), "column_name", "item_no", "reason"
    )
    assert to_sorted_tuples(quarantine_df) == [
        ("t7", "ArtistId", 2, "too_long"),
        ("t8", "DurationMS", 0, "unparsable"),
    ]


def test_unclosed_quote_fails_job_instead_of_dropping_records(
    inputs, tmp_path, warehouse
):
    header, first_line, *other_lines = csv_text(
        [track(f"t{i}", "a1") for i in range(3)]
    ).splitlines()
    tracks_dir = write_csv(
        tmp_path / "tracks",
        cut="\n".join([header, first_line.removesuffix("4") + '"4', *other_lines]),
    )
    with pytest.raises(ValueError, match="bad_quoting"):
        ingest.ingest_exports(tracks_dir, inputs[1], warehouse)
    assert warehouse.live_folders() == []


def test_ingest_folders_quarantines_malformed_files_and_applies_options(
    tmp_path, warehouse
):
    reordered_csv = csv_text(TRACK_RECORDS[3:4], sorted(TRACK.fields))
    tracks_dir = write_csv(
        tmp_path / "tracks",
        a=csv_text(TRACK_RECORDS[:1]),
        b=reordered_csv,
        cut=reordered_csv + '"',
        none="",
    )
    artists_dir = write_csv(tmp_path / "artists", a=csv_text(ARTIST_RECORDS))
    ingest.ingest_folders(
        tracks_dir,
        artists_dir,
        warehouse,
        ingest.Options(min_duration_ms=0, genres="tokens"),
    )

    assert column(warehouse, TRACKS, "TrackId") == [("t1",), ("t4",)]
    assert to_sorted_tuples(warehouse.relation(ARTIST_GENRES)) == [
        (1, "a1", ""),
        (2, "a4", "'folk'"),
    ]
    malformed_files = [
        (Path(path).name, status)
        for _, path, status in to_sorted_tuples(warehouse.broken_files())
    ]
    assert malformed_files == [("cut.csv", "bad_quoting"), ("none.csv", "empty")]


def test_stop_mode_keeps_parent_record_but_rejects_its_invalid_list(inputs, warehouse):
    (failure,) = ingest.ingest_exports(
        *inputs, warehouse, ingest.Options(on_error="stop")
    ).failures

    assert "TrackArtists.ArtistId is too_long" in str(failure)
    assert column(warehouse, TRACKS, "TrackId") == [
        ("t1",),
        ("t2",),
        ("t5",),
        ("t6",),
        ("t7",),
    ]
    assert max(column(warehouse, TRACK_ARTISTS, "TrackArtistRelId", "TrackId")) == (
        7,
        "t6",
    )
    assert warehouse.relation(ARTISTS).count() == 3
    assert to_sorted_tuples(warehouse.quarantine().select("item_no")) == [(2,)]


def test_fail_mode_commits_nothing_on_bad_record(inputs, warehouse):
    with pytest.raises(ingest.BadRecordError, match="too_long"):
        ingest.ingest_exports(*inputs, warehouse, ingest.Options(on_error="fail"))
    assert warehouse.live_folders() == []


def test_load_writes_tracks_once_even_with_no_valid_records(spark, warehouse):
    for records, expected_count in (
        (TRACK_RECORDS, 6),
        (TRACK_RECORDS[-1:], 0),
        ([], 0),
    ):
        export = Export(
            create_dataset_df(spark, "raw_tracks", records),
            create_dataset_df(spark, "raw_artists", []),
        )
        load(export, warehouse.prepare(), [TRACKS])
        assert warehouse.folders(TRACKS.name)[0].endswith("/outcome=stored")
        assert (
            warehouse.sweep() == []
            and warehouse.relation(TRACKS).count() == expected_count
        )


def test_failed_load_preserves_old_tables_and_restart_reuses_completed_tables(
    spark, warehouse
):
    artists_df = create_dataset_df(spark, "raw_artists", ARTIST_RECORDS)
    load(
        Export(
            create_dataset_df(spark, "raw_tracks", [track("old", "a4")]), artists_df
        ),
        warehouse.prepare(),
    )
    staged = Export(
        create_dataset_df(spark, "raw_tracks", TRACK_RECORDS), artists_df
    ).stage()
    failing_df = staged.tracks.withColumn(
        "items", F.raise_error(F.lit("lost")).cast("array<string>")
    )

    with pytest.raises(Exception, match="lost"):
        LoadRun(
            staged.with_rows(TRACK, failing_df), warehouse, run_id="monday"
        ).finish()
    assert column(warehouse, views.TRACK_FOLLOWERS, "TrackId", "Followers") == [
        ("old", 100)
    ]
    completed_dir = warehouse.finished_folder(TRACKS.name, "monday")

    restarted_warehouse = Warehouse(spark, warehouse.location)
    LoadRun(staged, restarted_warehouse, run_id="monday").finish()
    assert restarted_warehouse.folders(TRACKS.name) == [completed_dir]
    assert [restarted_warehouse.relation(table).count() for table in TABLES] == [
        3,
        4,
        6,
        9,
    ]


def test_new_session_registers_existing_tables(spark, inputs, warehouse):
    ingest.ingest_exports(*inputs, warehouse)
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")

    new_session = spark.newSession()
    Warehouse(new_session, warehouse.location, "music").prepare()
    assert (
        new_session.sql("SELECT sum(Followers) FROM music.vw_TakeTrack").first()[0]
        == 636
    )


def test_load_into_existing_database_before_tables_are_created(spark, tmp_path):
    export = Export(
        create_dataset_df(spark, "raw_tracks", TRACK_RECORDS),
        create_dataset_df(spark, "raw_artists", ARTIST_RECORDS),
    )
    assert (
        load(export, Warehouse(spark, str(tmp_path), "default"), [ARTISTS])
        .rows(ARTISTS)
        .count()
        == 3
    )


def test_annual_query_registers_view_and_sorts_by_year_descending(spark, awkward_dir):
    years = [
        row.ReleaseYear
        for row in queries.annual_energising_track(spark, awkward_dir).collect()
    ]
    assert years == sorted(set(years), reverse=True)
    assert spark.catalog.tableExists(views.ANNUAL_ENERGISING_TRACK.name)


@pytest.mark.parametrize(
    "options",
    [{"on_error": "ignore"}, {"genres": "commas"}, {"run_id": "../elsewhere"}],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ingest.Options(**options)
