"""Scalability tests for running on a cluster: query plan efficiency, skew handling and durable intermediate results."""

import contextlib
import io
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linernotes import scratch
from linernotes.concurrency import run_concurrently
from linernotes.operators.joins import skew_join
from linernotes.plans import queries as plans
from linernotes.plans.catalogue import Catalogue
from linernotes.plans.export import Export
from linernotes.plans.views import TRACK_FOLLOWERS
from linernotes.reports import queries as reports
from linernotes.reports.genres import share_by_decade
from linernotes.sources import queries as sources
from linernotes.sources.datasets import read_dataset
from tests.compare import to_sorted_tuples
from tests.records import create_arrow_table, track

TRACK_COLUMN_EXPRS = (
    "'' AS TrackName",
    "1 AS Popularity",
    "1 AS Energy",
    "'' AS Danceability",
)


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds to a few kilobytes."""
    configure(
        **{
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )


def plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def create_skewed_links(spark):
    """Create track-artist links where half of the rows share one artist ID."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS TrackId", "string(id % 2 * id) AS ArtistId"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, as_if_large):
    links = create_skewed_links(spark)
    joined = skew_join(links, links.groupBy("ArtistId").count(), "ArtistId")
    result = joined.groupBy("ArtistId").agg(F.max(F.concat("TrackId", "count")))
    result.collect()
    assert "skew=true" in plan(result)


def test_followers_view_splits_skewed_artist_id(spark, as_if_large):
    links = create_skewed_links(spark)
    tracks = links.selectExpr("TrackId", *TRACK_COLUMN_EXPRS)
    artists = spark.range(1000).selectExpr("string(id) AS ArtistId", "id AS Followers")
    view = TRACK_FOLLOWERS.over(tracks, links, artists)
    view.collect()
    assert "skew=true" in plan(view)


def test_followers_view_splits_skewed_track_id(spark, as_if_large):
    tracks = create_skewed_links(spark).selectExpr(
        "ArtistId AS TrackId", "TrackId AS TrackName", *TRACK_COLUMN_EXPRS[1:]
    )
    links = spark.range(1000).selectExpr(
        "string(id) AS TrackId", "string(id) AS ArtistId"
    )
    view = TRACK_FOLLOWERS.over(
        tracks, links, links.selectExpr("ArtistId", "1 AS Followers")
    )
    view.collect()
    assert "skew=true" in plan(view)


def test_followers_view_avoids_join_explosion_on_duplicates(spark):
    duplicates = spark.range(1_000_000)
    tracks = duplicates.selectExpr("'t' AS TrackId", *TRACK_COLUMN_EXPRS)
    links = duplicates.selectExpr("'t' AS TrackId", "'a' AS ArtistId")
    view = TRACK_FOLLOWERS.over(
        tracks, links, duplicates.selectExpr("'a' AS ArtistId", "2 AS Followers")
    )
    assert to_sorted_tuples(view.select("Followers")) == [(2 * 10**18,)]


def test_staging_avoids_shuffle_and_validates_records_once(spark, awkward_dir):
    plan_text = plan(Export.read(spark, awkward_dir).kept_tracks(), "formatted")
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert plan_text.count("RLIKE(concat_ws(") == 1


@pytest.mark.parametrize(
    "query", [plans.type_track_columns, reports.current_tracks, sources.scan_tracks_csv]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, configure, query
):
    configure(**{"spark.sql.adaptive.enabled": False})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(query(spark, awkward_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_ingest_counts_prunes_columns_and_pushes_down_filter(spark, awkward_dir):
    plan_text = plan(plans.ingest_counts(spark, awkward_dir), "formatted")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert read_schemas == [
        "name:string,duration_ms:string,id_artists:string",
        "id:string",
    ]
    assert "PushedFilters: [IsNotNull(name), Not(EqualTo(name,))]" in plan_text


def test_name_filter_is_pushed_down_for_load_and_view(spark, awkward_dir):
    for df in (
        Export.read(spark, awkward_dir).kept_tracks(),
        plans.annual_energising_track(spark, awkward_dir),
    ):
        assert "PushedFilters: [IsNotNull(name), Not(EqualTo(name,))]" in plan(
            df, "formatted"
        )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (plans.annual_energising_track, 2),
        (plans.track_followers, 7),
        (plans.followed_tracks, 7),
        (reports.artist_summary, 9),
        (reports.genre_summary, 13),
    ],
)
def test_query_has_expected_shuffle_count(
    spark, awkward_dir, as_if_large, query, shuffles
):
    assert plan(query(spark, awkward_dir)).count("Exchange") == shuffles


def test_genre_shares_avoid_join_explosion_for_skewed_artist_with_many_genres(spark):
    duets = spark.range(30_000).selectExpr("string(id) AS TrackId", "id AS record_no")
    links = duets.selectExpr("TrackId", "explode(array('star', TrackId)) AS ArtistId")
    genres = duets.selectExpr(
        "inline(array(('star', 'genre ' || TrackId), (TrackId || '', 'own' || '')))"
    )
    tracks = duets.withColumn("ReleaseYear", F.lit(2001))
    genres = genres.toDF("ArtistId", "GenreName")
    shares = share_by_decade(Catalogue(tracks, links, None, genres))
    assert to_sorted_tuples(shares.groupBy("tracks", "place").count()) == [
        (30_000, 1, 30_001)
    ]


def test_top_tracks_applies_window_group_limit_before_each_shuffle(spark, awkward_dir):
    assert (
        len(
            re.findall(
                "WindowGroupLimit .* Partial",
                plan(reports.top_tracks_per_artist(spark, awkward_dir)),
            )
        )
        == 2
    )


def test_single_large_row_group_is_partitioned_across_cores(spark, tmp_path):
    records = create_arrow_table(
        "raw_tracks", [track(str(i), name=f"{i:01000d}") for i in range(3000)]
    )
    pq.write_table(records, tmp_path / "raw_tracks.parquet")
    num_partitions = (
        read_dataset(spark, str(tmp_path), "raw_tracks")
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert 2 * num_partitions >= spark.sparkContext.defaultParallelism


def test_scratch_table_is_written_to_configured_checkpoint_dir(spark):
    (file,) = scratch.scratch_table(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in file


def test_scratch_scope_removes_only_tables_created_by_its_threads(spark):
    def create_scratch_file():
        (file,) = scratch.scratch_table(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file://"))

    existing_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
    assert [
        file.exists() for file in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, False, True]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
