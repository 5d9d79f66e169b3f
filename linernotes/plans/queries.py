"""Run the load and its views on the raw datasets in a data folder. Tables are written to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import cell
from linernotes.operators.columns import cast_decimals_to_double, union_all
from linernotes.operators.joins import skew_semi_join
from linernotes.plans import cells, ingest, staging, strict, views
from linernotes.plans.export import Export, read_catalogue, read_tracks
from linernotes.plans.load import LoadRun, load
from linernotes.schemas import (
    ARTIST,
    ARTIST_GENRES,
    ARTISTS,
    TRACK,
    TRACK_ARTISTS,
    TRACKS,
    Table,
)
from linernotes.scratch import checkpoint
from linernotes.sinks.store import Update
from linernotes.sinks.warehouse import QUARANTINE, Warehouse, create_scratch_warehouse
from linernotes.sources.datasets import read_dataset
from linernotes.sources.deliveries import Delivery


def load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load named tracks of at least one minute into Tracks, quarantining those that fail validation."""
    return _load_table(spark, data_dir, TRACKS)


def load_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stored track's credits into TrackArtists, numbered in export order."""
    return _load_table(spark, data_dir, TRACK_ARTISTS)


def load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Artists table with the artists credited on a track that passes the filters."""
    return _load_table(spark, data_dir, ARTISTS)


def load_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stored artist's genres into ArtistGenres, numbered in export order."""
    return _load_table(spark, data_dir, ARTIST_GENRES)


def track_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track with the total followers of its artists, published as vw_TakeTrack."""
    view = views.TRACK_FOLLOWERS
    return _publish_view(
        view,
        view.of(
            read_catalogue(
                spark, data_dir, *views.FOLLOWER_VIEW_COLUMNS, all_artists=True
            )
        ),
    )


def followed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tracks that have an artist with followers, published as vw_FollowedTrack."""
    view = views.FOLLOWED_TRACKS
    return _publish_view(
        view,
        view.of(read_catalogue(spark, data_dir, *TRACKS.names[1:], all_artists=True)),
    )


def annual_energising_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-energy track per release year, newest first, published as vw_AnnualEnergisingTrack."""
    view = views.ANNUAL_ENERGISING_TRACK
    return _publish_view(view, view.over(read_tracks(spark, data_dir)))


def track_artist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized track-artist table, including tracks without credits and unknown artists."""
    return views.track_artist_details(
        read_catalogue(spark, data_dir, *views.DETAIL_COLUMNS, all_artists=True)
    )


def track_artist_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized track-artist table, keeping unknown artists but dropping tracks without credits."""
    catalogue = read_catalogue(spark, data_dir, *views.DETAIL_COLUMNS, all_artists=True)
    return views.track_artist_details(catalogue, "inner")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid record and list item, and return the column and reason for each validation error."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.apply(
        Update({QUARANTINE: Export.read(spark, data_dir).stage(tables=()).faults()})
    )
    return warehouse.quarantine().select(
        "target", "record_no", "item_no", "column_name", "reason", "raw_value"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-validation counts: tracks that pass the filters, their credited artist ids, and matching artists."""
    return Export.read(spark, data_dir).counts()


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on all delivered files, skipping malformed ones, and return the stored followers view."""
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_deliveries(*_read_deliveries(spark, data_dir), warehouse)
    return cast_decimals_to_double(warehouse.relation(views.TRACK_FOLLOWERS))


def load_until_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset up to its first invalid record. Return its record number and the stored and skipped counts."""
    staged = Export.read(spark, data_dir).stage()
    warehouse = create_scratch_warehouse(spark)
    failures = strict.find_first_failures(staged)
    LoadRun(strict.truncate_at_failures(staged, failures), warehouse).finish()
    return strict.summary(staged, failures, warehouse)


def type_track_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track record with numeric columns parsed, danceability labelled and the date split into parts."""
    return cells.parse_track_records(read_dataset(spark, data_dir, "raw_tracks"))


def split_artist_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each track record's credited artist names and ids, paired by position."""
    return cells.explode_credits(read_dataset(spark, data_dir, "raw_tracks"))


def split_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each artist record's genre text on spaces, for exports with unquoted lists."""
    return cells.explode_genres(
        read_dataset(spark, data_dir, "raw_artists"), "tokens", "token"
    )


def distinct_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credits per artist id on tracks that pass the filters."""
    return cells.count_artist_mentions(Export.read(spark, data_dir).credit_lists)


def filter_named_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the load's first filter: keep raw track records that have a name."""
    return read_dataset(spark, data_dir, "raw_tracks").where(staging.is_named())


def filter_min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the load's second filter: drop raw track records known to be under one minute."""
    return read_dataset(spark, data_dir, "raw_tracks").where(staging.is_long_enough())


def artists_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw artist records, valid or not, that are credited on a track that passes the filters."""
    export = Export.read(spark, data_dir)
    return skew_semi_join(
        export.artists.withColumn("ArtistId", cell("id")),
        export.credited_ids(),
        "ArtistId",
    ).drop("ArtistId")


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each track record's outcome: unnamed, too short, rejected or stored."""
    return staging.stage_tracks(read_dataset(spark, data_dir, "raw_tracks")).select(
        "record_no", "TrackId", "outcome"
    )


def type_artist_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every artist record with followers and popularity parsed, defaulting unparsable values to 0."""
    return cells.parse_artist_records(read_dataset(spark, data_dir, "raw_artists"))


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genres of every artist record, credited or not, parsing them as a quoted list where possible."""
    return cells.explode_genres(
        read_dataset(spark, data_dir, "raw_artists"), "list", "genre"
    )


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = load(
        Export.read(spark, data_dir), create_scratch_warehouse(spark), [table]
    )
    return cast_decimals_to_double(warehouse.rows(table).select(*table.names))


def _publish_view(view: views.View, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(view.name)
    return cast_decimals_to_double(df.sparkSession.table(view.name))


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[Delivery, Delivery]:
    return (
        Delivery.from_dataset(spark, data_dir, "track_files", TRACK.fields),
        Delivery.from_dataset(spark, data_dir, "artist_files", ARTIST.fields),
    )
