"""Transform the raw records of an export into table rows ready to load."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import filesystem
from linernotes.functions.aggregates import row_count, total
from linernotes.functions.text import cell
from linernotes.operators.columns import union_all
from linernotes.operators.joins import skew_semi_join, skew_join
from linernotes.operators.ordering import get_latest_per_key
from linernotes.plans import staging
from linernotes.plans.catalogue import EXPORT_ORDER, Catalogue, distinct_credits
from linernotes.schemas import (
    ARTIST_GENRES,
    ARTISTS,
    ENTITIES,
    TABLES,
    TRACK,
    TRACK_ARTISTS,
    TRACKS,
    Entity,
    Table,
)
from linernotes.scratch import scratch_table
from linernotes.sources.datasets import read_dataset


@dataclass(frozen=True)
class Export:
    """Raw track and artist records, with all fields as strings, and the options used to parse them."""

    tracks: DataFrame
    artists: DataFrame
    order: tuple[str, ...] = EXPORT_ORDER
    min_duration_ms: int = staging.MIN_DURATION_MS
    genres: str = "list"

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Export":
        return cls(
            read_dataset(spark, data_dir, "raw_tracks"),
            read_dataset(spark, data_dir, "raw_artists"),
        )

    @property
    def credit_lists(self) -> DataFrame:
        """The credited artist ids (`items`) of each track that passes the filters. Reads only three fields."""
        filtered_tracks = self.tracks.where(
            staging.passes_filters(self.min_duration_ms)
        )
        return filtered_tracks.select(staging.credited_artist_ids().alias("items"))

    def credited_ids(self) -> DataFrame:
        return _credited_ids(self.credit_lists)

    def counts(self) -> DataFrame:
        return _compute_export_counts(
            self.credit_lists, self.artists.select(cell("id").alias("ArtistId"))
        )

    def kept_tracks(self) -> DataFrame:
        """Return the staged track records that pass the filters."""
        staged = staging.stage_tracks(
            self.tracks.where(staging.is_named()), self.min_duration_ms
        )
        return staged.where(F.col("outcome").isin(staging.STORED, staging.REJECTED))

    def kept_artists(self, credit_lists: DataFrame | None = None) -> DataFrame:
        """Return the staged artists credited on a track that passes the filters, even if that track fails validation."""
        credited_ids = _credited_ids(
            self.credit_lists if credit_lists is None else credit_lists
        )
        return skew_semi_join(
            staging.stage_artists(self.artists, self.genres), credited_ids, "ArtistId"
        )

    def stored_artists(self) -> DataFrame:
        """Return the staged artist records to load into the Artists table."""
        return self.kept_artists().where(staging.is_stored())

    def current_artists(self) -> DataFrame:
        """Return the latest stored artist record for each ArtistId."""
        return get_latest_per_key(self.stored_artists(), "ArtistId", self.order)

    def stage(
        self, tables: Sequence[Table] = TABLES, tracks_folder: str | None = None
    ) -> "StagedExport":
        """Stage the filtered records. Those needed for `tables` are parsed once and materialised; the rest stay lazy.

        Tracks go to scratch, or to a new `tracks_folder` partitioned by outcome so the stored partition can be published as is.
        """
        tracks, stored_folder = self.kept_tracks(), None
        needs_tracks = TRACKS in tables or TRACK_ARTISTS in tables
        if TRACKS in tables and tracks_folder:
            spark = tracks.sparkSession
            stored_folder = f"{tracks_folder}/outcome={staging.STORED}"
            tracks.write.partitionBy("outcome").parquet(tracks_folder)
            filesystem.make_folder(spark, stored_folder)
            tracks = spark.read.schema(tracks.schema).parquet(tracks_folder)
        elif needs_tracks:
            tracks = scratch_table(
                tracks.drop(*([] if TRACKS in tables else TRACKS.names[1:]))
            )
        artists, uncredited = self._stage_artists(
            tables, tracks if needs_tracks else self.credit_lists
        )
        return StagedExport(tracks, artists, self.order, uncredited, stored_folder)

    def _stage_artists(
        self, tables: Sequence[Table], credit_lists: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the credited artist records and, when loading all tables, the uncredited ones."""
        if set(tables) != set(TABLES):
            credited_artists = self.kept_artists(credit_lists)
            return (
                scratch_table(credited_artists)
                if ARTISTS in tables or ARTIST_GENRES in tables
                else credited_artists
            ), None
        credited_ids = _credited_ids(credit_lists).withColumn("credited", F.lit(True))
        artists = scratch_table(
            skew_join(
                staging.stage_artists(self.artists, self.genres),
                credited_ids,
                "ArtistId",
                "left",
            )
        )
        return artists.where("credited").drop("credited"), artists.where(
            "credited IS NULL"
        ).drop("credited")

    def catalogue(self, *track_columns: str, all_artists: bool = False) -> Catalogue:
        """Build the catalogue for analysis without running a load. Tracks is pruned to its id and `track_columns`.

        With `all_artists`, uncredited artists are included and artists are read lazily. This saves a join for jobs that
        access artists only through credits, or not at all.
        """
        tracks = scratch_table(
            self.kept_tracks().select(
                *self.order, "TrackId", *track_columns, "outcome", "items"
            )
        )
        staged_artists = staging.stage_artists(self.artists, self.genres)
        artists = (
            staged_artists
            if all_artists
            else scratch_table(self.kept_artists(tracks).drop("record"))
        )
        return StagedExport(tracks, artists, self.order).catalogue()


@dataclass(frozen=True)
class StagedExport:
    """Staged records that pass the filters, both valid and invalid.

    A load of all four tables also retains the `uncredited` artist records, since later tracks may reference them.
    If set, `stored_folder` contains exactly the tracks to load.
    """

    tracks: DataFrame
    artists: DataFrame
    order: tuple[str, ...]
    uncredited: DataFrame | None = None
    stored_folder: str | None = None

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self.tracks if entity == TRACK else self.artists

    def with_rows(self, entity: Entity, staged: DataFrame) -> "StagedExport":
        return (
            replace(self, tracks=staged, stored_folder=None)
            if entity == TRACK
            else replace(self, artists=staged)
        )

    def counts(self) -> DataFrame:
        return _compute_export_counts(self.tracks, self.artists)

    def credited_ids(self) -> DataFrame:
        return _credited_ids(self.tracks)

    def artist_records(self) -> DataFrame:
        """Return the valid artist records, credited or not, with their genres in `items`."""
        valid_records = union_all([self.artists, self.uncredited]).where(
            staging.is_stored()
        )
        return valid_records.select(*self.order, *ARTISTS.names, "items")

    def rows(self, table: Table) -> DataFrame:
        """Return the rows to load into `table`. Link table rows have an `item_no` but no row id yet."""
        entity = next(
            entity for entity in ENTITIES if table in (entity.table, entity.links)
        )
        valid_records = self[entity].where(staging.is_stored())
        if table == entity.links:
            return staging.link_rows(valid_records, entity.links, *self.order)
        return valid_records.drop("outcome", "items", "flawed", "record")

    def catalogue(self) -> Catalogue:
        return Catalogue(
            *map(self.rows, (TRACKS, TRACK_ARTISTS, ARTISTS, ARTIST_GENRES)), self.order
        )

    def faults(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """Return the quarantine rows for all validation errors in the given tables."""
        target_entities = [
            entity
            for entity in ENTITIES
            if entity.table in tables or entity.links in tables
        ]
        errors = union_all(
            staging.quarantine_rows(self[entity], entity, self.order)
            for entity in target_entities
        )
        return errors.where(F.col("target").isin([table.name for table in tables]))


def read_catalogue(
    spark: SparkSession, data_dir: str, *track_columns: str, all_artists: bool = False
) -> Catalogue:
    """Build the catalogue from the export in `data_dir`, with the given Tracks columns."""
    return Export.read(spark, data_dir).catalogue(
        *track_columns, all_artists=all_artists
    )


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid tracks from the export in `data_dir`. Intended for jobs that scan them only once."""
    return staging.stage_valid_tracks(read_dataset(spark, data_dir, "raw_tracks"))


def read_current_tracks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like `read_tracks`, but return only TrackId and the given columns from each track's latest record."""
    tracks = read_tracks(spark, data_dir).select(*EXPORT_ORDER, "TrackId", *columns)
    return get_latest_per_key(tracks, "TrackId", EXPORT_ORDER).drop(*EXPORT_ORDER)


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct credits from the export in `data_dir`. Intended for jobs that scan them only once."""
    return distinct_credits(
        staging.link_rows(read_tracks(spark, data_dir), TRACK_ARTISTS)
    )


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stored artist's distinct genres from `data_dir`. Intended for jobs that scan them only once."""
    return Export.read(spark, data_dir).stage(tables=()).catalogue().genres


def _credited_ids(credit_lists: DataFrame) -> DataFrame:
    return credit_lists.select(F.explode_outer("items").alias("ArtistId")).distinct()


def _compute_export_counts(credit_lists: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row with the counts of filtered tracks, distinct credited artist ids and matching artist records.

    Credit lists are never empty, so counting first items gives the track count and each input is read only once.
    """
    mentions = credit_lists.select(
        F.posexplode_outer("items").alias("position", "ArtistId")
    )
    counts_by_artist = (
        union_all([mentions, artists.select("ArtistId")])
        .groupBy("ArtistId")
        .agg(
            F.count_if(F.col("position") == 0).alias("leads"),
            (F.count("position") > 0).alias("credited"),
            (row_count() - F.count("position")).alias("records"),
        )
    )
    return counts_by_artist.where("credited").agg(
        total("leads").alias("tracks"),
        row_count().alias("distinct_artist_ids"),
        total("records").alias("artists"),
    )
