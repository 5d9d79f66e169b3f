"""The catalogue warehouse: four tables, three views and a quarantine for rejected records."""

import hashlib
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from linernotes import filesystem
from linernotes.plans.catalogue import FILE_ORDER, Catalogue
from linernotes.plans.views import FOLLOWER_VIEW_COLUMNS, VIEWS, View
from linernotes.schemas import (
    ARTIST_GENRES,
    ARTISTS,
    TABLES,
    TRACK_ARTISTS,
    TRACKS,
    Entity,
    LinkTable,
    Table,
)
from linernotes.scratch import scratch_folder
from linernotes.sinks.keyed import KeyedTable
from linernotes.sinks.store import TableStore, Update

# Identifies a row's source: an export or file record, or a feed message. These columns are hidden from SQL users.
_LINEAGE_SCHEMA = "file string, record_no bigint, message_id bigint"
_ERROR_SCHEMA = "target string, item_no int, column_name string, reason string, raw_value string, record string"

QUARANTINE = "Quarantine"
BROKEN_FILES = "BrokenFiles"
CREDITED_AT_LOAD = "CreditedAtLoad"


def applied_messages_table(entity: Entity) -> str:
    """Return the name of the table that lists the feed messages merged since the last full load."""
    return f"{entity.table.name}Applied"


class Warehouse(TableStore):
    """A catalogue stored at one location. `prepare` also registers it as a SQL database with the given name.

    In addition to the four tables, it maintains `artist_records`, the current valid records of all artists, used to
    backfill newly credited artists at any time, and `track_followers`, a materialized copy of the followers view.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        super().__init__(spark, location)
        self.database = (
            database
            or f"catalogue_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        if not self.database.isidentifier():
            raise ValueError(f"not a database name: {self.database!r}")
        records_schema = f"{ARTISTS.ddl}, {_LINEAGE_SCHEMA}, items array<string>"
        followers_schema = (
            f"TrackId string, {TRACKS.ddl_of(FOLLOWER_VIEW_COLUMNS)}, Followers bigint"
        )
        self.artist_records = KeyedTable(
            self, "ArtistRecords", records_schema, "ArtistId"
        )
        self.track_followers = KeyedTable(
            self, "TrackFollowers", followers_schema, "TrackId"
        )

    def prepare(self) -> "Warehouse":
        """Create any missing tables, and create or replace the views. Idempotent within and across sessions."""
        self.create_tables()
        self.publish_views()
        return self

    def create_tables(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(f'{self.location}/_sql')}"
        )
        for table in TABLES:
            self._expose(table)

    def publish_views(self) -> None:
        for view in VIEWS:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.database}.{view.name} AS {view.in_database(self.database)}"
            )

    def publish(
        self, folders: Mapping[str, list[str]], marks: Mapping[str, int] | None = None
    ) -> None:
        """Publish new folders and point the SQL tables at them, so that existing views show the new rows."""
        super().publish(folders, marks)
        if self.spark.catalog.databaseExists(self.database):
            for table in TABLES:
                if table.name in folders and self._is_created(table):
                    self._expose(table)

    def apply(self, update: Update) -> None:
        super().apply(update)
        for table in self._keyed_tables():
            if table.log in update.append:
                table.settle_if_due()

    def compact(self) -> None:
        """Rewrite every changed table as a single folder of large files, dropping replaced and deleted rows."""
        if compaction := reduce(
            or_, (table.settling() for table in self._keyed_tables())
        ):
            self.apply(compaction)
        super().compact()

    def relation(self, relation: Table | View) -> DataFrame:
        """Read a table or view from the prepared database, as exposed to SQL users."""
        return self.spark.table(f"{self.database}.{relation.name}")

    def keyed(self, table: Table) -> KeyedTable:
        position_ddl = ", item_no int" if isinstance(table, LinkTable) else ""
        return KeyedTable(
            self, table.name, f"{table.ddl}, {_LINEAGE_SCHEMA}{position_ddl}", table.key
        )

    def rows(self, table: Table) -> DataFrame:
        """Return a table's current rows, including lineage columns."""
        return self.keyed(table).rows()

    def catalogue(self) -> Catalogue:
        return Catalogue(
            *map(self.rows, (TRACKS, TRACK_ARTISTS, ARTISTS, ARTIST_GENRES)), FILE_ORDER
        )

    def quarantine(self) -> DataFrame:
        """Return one row per validation error in the last load and later merges, with the full record as JSON."""
        return self.read(QUARANTINE, f"{_LINEAGE_SCHEMA}, {_ERROR_SCHEMA}")

    def broken_files(self) -> DataFrame:
        return self.read(BROKEN_FILES, "dataset string, file string, status string")

    def applied_messages(self, entity: Entity) -> DataFrame:
        return self.read(
            applied_messages_table(entity),
            f"{entity.key} string, changed_at timestamp, message_id bigint",
        )

    def credited_at_load(self) -> DataFrame:
        """Return the distinct `ArtistId`s, stored or not, credited on the tracks retained by the last full load."""
        return self.read(CREDITED_AT_LOAD, "ArtistId string")

    def _keyed_tables(self) -> list[KeyedTable]:
        return [*map(self.keyed, TABLES), self.artist_records, self.track_followers]

    def _is_created(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table.name}")

    def _expose(self, table: Table) -> None:
        """Register `table` as an external table, or as a merge-on-read view while it has uncompacted changes."""
        name = f"{self.database}.{table.name}"
        keyed_table = self.keyed(table)
        table_type = (
            self.spark.catalog.getTable(name).tableType
            if self._is_created(table)
            else None
        )
        # Dropping a view or an external table leaves the data files intact, but dropping a managed table deletes them.
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(
                f"{name} is somebody else's table; give the warehouse another database"
            )
        if table_type == ("VIEW" if keyed_table.is_settled else "EXTERNAL"):
            self.spark.sql(
                f"DROP {'VIEW' if keyed_table.is_settled else 'TABLE'} {name}"
            )
        if not keyed_table.is_settled:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {keyed_table.as_sql(table.names)}"
            )
        elif table_type == "EXTERNAL":
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {self._sql_location(table)}"
            )
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {self._sql_location(table)}"
            )

    def _sql_location(self, table: Table) -> str:
        (folder,) = self.folders(table.name) or [f"{self.location}/_sql/empty"]
        filesystem.make_folder(self.spark, folder)
        return _quote_sql_string(folder)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, for tables that need not outlive the application."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
