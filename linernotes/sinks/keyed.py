"""A merge-on-read table in which the cost of an upsert is proportional to the rows it changes.

Each change is a *revision* that appends its new rows to the table and the replaced keys to a delete log. A row is
stale once a later revision has logged its key, and readers filter it out. Compaction (`settling`) rewrites the table
without stale rows and clears the log.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes import filesystem
from linernotes.operators.sieve import bloom_left_join_parts
from linernotes.scratch import scratch_table
from linernotes.sinks.store import TableStore, Update, append_level

# Compact when the log exceeds both this size and this fraction of the table's size. Keys are much smaller than rows.
_LARGE_LOG_BYTES = 8 << 20
_LARGE_LOG_SHARE = 0.05


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in a `TableStore`. Its `key` column need not be unique."""

    store: TableStore
    name: str
    schema: str
    key: str

    @property
    def log(self) -> str:
        return f"{self.name}Replaced"

    @property
    def revision(self) -> int:
        return self.store.mark(f"{self.name}/revision")

    @property
    def is_settled(self) -> bool:
        return not self.store.folders(self.log)

    def rows(self) -> DataFrame:
        """Return the current rows. A small delete log is broadcast; a large one is joined using a Bloom filter."""
        return self._current(lambda df: df)

    def _current(
        self,
        transform: Callable[[DataFrame], DataFrame],
        known_current: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, applying `transform` to those shuffled for the join with a large delete log.

        Rows matching `known_current` skip that shuffle.
        """
        stored_df = self.stored_rows()
        is_stale = F.coalesce("revision", F.lit(0)) < F.coalesce("by", F.lit(0))
        if self.is_settled:
            return stored_df.drop("revision")
        log_df = self._logged()
        if self._bytes(self.log) <= _LARGE_LOG_BYTES:
            is_replaced = (F.col(self.key) == F.col("replaced")) & is_stale
            return stored_df.join(
                F.broadcast(log_df.toDF("replaced", "by")), is_replaced, "left_anti"
            ).drop("revision")
        latest_df = log_df.toDF(self.key, "by")
        # Keys are unique within a revision, so only a multi-revision log needs a shuffle to find the latest per key.
        if self.revision > self.store.mark(f"{self.name}/settled") + 1:
            latest_df = latest_df.groupBy(self.key).agg(F.max("by").alias("by"))
        parts = bloom_left_join_parts(
            stored_df, latest_df, log_df.count(), self.key, exempt=known_current
        )
        shuffled_df, unshuffled_df = (
            part.where(~is_stale).drop("revision", "by") for part in parts
        )
        return transform(shuffled_df).union(unshuffled_df)

    def stored_rows(self) -> DataFrame:
        """Return all stored rows, including stale ones. Upserted rows carry the `revision` that added them."""
        return self.store.read(self.name, f"{self.schema}, revision bigint")

    def as_sql(self, columns: list[str]) -> str:
        """Build a SQL query that reads `columns` of the current rows from the files. Requires a non-empty log."""
        folders = self.store.folders(self.name)
        names = ", ".join(f"`{name}`" for name in columns)
        base_folders = [folder for folder in folders if append_level(folder) is None]
        sources = {"0": base_folders, "revision": folders[len(base_folders) :]}
        selects = [
            f"SELECT {names}, {expr} AS revision FROM {_parquet_relation(paths)}"
            for expr, paths in sources.items()
            if paths
        ]
        return f"""
            SELECT {names} FROM ({" UNION ALL ".join(selects)}) stored
            LEFT ANTI JOIN {_parquet_relation(self.store.folders(self.log))} logged
            ON stored.{self.key} = logged.{self.key} AND stored.revision < logged.revision
        """

    def changed_since(self, revision: int) -> DataFrame | None:
        """Return the keys replaced after `revision`, or None if the log no longer covers that range."""
        if revision < self.store.mark(f"{self.name}/settled"):
            return None
        return self._logged().where(F.col("revision") > revision).select(self.key)

    def replacing(self, keys: DataFrame, rows: DataFrame) -> Update:
        """Build an update that deletes `keys` and inserts `rows`. `keys` must be distinct and cover all of `rows`."""
        revision = F.lit(self.revision + 1).cast("bigint").alias("revision")
        appends = {
            self.name: rows.select("*", revision),
            self.log: keys.select(self.key, revision),
        }
        return Update(
            append=appends, marks={f"{self.name}/revision": self.revision + 1}
        )

    def replacing_all(self, rows: DataFrame | None) -> Update:
        marks = {
            f"{self.name}/{mark}": self.revision + 1 for mark in ("revision", "settled")
        }
        return Update({self.name: rows, self.log: None}, marks=marks)

    def settling(self) -> Update:
        """Build an update that compacts the current rows into one folder and clears the delete log."""
        if self.is_settled:
            return Update()
        # Rows from the latest revision all have their keys in the log, but cannot have been replaced yet.
        is_latest = F.col("revision") == self.revision
        # Materialize the join first. Otherwise coalescing would push all of its work into a single write task.
        rows = self.store.in_large_files(
            self._current(scratch_table, is_latest), self.store.folders(self.name)
        )
        return Update(
            {self.name: rows, self.log: None},
            marks={f"{self.name}/settled": self.revision},
        )

    def settle_if_due(self) -> None:
        """Compact the table once enough changes have accumulated to amortize the cost of the rewrite."""
        log_bytes = self._bytes(self.log)
        if log_bytes > _LARGE_LOG_BYTES and log_bytes > _LARGE_LOG_SHARE * self._bytes(
            self.name
        ):
            self.store.apply(self.settling())

    def _bytes(self, table: str) -> int:
        return filesystem.size_in_bytes(self.store.spark, self.store.folders(table))

    def _logged(self) -> DataFrame:
        return self.store.read(self.log, f"{self.key} string, revision bigint")


def _parquet_relation(folders: list[str]) -> str:
    parent = folders[0].rpartition("/")[0]
    names = ",".join(folder.rpartition("/")[2] for folder in folders)
    return (
        "parquet.`"
        + f"{filesystem.escape_glob(parent)}/{{{names}}}".replace("`", "``")
        + "`"
    )
