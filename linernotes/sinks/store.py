"""Parquet tables with atomic multi-table overwrites and appends.

Overwriting a folder in place loses the table if the job fails midway, and cannot update two tables atomically.
Instead, data is always written to a new folder, and a manifest committed last lists each table's folders. Readers see
either the old snapshot or the new one, never a mix. Each location supports one writer at a time.

Appends use tiered compaction: eight folders at one level are merged into one at the next. After n appends, a table has
at most 7 log8(n) appended folders and each row has been rewritten log8(n) times.
"""

import json
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linernotes import filesystem
from linernotes.concurrency import run_concurrently
from linernotes.operators.columns import create_empty_df, union_all
from linernotes.scratch import scratch_folder

FOLDERS_PER_LEVEL = 8
TARGET_FILE_BYTES = 256 << 20
# Allow files down to this size when writing larger ones would leave cores idle.
MIN_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class Update:
    """A multi-table change. Replacing a table with None truncates it. `marks` are integers saved in the manifest."""

    replace: Mapping[str, DataFrame | None] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def __or__(self, other: "Update") -> "Update":
        """Combine two updates, unioning any appends to the same table."""
        append = {**self.append, **other.append}
        for table in self.append.keys() & other.append.keys():
            append[table] = union_all([self.append[table], other.append[table]])
        return Update(
            {**self.replace, **other.replace}, append, {**self.marks, **other.marks}
        )

    def __bool__(self) -> bool:
        return bool(self.replace or self.append or self.marks)


def append_level(folder: str) -> int | None:
    """Return the compaction level of an appended folder, or None for a folder written by an overwrite."""
    match = re.search(r"/appended\.(\d+)\.\w+$", folder)
    return int(match[1]) if match else None


class TableStore:
    """A snapshot of the tables at one location, as of when this instance was opened, refreshed or last written to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self._manifest = {"version": 0, "tables": {}, "marks": {}}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest published by any job. Versions are contiguous, so exponential search finds it."""
        version, stride = self._manifest["version"], 1
        while stride:
            if filesystem.is_file(self.spark, self._manifest_path(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version > self._manifest["version"]:
            self._manifest = json.loads(
                filesystem.read_text(self.spark, self._manifest_path(version))
            )

    def folders(self, table: str) -> list[str]:
        return [
            f"{self.location}/{table}/{name}"
            for name in self._manifest["tables"].get(table, [])
        ]

    def live_folders(self) -> list[str]:
        """List all folders referenced by the manifest. Any others are orphans from earlier or incomplete runs."""
        return [
            folder
            for table in sorted(self._manifest["tables"])
            for folder in self.folders(table)
        ]

    def stored_folders(self, table: str) -> list[str]:
        """List all of a table's folders in storage, including unreferenced ones."""
        parent = f"{self.location}/{table}"
        return [
            f"{parent}/{name}" for name in filesystem.subfolders(self.spark, parent)
        ]

    def mark(self, name: str, default: int = 0) -> int:
        return self._manifest["marks"].get(name, default)

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it was never written. Missing columns are read as null."""
        folders = self.folders(table)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def apply(self, update: Update) -> None:
        """Write all tables in an update concurrently, then publish them atomically."""
        table_dfs = {
            table: df
            for table, df in {**update.replace, **update.append}.items()
            if df is not None
        }
        prefixes = {
            table: "appended.0" if table in update.append else "run"
            for table in table_dfs
        }
        writes = [
            partial(self.write, table, df, prefixes[table])
            for table, df in table_dfs.items()
        ]
        folders = {table: [] for table in update.replace} | {
            table: self.folders(table) for table in update.append
        }
        for table, folder in zip(table_dfs, run_concurrently(self.spark, *writes)):
            folders[table].append(folder)
        self.publish(folders, update.marks)
        for table, df in update.append.items():
            self._merge_newest(df.sparkSession, table)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return a DataFrame backed by the new files."""
        self.apply(Update({table: df}))
        return self.spark.read.schema(df.schema).parquet(*self.folders(table))

    def new_folder(self, table: str, run_id: str = "run") -> str:
        return filesystem.new_folder(f"{self.location}/{table}", run_id)

    def write(self, table: str, df: DataFrame, run_id: str = "run") -> str:
        """Stage `df` in a new folder, which is invisible to readers until it is published."""
        folder = self.new_folder(table, run_id)
        df.write.parquet(folder)
        return folder

    def finished_folder(self, table: str, run_id: str) -> str | None:
        """Return a folder completed by an earlier attempt of the same run, if any."""
        marker = filesystem.last_match(
            self.spark, f"{self.location}/{table}/{run_id}.*/_SUCCESS"
        )
        return marker and marker.removesuffix("/_SUCCESS")

    def publish(
        self, folders: Mapping[str, list[str]], marks: Mapping[str, int] | None = None
    ) -> None:
        """Commit the given folders as their tables' contents. Fails if another job has published a newer version."""
        names = {
            table: [self._name(table, path) for path in paths]
            for table, paths in folders.items()
        }
        manifest = {
            "version": self._manifest["version"] + 1,
            "tables": self._manifest["tables"] | names,
            "marks": self._manifest["marks"] | dict(marks or {}),
        }
        filesystem.write_new_text(
            self.spark,
            self._manifest_path(manifest["version"]),
            json.dumps(manifest, indent=2),
        )
        self._manifest = manifest

    def compact(self) -> None:
        """Rewrite each table fragmented by appends as a single folder of large files."""
        fragmented = [
            table
            for table, folders in self._manifest["tables"].items()
            if len(folders) > 1
        ]
        if fragmented:
            self.apply(
                Update(
                    {
                        table: self._merged(self.spark, self.folders(table))
                        for table in fragmented
                    }
                )
            )

    def sweep(self) -> list[str]:
        """Vacuum unreferenced folders written by this process, and return those left by other runs.

        Only safe when no job is reading an older snapshot or writing a new one.
        """
        unreferenced = []
        for table, names in sorted(self._manifest["tables"].items()):
            in_use = {name.partition("/")[0] for name in names}
            unreferenced += [
                folder
                for folder in self.stored_folders(table)
                if self._name(table, folder) not in in_use
            ]
        return [
            folder
            for folder in unreferenced
            if not filesystem.remove_if_owned(self.spark, folder)
        ]

    def in_large_files(self, df: DataFrame, folders: list[str]) -> DataFrame:
        """Coalesce `df` to a partition count based on the size of its source `folders` and the available cores."""
        total_bytes = filesystem.size_in_bytes(self.spark, folders)
        num_writers = min(
            self.spark.sparkContext.defaultParallelism, total_bytes // MIN_FILE_BYTES
        )
        if num_writers > 1:
            # Writing in parallel must not increase the file count. Discount one possibly empty file per folder.
            files = self.spark.read.schema(df.schema).parquet(*folders).inputFiles()
            num_writers = min(num_writers, len(files) - len(folders))
        return df.coalesce(
            max(1, num_writers, math.ceil(total_bytes / TARGET_FILE_BYTES))
        )

    def _merged(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return self.in_large_files(
            spark.read.option("mergeSchema", True).parquet(*folders), folders
        )

    def _merge_newest(self, spark: SparkSession, table: str) -> None:
        """Compact the newest level if it is full. Uses the appending session to keep the file encoding consistent."""
        folders = self.folders(table)
        older = folders[:-FOLDERS_PER_LEVEL]
        newest = folders[-FOLDERS_PER_LEVEL:]
        level = append_level(folders[-1])
        if list(map(append_level, newest)) == [level] * FOLDERS_PER_LEVEL:
            self.publish(
                {
                    table: [
                        *older,
                        self.write(
                            table, self._merged(spark, newest), f"appended.{level + 1}"
                        ),
                    ]
                }
            )
            self._merge_newest(spark, table)

    def _name(self, table: str, folder: str) -> str:
        return folder.removeprefix(f"{self.location}/{table}/")

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:012d}.json"


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in the shared scratch folder, for tables that need not outlive the application."""
    return TableStore(spark, scratch_folder(spark, "store"))
