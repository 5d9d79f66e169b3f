"""An append-only key set stored as LSM-style sorted runs: Parquet tables with the same bucketing and sort order."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import filesystem
from linernotes.operators.joins import get_shuffle_partitions


@dataclass(frozen=True)
class SortedRuns:
    """A persistent index of each distinct `key` seen so far and the `keeper` it was first added with.

    Each batch is shuffled once to match the runs' bucketing and merge-joined with them; runs are never reshuffled. The
    batch's new keys become a level-0 run, and two runs at the same level are compacted into one at the next level. After
    n batches there are about log2(n) runs, and a key has been rewritten about log2(n) times. The first batch fixes the
    bucket count at the session's number of shuffle partitions.

    A batch is committed by writing a manifest of the runs, so a failed batch has no effect and can be retried.
    Runs superseded by compaction remain in the folder until the caller deletes them.
    """

    spark: SparkSession
    folder: str

    def add(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Add a batch and return its rows with new keys. Batch ids start at 0, and `keys` must have one row per key.

        Idempotent: re-adding a committed batch returns the original result without reading `keys`.
        """
        if not filesystem.is_file(self.spark, self._manifest_path(batch_id)):
            previous_manifest = (
                self.manifest(batch_id - 1)
                if batch_id
                else {"buckets": get_shuffle_partitions(keys), "runs": []}
            )
            buckets = previous_manifest["buckets"]
            runs = self._compacted(previous_manifest["runs"], buckets)
            new_run = self._write(self.lacking(keys, runs, buckets), 0, buckets)
            manifest = {"buckets": buckets, "runs": [*runs, new_run]}
            filesystem.write_new_text(
                self.spark, self._manifest_path(batch_id), json.dumps(manifest)
            )
        manifest = self.manifest(batch_id)
        return self._read(manifest["runs"][-1], manifest["buckets"])

    def manifest(self, batch_id: int) -> dict:
        """Read a batch's manifest: the number of `buckets` and the `level` and `name` of its `runs`, oldest first."""
        if not filesystem.is_file(self.spark, self._manifest_path(batch_id)):
            raise ValueError(f"batch {batch_id} has not been added")
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(batch_id))
        )

    def lacking(self, keys: DataFrame, runs: list[dict], buckets: int) -> DataFrame:
        """Anti-join `keys` against `runs`, returning the rows whose key is not in any run."""
        keys = keys.repartition(buckets, "key")
        for run in runs:
            keys = keys.join(self._read(run, buckets).hint("merge"), "key", "left_anti")
        return keys

    def _compacted(self, runs: list[dict], buckets: int) -> list[dict]:
        while len(runs) > 1 and runs[-1]["level"] == runs[-2]["level"]:
            older, newer = (self._read(run, buckets) for run in runs[-2:])
            merged = older.join(
                newer.withColumnRenamed("keeper", "newer").hint("merge"), "key", "full"
            )
            merged = merged.select("key", F.coalesce("keeper", "newer").alias("keeper"))
            runs = [*runs[:-2], self._write(merged, runs[-1]["level"] + 1, buckets)]
        return runs

    def _write(self, df: DataFrame, level: int, buckets: int) -> dict:
        with self._table_name() as name:
            writer = df.write.format("parquet").bucketBy(buckets, "key").sortBy("key")
            writer.saveAsTable(name, path=self._path(name))
        return {"level": level, "name": name}

    def _read(self, run: dict, buckets: int) -> DataFrame:
        location = self._path(run["name"]).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (key binary, keeper bigint) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog entry. Dropping the table on exit keeps its files."""
        name = f"run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _path(self, name: str) -> str:
        return filesystem.qualify_path(self.spark, f"{self.folder}/{name}")

    def _manifest_path(self, batch_id: int) -> str:
        return self._path(f"batch-{batch_id}.json")
