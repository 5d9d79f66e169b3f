"""Compact a warehouse after many small updates, and verify that its table contents are unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, total
from linernotes.operators.columns import union_all
from linernotes.plans.staging import REJECTED
from linernotes.schemas import TABLES, Table
from linernotes.scratch import checkpoint
from linernotes.sinks.warehouse import Warehouse


def compact_tables(
    spark: SparkSession, location: str, database: str | None = None
) -> list[str]:
    """Compact each table into a few large files, dropping superseded and deleted rows. Safe to interrupt and rerun.

    View results, tombstones and link id sequences are preserved. Obsolete directories written by this process are then
    deleted. Those written by other runs are no longer read, but this job does not own them, so it returns their paths
    instead of deleting them.
    """
    warehouse = Warehouse(spark, location, database)
    warehouse.compact()
    return warehouse.sweep()


def get_storage_stats(warehouse: Warehouse) -> DataFrame:
    """Snapshot each table's counts of stored `rows`, including obsolete ones, and non-empty `files`."""

    def get_table_stats(table: Table) -> DataFrame:
        reader = warehouse.spark.read.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        rows = reader.parquet(*warehouse.stored_folders(table.name)).select(
            "_metadata.file_path"
        )
        return rows.where(~F.col("file_path").contains(f"/outcome={REJECTED}/")).agg(
            F.lit(table.name).alias("relation"),
            row_count().alias("rows"),
            F.count_distinct("file_path").alias("files"),
        )

    return checkpoint(union_all(map(get_table_stats, TABLES)))


def compare_snapshots(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the `row_count` and `distinct_keys` of `after`, and `changed_rows` (added plus removed)."""
    signed = after.select(*table.names, F.lit(1).alias("sign")).union(
        before.select(*table.names, F.lit(-1))
    )
    counts = signed.groupBy(*table.names).agg(
        F.count_if(F.col("sign") > 0).alias("now"), F.sum("sign").alias("gained")
    )
    return counts.agg(
        F.lit(table.name).alias("relation"),
        total("now").alias("row_count"),
        F.count_distinct(F.when(F.col("now") > 0, F.col(table.key))).alias(
            "distinct_keys"
        ),
        total(F.abs("gained")).alias("changed_rows"),
    )
