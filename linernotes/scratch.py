"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linernotes import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_STATS_RESET_INTERVAL = 6
# Stored as a Spark local property so that a job's child threads inherit it.
_SCOPE_KEY = "linernotes.scratch.scope"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        if not current_dir.startswith(filesystem.qualify_path(spark, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(_local_folder().name)
    return sc.getCheckpointDir()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is deleted when this process exits."""
    return tempfile.TemporaryDirectory(prefix="linernotes-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, under the active scratch scope if there is one."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or shared_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables to a new folder that is deleted on exit. Results must be consumed within the scope."""
    sc = spark.sparkContext
    folder = filesystem.new_folder(shared_folder(spark), "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        filesystem.remove_if_owned(spark, folder)


def scratch_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly materialize `rows` as Parquet, giving downstream plans column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate its lineage. Cheaper than `scratch_table` when all columns are read."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    result_df = checkpoint(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return result_df, observation.get


def checkpoint_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with the count of rows matching `where` (all rows by default)."""
    result_df, metrics = checkpoint_with_metrics(
        rows, rows=F.count(F.lit(1)) if where is None else F.count_if(where)
    )
    return result_df, metrics["rows"]


def prepare_next_iteration(state: DataFrame, iteration: int) -> DataFrame:
    """Return a loop's checkpointed state for the next iteration, periodically resetting its size statistics.

    A checkpoint inherits its plan's size estimate, and every join multiplies the estimates. After about 15 iterations
    the planner would be handling numbers with millions of digits. Writing a scratch table restores an accurate size.
    """
    return scratch_table(state) if iteration % _STATS_RESET_INTERVAL == 0 else state
