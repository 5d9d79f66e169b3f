"""Write a stream to a store, applying each micro-batch exactly once.

Messages can be arbitrarily late and none may be dropped, so there is no watermark and Spark's streaming state would
grow without bound. The jobs therefore keep their state in the store's tables, alongside their results, and commit both
atomically.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.operators.joins import broadcast_if_small, lacking
from linernotes.operators.sieve import matching
from linernotes.scratch import checkpoint, checkpoint_with_metrics, scratch_scope
from linernotes.sinks.store import TableStore, Update


@dataclass(frozen=True)
class StreamJob:
    """A stream, its target store, and a function that builds the store update for each micro-batch."""

    name: str
    stream: DataFrame
    store: TableStore
    update_for: Callable[[DataFrame], Update]

    @property
    def checkpoint_location(self) -> str:
        return f"{self.store.location}/_streams/{self.name}"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at an interval like '5 minutes', or process available data and stop."""
        writer = self.stream.writeStream.foreachBatch(self.process)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.checkpoint_location).start()

    def catch_up(self) -> TableStore:
        """Process all available data, then stop."""
        self.start().awaitTermination()
        return self.store

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's update with its batch ID for idempotency. Spark may replay the last batch after a crash."""
        # The stream has its own SparkSession. The default timestamp encoding prevents data skipping on time filters.
        batch.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        # A new checkpoint gets a new query ID and restarts batch IDs, so track progress per query ID.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"{self.name}/{query_id}"
        self.store.refresh()
        with scratch_scope(batch.sparkSession):
            if batch_id > self.store.mark(progress_key, default=-1) and (
                update := self.update_for(batch)
            ):
                self.store.apply(update | Update(marks={progress_key: batch_id}))


def first_seen(
    batch: DataFrame, store: TableStore, table: str, key: str = "message_id"
) -> tuple[DataFrame, Update]:
    """Deduplicate by key within and across batches. Return the new rows and an update recording their keys in `table`.

    Duplicates are combined before the shuffle, which streaming `dropDuplicates` does not do. Only the batch's key range
    is looked up, so as long as keys mostly increase, Parquet statistics skip nearly all of the history. The rest is
    filtered map-side.
    """
    deduplicated, key_stats = checkpoint_with_metrics(
        batch.dropDuplicates([key]), low=F.min(key), high=F.max(key), count=F.count(key)
    )
    if store.folders(table):
        seen_keys = store.read(table, deduplicated.select(key).schema.toDDL()).where(
            F.col(key).between(key_stats["low"], key_stats["high"])
        )
        duplicate_keys = matching(
            seen_keys, deduplicated.select(key), key_stats["count"], key
        )
        deduplicated = checkpoint(
            lacking(
                deduplicated,
                broadcast_if_small(duplicate_keys, key_stats["count"]),
                key,
            )
        )
    return deduplicated, Update(append={table: deduplicated.select(key)})
