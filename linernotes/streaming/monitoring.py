"""Hourly ingestion metrics for the track feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.plans.staging import OUTCOMES, stage_tracks
from linernotes.sinks.store import TableStore, Update
from linernotes.streaming.runner import StreamJob, first_seen

HOURLY_COUNTS = "HourlyCounts"
_COUNT_CATEGORIES = ("deletes", *OUTCOMES)


def hourly_counts_job(feed: DataFrame, store: TableStore) -> StreamJob:
    """Create a job that counts distinct messages by the UTC hour of `changed_at` and by load outcome.

    Counted message IDs are tracked in a store table. The hourly table is small, so each batch rewrites it in full.
    """

    def build_update(batch: DataFrame) -> Update:
        new_messages, seen_update = first_seen(batch, store, f"{HOURLY_COUNTS}Seen")
        counts = new_messages.groupBy(
            F.window("changed_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            row_count().alias("messages"),
            *[
                F.count_if(F.col("kind") == name).alias(name)
                for name in _COUNT_CATEGORIES
            ],
        )
        sums = [F.sum(name).alias(name) for name in ("messages", *_COUNT_CATEGORIES)]
        return seen_update | Update(
            {
                HOURLY_COUNTS: counts.union(hourly_counts(store))
                .groupBy("hour_start")
                .agg(*sums)
            }
        )

    category = (
        F.when(F.col("is_deleted"), "deletes").otherwise(F.col("outcome")).alias("kind")
    )
    return StreamJob(
        "hourly_counts",
        stage_tracks(feed).select("message_id", "changed_at", category),
        store,
        build_update,
    )


def hourly_counts(store: TableStore) -> DataFrame:
    counters_ddl = ", ".join(
        f"{name} bigint" for name in ("messages", *_COUNT_CATEGORIES)
    )
    return store.read(HOURLY_COUNTS, f"hour_start timestamp, {counters_ddl}")
