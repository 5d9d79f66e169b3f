"""Helpers for simulating executor loss and measuring shuffles in a local Spark session."""

import threading
from contextlib import contextmanager
from unittest.mock import patch


@contextmanager
def losing_executors(spark):
    """Repeatedly simulate the loss of the only worker while jobs run, and yield the list of affected job IDs.

    Each loss invalidates all shuffle output: running tasks hit fetch failures and completed stages are recomputed. Each
    job is affected at most once, so none exhausts its retries.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = []
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures():
        while not stop_event.wait(0.05):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and set(active_job_ids).isdisjoint(affected_job_ids):
                scheduler.workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.extend(active_job_ids)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@contextmanager
def stored_steps(spark):
    """Yield a list capturing every DataFrame checkpointed or written in the block, for `count_shuffled_rows`."""
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    def capture_write(df):
        df.collect()
        captured_dfs.append(df)
        return original_write(df)

    with patch.object(df_class, "checkpoint", capture_checkpoint), patch.object(
        df_class, "write", property(capture_write)
    ):
        yield captured_dfs


def count_shuffled_rows(df, column):
    """Count the rows written by shuffles whose schema contains `column` when `df` was collected."""

    def count_in_subtree(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        shuffles_column = (
            plan.nodeName() == "Exchange" and column in plan.schema().toDDL()
        )
        rows_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())
