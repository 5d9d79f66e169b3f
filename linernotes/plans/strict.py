"""Strict (fail-fast) load: each dataset is loaded in order up to its first invalid record."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linernotes.concurrency import run_concurrently
from linernotes.operators.columns import union_all
from linernotes.plans.export import StagedExport
from linernotes.plans.staging import quarantine_rows
from linernotes.schemas import ENTITIES, Entity
from linernotes.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Failure:
    """The first record in a dataset with an invalid field or list item, and its first validation error."""

    entity: Entity
    order: tuple[str, ...]
    fault: Row

    def comes_later(self) -> Column:
        """Check whether a record sorts after the failed record."""
        return F.struct(*self.order) > F.struct(
            *[F.lit(self.fault[name]).alias(name) for name in self.order]
        )

    def __str__(self) -> str:
        error = self.fault
        location = ", ".join(f"{name} {error[name]}" for name in self.order)
        return f"{self.entity.dataset}, {location}: {error.target}.{error.column_name} is {error.reason} in {error.record}"


def find_first_failures(staged: StagedExport) -> list[Failure]:
    """Return the first failure of each dataset that has one."""
    tasks = [partial(_find_first_failure, staged, entity) for entity in ENTITIES]
    return [
        failure
        for failure in run_concurrently(staged.tracks.sparkSession, *tasks)
        if failure
    ]


def truncate_at_failures(staged: StagedExport, failures: list[Failure]) -> StagedExport:
    """Drop the records after each failure. A record with only item-level errors is kept, but yields no link rows."""
    for failure in failures:
        log.error("the load stops at %s", failure)
        max_length = failure.entity.links.item.max_length
        # Null out valid items so they yield no link rows, while invalid items keep their positions for the quarantine.
        invalid_items = F.transform(
            "items", lambda item: F.when(F.length(item) > max_length, item)
        )
        items = F.when(F.col("flawed"), invalid_items).otherwise(F.col("items"))
        truncated_df = staged[failure.entity].where(~failure.comes_later())
        staged = staged.with_rows(
            failure.entity, truncated_df.withColumn("items", items)
        )
    return staged


def summary(
    staged: StagedExport, failures: list[Failure], warehouse: Warehouse
) -> DataFrame:
    """Summarize a strict load per dataset: failed record number, rows stored and staged records skipped."""

    def summarize_entity(entity: Entity) -> DataFrame:
        failure = next(
            (failure for failure in failures if failure.entity == entity), None
        )
        dfs_by_metric = {
            "entity_rows": warehouse.rows(entity.table),
            "link_rows": warehouse.rows(entity.links),
            "skipped_records": staged[entity].where(
                failure.comes_later() if failure else F.lit(False)
            ),
        }
        return union_all(
            df.select(F.lit(name).alias("kind")) for name, df in dfs_by_metric.items()
        ).agg(
            F.lit(entity.dataset).alias("dataset"),
            F.lit(failure and failure.fault.record_no)
            .cast("bigint")
            .alias("failed_record_no"),
            *[F.count_if(F.col("kind") == name).alias(name) for name in dfs_by_metric],
        )

    return union_all(map(summarize_entity, ENTITIES))


def _find_first_failure(staged: StagedExport, entity: Entity) -> Failure | None:
    first_invalid_df = staged[entity].where("flawed").orderBy(*staged.order).limit(1)
    error = quarantine_rows(first_invalid_df, entity, staged.order).first()
    return error and Failure(entity, staged.order, error)
