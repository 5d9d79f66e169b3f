"""Overwrite the warehouse tables with a full load of an export."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.concurrency import run_concurrently
from linernotes.operators.columns import union_all
from linernotes.operators.ordering import add_row_numbers
from linernotes.plans.export import Export, StagedExport
from linernotes.schemas import ARTISTS, ENTITIES, TABLES, TRACKS, LinkTable, Table
from linernotes.sinks.warehouse import (
    BROKEN_FILES,
    CREDITED_AT_LOAD,
    QUARANTINE,
    Warehouse,
    applied_messages_table,
)

log = logging.getLogger(__name__)


def validate_run_id(run_id: str | None) -> str | None:
    """Return the run id, raising ValueError if it is not safe to use in folder names."""
    if run_id is not None and not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", run_id):
        raise ValueError(f"a run id is made of letters, digits, - and _: {run_id!r}")
    return run_id


class LoadRun:
    """A single load run. Tables are written first and then published atomically, so a failed run changes nothing.

    Restarting with the same `run_id` reuses the tables that were already written. The id must therefore
    identify one specific input, such as a single day's export.
    """

    def __init__(
        self,
        staged: StagedExport,
        warehouse: Warehouse,
        tables: Sequence[Table] = TABLES,
        run_id: str | None = None,
        broken_files: DataFrame | None = None,
    ):
        self._staged = staged
        self._warehouse = warehouse
        self._tables = tables
        self._run_id = validate_run_id(run_id) or uuid.uuid4().hex
        self._last_ids: dict[str, int] = {}
        self._outputs: dict[str, Callable[[], DataFrame]] = {
            QUARANTINE: self._quarantine
        }
        self._outputs |= {table.name: partial(self._rows, table) for table in tables}
        if broken_files is not None:
            self._outputs[BROKEN_FILES] = lambda: broken_files
        if staged.uncredited is not None:
            self._outputs[warehouse.artist_records.name] = staged.artist_records
            self._outputs[CREDITED_AT_LOAD] = staged.credited_ids

    def write(self, *names: str) -> dict[str, str]:
        """Write the named tables concurrently, skipping any this run already wrote, and return their folders."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self._warehouse.spark,
                    *[partial(self._write, name) for name in names],
                ),
            )
        )

    def finish(self) -> None:
        """Write the remaining tables and publish all outputs, resetting generated ids and the feed history."""
        folders = self.write(*self._outputs)
        link_tables = [table for table in self._tables if isinstance(table, LinkTable)]
        watermarks = {
            table.row_id: self._last_id(table, folders[table.name])
            for table in link_tables
        }
        stale_tables = [
            BROKEN_FILES,
            *[
                applied_messages_table(entity)
                for entity in ENTITIES
                if entity.table in self._tables
            ],
        ]
        replaced_tables = [self._warehouse.keyed(table) for table in self._tables]
        if ARTISTS in self._tables:
            stale_tables.append(CREDITED_AT_LOAD)
            replaced_tables.append(self._warehouse.artist_records)
        for table in replaced_tables:
            reset_update = table.replacing_all(None)
            stale_tables += reset_update.replace
            watermarks |= reset_update.marks
        truncated_tables = {name: [] for name in stale_tables}
        self._warehouse.publish(
            truncated_tables | {name: [folder] for name, folder in folders.items()},
            watermarks,
        )

    def _write(self, name: str) -> str:
        if existing_folder := self._warehouse.finished_folder(name, self._run_id):
            log.info("run %s has already written %s", self._run_id, name)
            return existing_folder
        if name == TRACKS.name and self._staged.stored_folder:
            return self._staged.stored_folder
        return self._warehouse.write(name, self._outputs[name](), self._run_id)

    def _rows(self, table: Table) -> DataFrame:
        df = self._staged.rows(table)
        if isinstance(table, LinkTable):
            df, self._last_ids[table.name] = add_row_numbers(
                df, [*self._staged.order, "item_no"], table.row_id
            )
        return df

    def _last_id(self, table: LinkTable, folder: str) -> int:
        if table.name in self._last_ids:
            return self._last_ids[table.name]
        return self._warehouse.spark.read.schema(table.ddl).parquet(folder).count()

    def _quarantine(self) -> DataFrame:
        is_reloaded = F.col("target").isin([table.name for table in self._tables])
        return union_all(
            [
                self._warehouse.quarantine().where(~is_reloaded),
                self._staged.faults(self._tables),
            ]
        )


def load(
    export: Export, warehouse: Warehouse, tables: Sequence[Table] = TABLES
) -> Warehouse:
    """Overwrite the given tables with the export's rows, quarantining those that fail validation."""
    LoadRun(
        export.stage(tables, warehouse.new_folder(TRACKS.name)), warehouse, tables
    ).finish()
    return warehouse
