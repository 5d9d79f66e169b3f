"""Load, maintain and analyse a music catalogue with Spark."""

import argparse
import importlib
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from linernotes.analyses import ANALYSES
from linernotes.changes import credited_artists, followers_table, tidying
from linernotes.plans import ingest
from linernotes.plans.staging import GENRE_READERS, MIN_DURATION_MS
from linernotes.scratch import scratch_scope
from linernotes.session import create_session
from linernotes.sinks import documents
from linernotes.sinks.database import Database
from linernotes.sinks.warehouse import Warehouse
from linernotes.sources.datasets import read_dataset
from linernotes.streaming import jobs

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "sinks",
    "quality",
    "reports",
    "changes",
    "streaming",
    "network",
    "models",
)
_CREDENTIALS = {"user": "LINERNOTES_JDBC_USER", "password": "LINERNOTES_JDBC_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    try:
        with (
            nullcontext()
            if options.command is _queries
            else scratch_scope(create_session())
        ):
            options.command(options)
    except ValueError as refusal:
        sys.exit(f"linernotes: {refusal}")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's `queries` module."""
    modules = [
        importlib.import_module(f"linernotes.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _ingest(options: argparse.Namespace) -> None:
    """Replace the warehouse's tables with a track export and an artist export in CSV."""
    settings = ingest.Options(
        options.min_duration_ms, options.genres, options.on_error, options.run_id
    )
    run = ingest.ingest_folders if options.deliveries else ingest.ingest_exports
    run(options.tracks, options.artists, _warehouse(options), settings)


def _merge(options: argparse.Namespace) -> None:
    """Apply both feeds of a data folder to the warehouse, adding and removing artists as credits come and go."""
    warehouse = _require_loaded_warehouse(options)
    track_feed = read_dataset(warehouse.spark, options.data, "track_feed")
    artist_feed = read_dataset(warehouse.spark, options.data, "artist_feed")
    credited_artists.merge_feeds(warehouse, track_feed, artist_feed)


def _refresh(options: argparse.Namespace) -> None:
    """Bring the stored copy of the followers view up to date, and show the difference."""
    _write_or_show(followers_table.refresh(_require_loaded_warehouse(options)), options)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    job = jobs.create(
        options.job, options.source, _warehouse(options), options.merge_every
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse's tables and views, its quarantine and its broken_files."""
    warehouse = _require_loaded_warehouse(options).prepare()
    warehouse.quarantine().createOrReplaceTempView("quarantine")
    warehouse.broken_files().createOrReplaceTempView("broken_files")
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _analyse(options: argparse.Namespace) -> None:
    """Run a check, a report or a network analysis on the warehouse's tables."""
    _write_or_show(
        ANALYSES[options.name](_require_loaded_warehouse(options).catalogue()), options
    )


def _deliver(options: argparse.Namespace) -> None:
    """Give a JDBC database the tables and views, as LINERNOTES_JDBC_USER with LINERNOTES_JDBC_PASSWORD."""
    credentials = {
        name: os.environ[variable]
        for name, variable in _CREDENTIALS.items()
        if variable in os.environ
    }
    Database(options.url, credentials, options.connections).deliver(
        _require_loaded_warehouse(options)
    )


def _export(options: argparse.Namespace) -> None:
    """Write one JSON document per track, and print the folder that holds them."""
    warehouse = _require_loaded_warehouse(options)
    print(
        documents.export_documents(
            documents.build_track_documents(warehouse.catalogue()), warehouse
        )
    )


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the changed tables in few files, and print the outdated folders of earlier runs, which can go."""
    warehouse = _require_loaded_warehouse(options)
    for folder in tidying.compact_tables(
        warehouse.spark, warehouse.location, options.database
    ):
        print(f"outdated: {folder}")


def _query(options: argparse.Namespace) -> None:
    """Run a named query on the raw datasets of a data folder."""
    _write_or_show(
        named_queries()[options.name](create_session(), options.data), options
    )


def _queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(create_session(), options.warehouse, options.database)


def _require_loaded_warehouse(options: argparse.Namespace) -> Warehouse:
    """Guards against a mistyped location, which would otherwise pass for an empty catalogue."""
    warehouse = _warehouse(options)
    if not warehouse.live_folders():
        raise ValueError(f"nothing has been loaded at {warehouse.location}")
    return warehouse


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linernotes", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="the folder that holds the tables")
    stored.add_argument(
        "--database",
        help="its name in the SQL catalog; by default derived from the folder",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--output", help="a new folder for the whole result, as Parquet")
    shown.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows to print if there is no --output",
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(command=run)
        return added

    loading = command(_ingest, stored)
    loading.add_argument("tracks", help="a CSV file, or a folder of them")
    loading.add_argument("artists", help="a CSV file, or a folder of them")
    loading.add_argument(
        "--deliveries",
        action="store_true",
        help="judge each file by itself and skip broken ones",
    )
    loading.add_argument(
        "--on-error", choices=ingest.ERROR_POLICIES, default="quarantine"
    )
    loading.add_argument("--genres", choices=GENRE_READERS, default="list")
    loading.add_argument("--min-duration-ms", type=int, default=MIN_DURATION_MS)
    loading.add_argument(
        "--run-id",
        help="names this input, so that a restarted run keeps its finished tables",
    )

    command(_merge, stored).add_argument(
        "data", help="the folder with track_feed.parquet and artist_feed.parquet"
    )

    streaming = command(_stream, stored)
    streaming.add_argument("job", choices=jobs.NAMES)
    streaming.add_argument(
        "source", help="the data folder with the feeds; for csv-drops, the drop folder"
    )
    streaming.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    streaming.add_argument(
        "--merge-every",
        type=int,
        default=1,
        help="how many batches an upsert job merges at once",
    )

    command(_sql, stored, shown).add_argument("statement")
    command(_analyse, stored, shown).add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of %(choices)s"
    )

    delivering = command(_deliver, stored)
    delivering.add_argument("url", help="a JDBC address")
    delivering.add_argument("--connections", type=int, default=4, help="per table")

    command(_refresh, stored, shown)
    command(_export, stored)
    command(_compact, stored)

    querying = command(_query, shown)
    querying.add_argument("name", choices=named_queries(), metavar="name")
    querying.add_argument("data", help="the folder with the raw datasets")
    command(_queries)
    return parser
