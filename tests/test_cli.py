"""Tests for the warehouse command-line interface."""

import uuid
from pathlib import Path

import pytest

from linernotes import cli
from linernotes.sinks.warehouse import Warehouse
from linernotes.streaming import jobs
from tests.compare import to_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_queries_are_listed_and_run_by_name(run, awkward_dir):
    descriptions = dict(line.split(": ", 1) for line in run("queries").splitlines())
    assert (
        descriptions.keys() == cli.named_queries().keys()
        and "None" not in descriptions.values()
    )
    assert "distinct_artist_ids" in run("query", "ingest_counts", awkward_dir)


def test_deliver_rejects_uninitialized_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        run("deliver", tmp_path, "jdbc:derby:memory:unused")


def test_creates_all_streaming_jobs_with_distinct_checkpoints(
    spark, tmp_path, awkward_dir
):
    warehouse = Warehouse(spark, str(tmp_path))
    streaming_jobs = [jobs.create(name, awkward_dir, warehouse) for name in jobs.NAMES]
    assert len(
        {job.checkpoint_location for job in streaming_jobs if job.stream.isStreaming}
    ) == len(jobs.NAMES)
