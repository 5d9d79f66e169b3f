"""Queries that run the sinks against the export in a data folder."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.export import Export, read_catalogue
from linernotes.plans.load import load
from linernotes.schemas import TRACKS
from linernotes.scratch import checkpoint
from linernotes.sinks import documents
from linernotes.sinks.store import create_scratch_store
from linernotes.sinks.warehouse import create_scratch_warehouse


def export_track_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per track, read the documents back and return one summary row for each."""
    catalogue = read_catalogue(spark, data_dir, *TRACKS.names[1:], all_artists=True)
    store = create_scratch_store(spark)
    documents.export_documents(documents.build_track_documents(catalogue), store)
    return documents.summarize_documents(documents.read_documents(store))
