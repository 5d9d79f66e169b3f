"""Tests for the table store, database sink and document export."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linernotes.plans.export import Export
from linernotes.plans.load import load
from linernotes.schemas import TRACKS
from linernotes.sinks import documents, queries
from linernotes.sinks.store import TableStore, Update
from tests.compare import to_sorted_tuples
from tests.records import artist, create_dataset_df, track


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def ids(store, table_name):
    return [
        row_id for (row_id,) in to_sorted_tuples(store.read(table_name, "id bigint"))
    ]


def local(uri):
    return Path(uri.removeprefix("file:"))


def export(spark, tracks, artists):
    return Export(
        create_dataset_df(spark, "raw_tracks", tracks),
        create_dataset_df(spark, "raw_artists", artists),
    )


def test_replace_and_append_persist_after_reopening_store(spark, store):
    store.apply(
        Update(
            {"a": spark.range(2), "b": spark.range(2), "c": spark.range(2)},
            marks={"last": 1},
        )
    )
    append_update = Update(append={"c": spark.range(1)})
    store.apply(
        Update({"a": spark.range(5, 6), "b": None}) | append_update | append_update
    )

    reopened = TableStore(spark, store.location)
    assert [ids(reopened, table_name) for table_name in "abcd"] == [
        [5],
        [],
        [0, 0, 0, 1],
        [],
    ]
    assert reopened.mark("last") == 1

    reopened.compact()
    assert (len(reopened.folders("c")), ids(reopened, "c")) == (1, [0, 0, 0, 1])


def test_appended_folders_are_compacted_automatically(spark, store):
    max_folders = 0
    for i in range(200):
        store.apply(Update(append={"a": spark.range(i, i + 1, numPartitions=1)}))
        max_folders = max(max_folders, len(store.folders("a")))
    assert max_folders == 2 + 7 + 7 and len(store.folders("a")) == 3 + 1
    assert ids(TableStore(spark, store.location), "a") == list(range(200))


def test_failed_update_leaves_tables_unchanged(spark, store):
    store.save("a", spark.range(1))
    with pytest.raises(Exception, match="lost"):
        store.apply(
            Update(
                {
                    "a": spark.range(5),
                    "b": spark.range(1).select(
                        F.raise_error(F.lit("lost")).cast("int")
                    ),
                }
            )
        )
    assert ids(TableStore(spark, store.location), "a") == [0]


def test_commit_from_stale_writer_is_rejected(spark, store):
    TableStore(spark, store.location).save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        store.save("a", spark.range(5))
    store.refresh()
    assert ids(store, "a") == [0]


def test_nested_documents_are_partitioned_by_year_and_overwrite_previous_export(
    spark, store
):
    def publish(tracks):
        catalogue = export(
            spark, tracks, [artist("a", "pop", "folk", "pop"), artist("b")]
        ).catalogue(*TRACKS.names[1:])
        return documents.export_documents(
            documents.build_track_documents(catalogue), store
        )

    publish([track("old", release_date="1950")])
    output_dir = publish(
        [track("t1", "b", "unknown", "a"), track("t2", release_date="1999")]
    )

    (file,) = local(output_dir).glob("release_year=2001/*.json")
    document = json.loads(file.read_text())
    assert list(document) == [*TRACKS.names, "artists"]
    assert document["artists"] == [
        {"id": "a", "name": "Act a", "followers": 100, "genres": ["folk", "pop"]},
        {"id": "b", "name": "Act b", "followers": 100, "genres": []},
        {"id": "unknown"},
    ]
    assert to_sorted_tuples(
        documents.read_documents(store).select("TrackId", "release_year")
    ) == [("t1", 2001), ("t2", 1999)]
