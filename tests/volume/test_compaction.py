import pytest

from linernotes import filesystem
from linernotes.sinks.store import TARGET_FILE_BYTES, Update, create_scratch_store


@pytest.mark.parametrize(("files_per_append", "most_files"), [(1, 1), (3, 4)])
def test_large_table_is_compacted_in_parallel_into_fewer_files(
    spark, monkeypatch, files_per_append, most_files
):
    store = create_scratch_store(spark)
    for start in (0, 60):
        store.apply(
            Update(
                append={"Numbers": spark.range(start, start + 60, 1, files_per_append)}
            )
        )
    monkeypatch.setattr(filesystem, "size_in_bytes", lambda *_: TARGET_FILE_BYTES)
    store.compact()
    df = store.read("Numbers", "id bigint")
    assert sorted(row.id for row in df.collect()) == list(range(120))
    assert len(df.inputFiles()) == min(
        most_files, spark.sparkContext.defaultParallelism
    )
