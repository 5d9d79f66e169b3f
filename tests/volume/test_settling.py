import pytest

from linernotes.sinks import keyed
from linernotes.sinks.store import create_scratch_store
from tests.cluster import count_shuffled_rows, stored_steps


@pytest.mark.parametrize("large_log_bytes", [0, 1 << 20])
def test_compaction_write_tasks_read_no_shuffle_data(
    spark, monkeypatch, large_log_bytes
):
    monkeypatch.setattr(keyed, "_LARGE_LOG_BYTES", large_log_bytes)
    store = create_scratch_store(spark)
    table = keyed.KeyedTable(store, "Numbers", "name string, value bigint", "name")
    store.apply(
        table.replacing_all(
            spark.range(1000).selectExpr("string(id) AS name", "id AS value")
        )
    )
    updates_df = spark.range(500).selectExpr("string(id) AS name", "-id AS value")
    store.apply(table.replacing(updates_df, updates_df.where("value > -400")))
    compacted_df = table.settling().replace["Numbers"]
    assert sorted(row.value for row in compacted_df.collect()) == [
        *range(-399, 1),
        *range(500, 1000),
    ]
    assert count_shuffled_rows(compacted_df, "value") == 0


def numbers(spark, count, value):
    return spark.range(count).selectExpr("string(id) AS name", f"{value}L AS value")


@pytest.fixture
def replaced_once(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_LARGE_LOG_BYTES", 0)
    table = keyed.KeyedTable(
        create_scratch_store(spark), "Numbers", "name string, value bigint", "name"
    )
    table.store.apply(table.replacing_all(numbers(spark, 100, 0)))
    table.store.apply(table.replacing(numbers(spark, 100, 1), numbers(spark, 90, 1)))
    return table


def test_compacting_single_update_shuffles_only_replaced_rows(spark, replaced_once):
    with stored_steps(spark) as steps:
        compacted_df = replaced_once.settling().replace["Numbers"]
    assert [row.value for row in compacted_df.collect()] == [1] * 90
    assert count_shuffled_rows(steps[0], "value") == 100
    assert count_shuffled_rows(steps[0], "name") == 100 + 100


def test_latest_update_supersedes_earlier_rows_without_shuffling_new_rows(
    spark, replaced_once
):
    replaced_once.store.apply(
        replaced_once.replacing(numbers(spark, 50, 2), numbers(spark, 30, 2))
    )
    with stored_steps(spark) as steps:
        compacted_df = replaced_once.settling().replace["Numbers"]
    expected = [(i, 2) for i in range(30)] + [(i, 1) for i in range(50, 90)]
    assert (
        sorted((int(row.name), row.value) for row in compacted_df.collect()) == expected
    )
    assert count_shuffled_rows(steps[0], "value") == 100 + 90
