from collections import Counter

import pytest

from linernotes.operators.joins import MAX_BROADCAST_ROWS
from linernotes.operators.sieve import (
    MAX_SIEVED_KEYS,
    bloom_left_join,
    matching,
    unmatched,
)
from linernotes.scratch import scratch_table
from linernotes.sinks import keyed
from linernotes.sinks.store import TableStore
from linernotes.streaming.runner import first_seen
from tests.cluster import count_shuffled_rows


@pytest.mark.parametrize("count", [100, MAX_BROADCAST_ROWS + 1, MAX_SIEVED_KEYS + 1])
def test_semi_and_anti_join_results_match_across_strategies(spark, count):
    left_df = spark.range(600).selectExpr(
        "id AS payload", "nullif(id % 200, 3) AS a", "string(id % 2) AS b"
    )
    right_df = spark.range(0, 300, 3).selectExpr("nullif(id, 3) AS a", "'1' AS b")
    join_keys = {tuple(key) for key in right_df.collect() if key.a is not None}
    all_rows = Counter(left_df.collect())
    matched_rows = Counter(
        matching(left_df, right_df, count, "a", "b").select(*left_df.columns).collect()
    )
    assert matched_rows and matched_rows == Counter(
        row for row in all_rows if (row.a, row.b) in join_keys
    )
    assert (
        Counter(unmatched(left_df, right_df, count, "a", "b").collect())
        == all_rows - matched_rows
    )
    assert (
        Counter(unmatched(left_df, right_df.limit(0), count, "a", "b").collect())
        == all_rows
    )


@pytest.mark.parametrize("count", [0, 1, MAX_SIEVED_KEYS + 1])
def test_bloom_left_join_has_left_join_semantics(spark, count):
    left_df = spark.range(40).selectExpr("id AS payload", "nullif(id % 20, 0) AS key")
    right_df = spark.range(7, 7 + bool(count)).selectExpr(
        "array(id, 1) AS notes", "id AS key"
    )
    expected = [
        (i, i % 20 or None, [7, 1] if count and i % 20 == 7 else None)
        for i in range(40)
    ]
    assert (
        sorted(bloom_left_join(left_df, right_df, count, "key").collect()) == expected
    )


@pytest.mark.parametrize("pick, expected", [(matching, 10_000), (unmatched, 90_000)])
def test_few_unmatched_rows_are_shuffled_when_keys_exceed_broadcast_limit(
    spark, configure, pick, expected
):
    configure(**{"spark.sql.autoBroadcastJoinThreshold": -1})
    df = scratch_table(spark.range(100_000).selectExpr("id", "string(id) AS payload"))
    key_count = MAX_BROADCAST_ROWS + 50_000
    result = pick(df, spark.range(0, 10 * key_count, 10), key_count, "id")
    assert len(result.collect()) == expected
    assert 10_000 <= count_shuffled_rows(result, "payload") < 11_000


def test_read_with_large_change_log_avoids_shuffling_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    def create_df(ids, payload):
        return spark.range(ids.start, ids.stop).selectExpr(
            "string(id) AS key", f"'{payload}' AS payload"
        )

    table = keyed.KeyedTable(
        TableStore(spark, str(tmp_path)), "Rows", "key string, payload string", "key"
    )
    table.store.apply(table.replacing_all(create_df(range(5000), "old")))
    table.store.apply(
        table.replacing(create_df(range(100), ""), create_df(range(60), "new"))
    )
    table.store.apply(
        table.replacing(create_df(range(20), ""), create_df(range(10), "newer"))
    )
    keys_by_payload = {
        "newer": range(10),
        "new": range(20, 60),
        "old": range(100, 5000),
    }
    expected = Counter(
        (str(key), payload) for payload, keys in keys_by_payload.items() for key in keys
    )
    assert Counter(table.rows().collect()) == expected
    monkeypatch.setattr(keyed, "_LARGE_LOG_BYTES", 0)
    df = table.rows()
    assert Counter(df.collect()) == expected
    assert 170 <= count_shuffled_rows(df, "payload") < 300


def test_batch_above_broadcast_limit_is_deduplicated_against_history(spark, tmp_path):
    def create_digests(start, stop):
        return spark.range(start, stop).selectExpr("id", "md5(string(id)) AS digest")

    store = TableStore(spark, str(tmp_path))
    store.apply(first_seen(create_digests(0, 50_000), store, "Seen", "digest")[1])
    new_df, _ = first_seen(
        create_digests(40_000, 50_000 + MAX_BROADCAST_ROWS), store, "Seen", "digest"
    )
    assert new_df.selectExpr("min(id)", "count(*)").first() == (
        50_000,
        MAX_BROADCAST_ROWS,
    )
