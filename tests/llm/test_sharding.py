import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from linernotes.llm import queries
from linernotes.llm.sharding import (
    assign_shards,
    links_within_groups,
    compute_move_quotas,
)
from linernotes.operators.columns import create_small_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents


def links(spark, edges):
    return create_small_df(spark, edges, "node bigint, partner bigint")


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@settings(max_examples=300)
@given(
    arrays(np.int64, (5, 5), elements=st.integers(0, 60)),
    arrays(np.int64, 5, elements=st.integers(0, 20)),
)
def test_quotas_allow_all_swaps_and_respect_shard_capacity(
    requested_moves, spare_capacity
):
    quotas = compute_move_quotas(requested_moves, spare_capacity)
    assert (np.minimum(requested_moves, requested_moves.T) <= quotas).all() and (
        quotas <= requested_moves
    ).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= spare_capacity).all()


def test_sample_shards_are_balanced_and_colocate_identical_texts(
    spark, sample_dir, sample_docs
):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    shards_by_text = defaultdict(set)
    utf8_by_id = {doc["doc_id"]: doc["text"].encode() for doc in sample_docs}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in utf8_by_id.items()
    )
    assert_balanced_and_contiguous(rows, 16)
    for row in rows:
        shards_by_text[utf8_by_id[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_skewed_group_fills_one_shard_without_splitting_other_groups(
    spark, many_partitions
):
    docs = documents(
        spark,
        [
            (n, "hot" if n % 3 == 0 else f"text {n // 4 if n < 500 else n}")
            for n in range(1203)
        ],
    )
    rows = assign_shards(docs, links_within_groups(docs, F.col("text")), 8).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert (
        Counter(row.shard for row in rows if row.text == "hot").most_common(1)[0][1]
        >= 100
    )
    assert (
        len({(row.text, row.shard) for row in rows if row.text != "hot"})
        == len({row.text for row in rows}) - 1
    )


def test_swaps_colocate_communities_when_all_shards_are_full(spark):
    rng = random.Random(2)
    edges = [
        (node, 12 * (node // 12) + rng.randrange(12))
        for node in range(480)
        for _ in range(5)
    ]
    docs = documents(spark, [(n, "") for n in range(480)])
    rows = assign_shards(docs, links(spark, edges), 4, tolerance=0.2).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert_balanced_and_contiguous(rows, 4)
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)


def test_handles_edge_case_inputs_and_more_shards_than_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, "a"), (None, "a"), (1, "b"), (1, "c")]
    docs = documents(spark, rows)
    edges = [
        (9000, 9000),
        (9000, 1),
        (9000, None),
        (9001, 77),
        (9002, 9003),
        (9003, 9002),
    ]
    for num_shards in (3, 40):
        sharded_docs = assign_shards(
            docs, links(spark, edges[: 4 if num_shards == 40 else None]), num_shards
        )
        assert sharded_docs.columns == docs.columns and Counter(
            row[:2] for row in sharded_docs.collect()
        ) == Counter(rows)
        assert_balanced_and_contiguous(sharded_docs.collect(), num_shards)
    assert assign_shards(documents(spark, []), links(spark, edges), 4).collect() == []
