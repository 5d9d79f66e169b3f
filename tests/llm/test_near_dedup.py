import random
import re
from collections import Counter
from itertools import combinations

import pytest

from linernotes.llm import queries
from linernotes.llm.components import contract_graph
from linernotes.llm.crowds import hub_pairs, find_candidate_pairs, postings
from linernotes.llm.lsh_forest import Forest
from linernotes.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from linernotes.operators.columns import create_small_df
from linernotes.operators.graphs import resolve_components
from tests.llm.compare import get_reference_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    words,
)


def shingle_set(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        hash(tuple(tokens[start : start + 5]))
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(rows, threshold_pct):
    shingle_sets = [shingle_set(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), component_id, doc_id == component_id


def apply_random_edits(base_tokens, rng, n_edits):
    tokens = list(base_tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.choice([1, 1, 1, 4])] = rng.choice(
            [["x"], ["y"], [], ["x", "z"]]
        )
    return " ".join(tokens)


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = sorted(queries.near_duplicate_groups(spark, sample_dir).collect())
    assert actual == get_reference_rows(sample_dir, "near_duplicate_groups")


@pytest.mark.parametrize(
    "percent, forest", [(85, None), (80, Forest(trees=40, leaf_size=2, block_rows=700))]
)
def test_large_clusters_chains_and_edge_cases_match_brute_force(spark, percent, forest):
    rng = random.Random(percent)
    original = words(1, 150)
    omitted_original = words(2, 150)
    chain = words(3, 600)
    boundary = words(4, 104)
    texts = [
        " ".join(original),
        *(apply_random_edits(original, rng, rng.randint(1, 6)) for _ in range(400)),
    ]
    texts += [
        apply_random_edits(omitted_original, rng, rng.randint(2, 4)) for _ in range(300)
    ]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 400, 10)]
    texts += [
        " ".join(boundary),
        " ".join(boundary[: percent + 4]),
        " ".join(boundary[101 - percent :]),
        *[generate_text("copy")] * 300,
    ]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    rows += [
        *EDGE_CASE_ROWS,
        (8000, " ONE "),
        (8001, ""),
        (8002, EDGE_CASE_ROWS[-1][1] + " more"),
        *[(8003, generate_text(5))] * 2,
    ]
    rows += [
        (8003, generate_text("copy")),
        (None, generate_text("copy")),
        (None, generate_text(6)),
    ]
    actual = near_duplicate_groups(documents(spark, rows), percent, forest=forest)
    actual = actual.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(actual) == Counter(brute_force_duplicate_groups(rows, percent))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, deduped_df.collect()) == (docs_df.columns, [])


def test_lsh_tree_splits_only_oversized_leaves(spark):
    labels = "A bbbbbb1 bbbbbb2 bbbbbb3 ccccc ddddddx1 ddddddx2 ddddddx3 ddddddy1 ddddddy2 z".split()
    signatures = [(node, label.ljust(15).encode()) for node, label in enumerate(labels)]
    signatures_df = create_small_df(spark, signatures, "node bigint, signature binary")
    rows = Forest(trees=1, leaf_size=3).neighbours(signatures_df).collect()
    shallow_pairs = {(1, 2, 6), (1, 3, 6), (2, 3, 6)}
    deep_pairs = {(5, 6, 7), (5, 7, 7), (6, 7, 7), (8, 9, 7), (7, 8, 6)}
    assert {
        row for row in rows if row.partner is not None
    } == shallow_pairs | deep_pairs
    assert {row.node for row in rows if row.partner is None} == {0, 5, 6, 7, 8, 9, 10}


def test_near_duplicate_cluster_needs_one_pair_per_member(spark):
    rng = random.Random(9)
    base_shingles = list(range(100))
    shingle_sets = [(0, base_shingles)]
    for node in range(1, 2000):
        n_edits = rng.choice([5, 10, 30])
        shingle_sets.append(
            (
                node,
                rng.sample(base_shingles, 100 - n_edits)
                + [1000 * node + i for i in range(n_edits)],
            )
        )
    shingles_df = create_small_df(
        spark, shingle_sets, "node bigint, shingles array<bigint>"
    )
    postings_df = postings(shingles_df, 85)
    assert set(postings_df.collect()) == set(
        postings(shingles_df, 85, most_hot=90).collect()
    )
    edges_df = hub_pairs(postings_df)
    assert set(edges_df.collect()) == {
        (0, node) for node, shingles in shingle_sets[1:] if shingles[94] < 100
    }
    assert (
        find_candidate_pairs(
            resolve_components(postings_df, contract_graph(edges_df)), shingles_df, 85
        ).count()
        == 0
    )


def test_candidate_pairs_exclude_dissimilar_sets_with_shared_segments(spark):
    rng = random.Random(10)
    segments = [[rng.getrandbits(63) for _ in range(40)] for _ in range(12)]
    shingle_sets = [
        (node, sum(selected, []))
        for node, selected in enumerate(combinations(segments, 5))
    ]
    shingles_df = create_small_df(
        spark,
        [*shingle_sets, (-1, shingle_sets[7][1][9:])],
        "node bigint, shingles array<bigint>",
    )
    assert set(
        find_candidate_pairs(
            resolve_components(postings(shingles_df, 80), []), shingles_df, 80
        ).collect()
    ) == {(-1, 7)}


def test_finds_connected_components_larger_than_task_edge_limit(spark):
    path_nodes = random.Random(4).sample(range(600), 600)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(1000, leaf) for leaf in range(1001, 1400)],
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    edges_df = create_small_df(spark, edges, "node bigint, partner bigint").repartition(
        8
    )
    nodes_df = create_small_df(
        spark,
        [(node,) for node in {endpoint for edge in edges for endpoint in edge}],
        "node bigint",
    )
    passes = contract_graph(edges_df, links_per_task=150)
    assert 1 < len(passes) < 10
    assert sorted(
        Counter(
            row.group for row in resolve_components(nodes_df, passes).collect()
        ).values()
    ) == [1, 2, 400, 600]
