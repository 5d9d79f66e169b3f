import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from linernotes.llm import queries
from linernotes.llm.decontamination import (
    summarize_contamination,
    decontaminate,
    find_leaks,
)
from linernotes.operators.columns import create_small_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, words


def create_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def shingle_set(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_contamination(rows, items):
    item_shingles = [
        (item_id, item_set)
        for item_id, text in set(items)
        if (item_set := shingle_set(text))
    ]
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    containments = [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    ]
    return Counter(candidate for candidate in containments if candidate[2] >= 0.5)


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = Counter(
        leak[0]
        for leak in brute_force_contamination(
            [(doc["doc_id"], doc["text"]) for doc in sample_docs], items
        )
    )
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(rows) == len(sample_docs)
    assert (
        expected
        and {row.doc_id: row.n_items for row in rows if row.contaminated} == expected
    )


@pytest.mark.parametrize("index_chars", [10_000, 1_000_000])
def test_finds_exact_edited_and_split_items_of_varying_length(spark, index_chars):
    rng = random.Random(3)
    sizes = [5, 6, 9, 14, 20, 37, 70, 300, 1200] * 2
    items = [
        (item_id, " ".join(words(f"item {item_id}", size)))
        for item_id, size in enumerate(sizes)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, items[3][1]),
        (1, items[4][1].upper().replace(" ", ",\n")),
        *[(2, items[2][1])] * 2,
    ]
    for doc_id in range(10, 130):
        item_words = rng.choice(items)[1].split()
        filler = words(doc_id, rng.choice([20, 400, 5000]))
        for _ in range(rng.choice([0, 1, len(item_words) // 9])):
            item_words[rng.randrange(len(item_words))] = "edited"
        split_at = rng.choice([0, len(item_words) // 2])
        rows.append(
            (
                doc_id,
                " ".join(
                    item_words[:split_at]
                    + filler[:15]
                    + item_words[split_at:]
                    + filler[15:]
                ),
            )
        )
    items += [
        items[0],
        (None, items[1][1]),
        (90, None),
        (91, ""),
        (92, "?!"),
        (93, "one"),
        (94, "again " * 40),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        index_chars=index_chars,
    )
    assert Counter(
        leaks_df.select("doc_id", "item_id", "containment").collect()
    ) == brute_force_contamination(rows, items)


def test_drops_only_contaminated_rows(spark):
    item = generate_text("item", 30)
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(1)} {item}"),
            (1, generate_text(2)),
            (None, item),
            (None, generate_text(3)),
            (4, None),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(8, item), (7, item)])
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert set(clean_df.select("doc_id", "text").collect()) == {
        (1, generate_text(2)),
        (None, generate_text(3)),
        (4, None),
    }
    report = summarize_contamination(
        docs_df, find_leaks(docs_df, benchmark_df)
    ).collect()
    assert len(report) == 5 and {(1, True, 2, 7, 1.0), (1, False, 0, None, 0.0)} <= set(
        report
    )


def test_no_contamination_for_empty_or_punctuation_only_inputs(spark):
    assert (
        decontaminate(
            documents(spark, []), create_benchmark_df(spark, [(1, generate_text(1))])
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [(1, generate_text(1))]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            documents(spark, [(1, "?")]), create_benchmark_df(spark, [(1, "?")])
        ).count()
        == 1
    )
