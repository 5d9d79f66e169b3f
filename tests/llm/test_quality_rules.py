import random
import re
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq

from linernotes.llm import queries
from linernotes.llm.quality_rules import assess
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
# Synthetic navigation, boilerplate and spam lines, keyed by the rule that should remove them.
LOW_QUALITY_SAMPLES = {
    "navigation": [
        "Home | News | Sport | Weather",
        "Shop > Garden > Hoses",
        " [Log in] ",
        "Read more...",
    ],
    "boilerplate": [
        "This site uses cookies.",
        "Please enable JavaScript to go on.",
        "© 2020. All rights reserved.",
    ],
    "punctuation": [
        "cheap watches best price buy",
        "WIN!! BIG!! NOW!!",
        "free$$$ money### here.***",
    ],
}


def brute_force_base_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(char in "#*$%&|<>" for char in text or ""), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_matches_brute_force_metrics_and_quality_labels(
    spark, sample_dir, sample_docs
):
    rows = {
        row.doc_id: row for row in queries.assess_quality(spark, sample_dir).collect()
    }
    assert sorted(row[:7] for row in rows.values()) == sorted(
        brute_force_base_metrics(d["doc_id"], d["text"]) for d in sample_docs
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        mean(
            row.kept == bool(quality)
            for row, quality in labelled_rows
            if row.n_words >= 50
        )
        >= 0.97
    )


def test_edge_case_rows_match_brute_force_metrics(spark):
    rng = random.Random(7)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "ab ", "\n", "\t", "#"], k=n % 70)))
        for n in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, generate_text(1)),
        (None, generate_text(1)),
        (-1, generate_text(2, 20_000) * 2),
    ]
    assert Counter(
        assess(documents(spark, rows)).select(*BASE_COLUMNS).collect()
    ) == Counter(brute_force_base_metrics(*row) for row in rows)


def test_each_rule_removes_only_matching_lines(spark):
    clean_text = f'{generate_text(1, 200)}\n\nPrices fell by 5% to $3.\n"Really?!" she said\nStep 1: wait\n東京です。'
    rows = [
        (doc_id, "\n".join([lines[0], clean_text, *lines[1:]]))
        for doc_id, lines in enumerate(LOW_QUALITY_SAMPLES.values())
    ]
    for row, (rule, lines) in zip(
        sorted(assess(documents(spark, rows)).collect()), LOW_QUALITY_SAMPLES.items()
    ):
        assert (row.text, row[f"n_{rule}_lines"], row.kept) == (
            clean_text,
            len(lines),
            True,
        )
        assert row.doc == row.words == row.lines == "extra"


def test_rejects_document_when_too_much_text_is_removed(spark):
    navigation_lines = [
        " | ".join(generate_text(seed, 5).split()) for seed in range(20)
    ]
    rows = [
        (1, "\n".join([generate_text("a"), *navigation_lines])),
        (2, "\n".join([generate_text("a"), *navigation_lines[:3]])),
        (3, None),
        (4, ""),
    ]
    actual = sorted(
        assess(documents(spark, rows))
        .select("doc_id", "text", "base_failed", "kept")
        .collect()
    )
    assert actual[:2] == [
        (1, generate_text("a"), False, False),
        (2, generate_text("a"), False, True),
    ]
    assert actual[2:] == [(3, None, True, False), (4, "", True, False)]


def test_runs_in_single_jvm_pass_and_handles_empty_input(spark, sample_dir):
    plan = get_executed_plan(
        assess(spark.read.parquet(f"{sample_dir}/documents.parquet")).where("kept")
    )
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("xxhash64") == 1
    assert assess(documents(spark, [])).collect() == []
