import random
from collections import Counter, defaultdict

import pytest

from linernotes.llm import queries
from linernotes.llm.line_dedup import remove_common_lines, remove_seen_lines
from linernotes.llm.sorted_runs import SortedRuns
from tests.llm.compare import get_reference_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    get_executed_plan,
    generate_text,
)


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = sorted(queries.remove_common_lines(spark, sample_dir).collect())
    assert actual == get_reference_rows(sample_dir, "documents_without_common_lines")


@pytest.mark.parametrize("batches", [1, 6])
def test_edge_cases_match_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(8)
    lines = [generate_text(seed, 6) for seed in range(150)]
    lines += [
        "",
        "x" * 19,
        "y" * 20,
        "😀" * 19,
        "é" * 20,
        "É" * 20,
        " " + "y" * 20,
        f" \t{lines[0].upper()}\r",
    ] * 3
    rows = [
        (n, "\n".join([*rng.choices(lines, k=4), *lines[: n % 3]]))
        for n in range(-20, 100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, lines[0]),
        (7, lines[0]),
        *[(200, generate_text("own", 6))] * 3,
        (1, f"{lines[0]}\nz\n" * 5000),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_common_lines(docs_df, batches=batches)
    assert deduped_df.columns == docs_df.columns and "Python" not in get_executed_plan(
        deduped_df
    )
    assert Counter(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    ) == Counter(brute_force_line_dedup(rows))


def test_empty_input_returns_no_rows_and_leaves_no_run_tables(spark):
    assert remove_common_lines(documents(spark, [])).collect() == []
    assert spark.catalog.listTables(pattern="run_*") == []


def test_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    old_line = generate_text("old", 8)
    new_line = generate_text("new", 8)

    def process_batch(batch_id, rows):
        deduped_df = remove_seen_lines(
            documents(spark, rows), SortedRuns(spark, f"{tmp_path}/it's here"), batch_id
        )
        return sorted(deduped_df.select("doc_id", "text").collect())

    assert process_batch(0, [(1, old_line), (2, old_line)]) == [(1, ""), (2, old_line)]
    assert (
        process_batch(1, [(3, f"{old_line}\n{new_line}")])
        == process_batch(1, [(3, f"{old_line}\n{new_line}")])
        == [(3, new_line)]
    )
    with pytest.raises(ValueError, match="batch 2"):
        process_batch(3, [(4, new_line)])


def test_sorted_runs_are_compacted_and_not_shuffled_in_joins(spark, tmp_path):
    def create_keys_df(n_keys):
        return spark.range(n_keys).selectExpr(
            "binary(string(id)) AS key", "id AS keeper"
        )

    runs = SortedRuns(spark, str(tmp_path))
    for batch_id in range(7):
        new_rows = runs.add(batch_id, create_keys_df(100 * (batch_id + 1))).collect()
        assert sorted(row.keeper for row in new_rows) == list(
            range(100 * batch_id, 100 * (batch_id + 1))
        )
    manifest = runs.manifest(6)
    assert [run["level"] for run in manifest["runs"]] == [2, 1, 0]
    plan = get_executed_plan(runs.lacking(create_keys_df(5), **manifest))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 1)
