from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linernotes.operators import sieve
from linernotes.operators.columns import create_small_df
from linernotes.scratch import scratch_table
from tests.cluster import losing_executors
from tests.llm.made_up import EDGE_CASE_ROWS, documents, decode_token_ids, generate_text

BENCHMARK_ITEM = generate_text("exam question", 25)
FOOTER = generate_text("footer", 9)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def with_null_metadata_columns(docs):
    null_string = F.lit(None).cast("string")
    return docs.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": null_string.cast("bigint"),
        }
    )


@pytest.mark.parametrize(
    "most_sent", [sieve.MAX_BROADCAST_ROWS, 1], ids=["keys sent", "keys sieved"]
)
def test_packed_sequences_reflect_every_stage(
    spark, data_dir, encode, monkeypatch, most_sent
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_ROWS", most_sent)
    rows = [
        (n, f"Home | News | Shop\n{generate_text(n, 200)}\n{FOOTER}") for n in (1, 2, 3)
    ]
    rows += [
        (4, generate_text(1, 200).replace(".", " too.", 1)),
        (5, f"{generate_text(5)} {BENCHMARK_ITEM}"),
    ]
    rows += [
        (6, "buy!! " * 99),
        (None, generate_text(7)),
        (8, generate_text(2, 200)),
        (9, f"{BENCHMARK_ITEM} {generate_text(9)}"),
    ]
    with_null_metadata_columns(documents(spark, rows + EDGE_CASE_ROWS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokens_by_doc = defaultdict(list)
    for segment in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += decode_token_ids(segment.ids)
    expected_docs = [
        (1, generate_text(1, 200)),
        (2, generate_text(2, 200)),
        (3, f"{generate_text(3, 200)}\n{FOOTER}"),
        (None, generate_text(7)),
        EDGE_CASE_ROWS[-1],
    ]
    assert tokens_by_doc == {
        doc_id: encode(text) + [0] for doc_id, text in expected_docs
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(1)),
        (2, generate_text(2)),
        (2, generate_text(2)),
    ]
    docs = with_null_metadata_columns(documents(spark, rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir).collect()
        assert len(result) == {"quality_rules": 4, "near_dedup": len(rows) - 1}.get(
            name, len(rows)
        )
        assert all(
            row[2:] == (None, None, None if row.text is None else len(row.text))
            for row in result
        )
    assert corpus_pipeline.pack(spark, docs, data_dir).where(
        "start = 0"
    ).count() == len(rows)


def test_empty_input_produces_empty_output(spark, data_dir):
    docs = with_null_metadata_columns(documents(spark, []))
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, data_dir))
    assert docs.collect() == []


def test_executor_loss_does_not_drop_or_duplicate_tokens(spark, data_dir, encode):
    bodies = [
        f"{generate_text(n % 20, 200, line_words=200)} copy{n}." for n in range(60)
    ]
    rows = [
        *((n, f"{body}\n{FOOTER}") for n, body in enumerate(bodies)),
        (60, f"{generate_text(60)} {BENCHMARK_ITEM}"),
    ]
    with_null_metadata_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with losing_executors(spark) as injected_failures:
        segments = corpus_pipeline.run(spark, data_dir).collect()
    tokens_by_doc, position = defaultdict(list), 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 1024)
        tokens_by_doc[segment.doc_id] += decode_token_ids(segment.ids)
        position += segment.length
    assert injected_failures and tokens_by_doc == {
        doc_id: encode(body) + [0] for doc_id, body in enumerate(bodies[:20])
    }
