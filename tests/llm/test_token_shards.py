from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from linernotes.llm import queries
from linernotes.llm.grammar import Grammar
from linernotes.llm.token_shards import read_range, read_tokens, write_tokens
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    token_ids_crc32,
    documents,
    decode_token_ids,
    generate_text,
)

TOKEN_IDS = st.sampled_from([0, 1, 2, 300, 70_000, 2**32 - 1])
TOKEN_RUNS = st.tuples(st.lists(TOKEN_IDS, min_size=1, max_size=5), st.integers(1, 40))


@settings(max_examples=200)
@given(st.lists(TOKEN_RUNS, min_size=1, max_size=12), st.data())
def test_deserialized_grammar_decodes_any_range(runs, data):
    ids = [token for pattern, repeat_count in runs for token in pattern * repeat_count]
    grammar = Grammar.from_bytes(**Grammar.of(np.array(ids, np.uint32)).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_most_frequent_pair_becomes_first_rule():
    grammar = Grammar.of(
        np.array([7, 8, 1, 7, 8, 2, 7, 8, 3, 7, 8, 4, 7, 8], np.uint32)
    )
    assert (
        grammar.alphabet[grammar.lefts].tolist(),
        grammar.alphabet[grammar.rights].tolist(),
    ) == ([7], [8])
    assert grammar.lengths[grammar.sequence].tolist() == [2, 1, 2, 1, 2, 1, 2, 1, 2]


def test_repeated_passage_produces_nested_rules():
    passage = np.random.default_rng(1).integers(0, 50_000, 200).astype(np.uint32)
    grammar = Grammar.of(np.tile(passage, 500))
    assert len(grammar.sequence) < 100 and grammar.lengths.max() > 1000


def test_serialized_grammar_uses_under_two_bytes_per_token(sample_docs, encode):
    ids = np.concatenate([encode(doc["text"]) for doc in sample_docs[:400]]).astype(
        np.uint32
    )
    assert sum(map(len, Grammar.of(ids).to_bytes().values())) < 1.2 * len(ids)


def test_stored_sample_matches_tokenizer_output(spark, sample_dir, sample_docs, encode):
    tokens_by_doc = {
        doc["doc_id"]: encode(doc["text"]) + [2]
        for doc in sorted(sample_docs, key=lambda doc: doc["doc_id"])
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), token_ids_crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(queries.store_token_ids(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_across_shards_and_files(
    spark, many_partitions, tmp_path, tokenizer_path, encode
):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
        *[(-7 * n, generate_text(n)) for n in range(1, 60)],
    ]
    write_tokens(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        shard_tokens=500,
    )
    stored = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored), initial=0)
    )[:-1]
    assert Counter(
        (row.doc_id, *decode_token_ids(row.ids)) for row in stored
    ) == Counter((doc_id, *encode(text), 2) for doc_id, text in rows)

    all_tokens = [token for row in stored for token in decode_token_ids(row.ids)]
    for start, stop in [
        (0, 1),
        (777, 5000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (50, 50),
    ]:
        segments = sorted(
            read_range(spark, str(tmp_path), start, stop).collect(),
            key=lambda row: row.start,
        )
        assert [
            token for row in segments for token in decode_token_ids(row.ids)
        ] == all_tokens[start:stop]


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_path
):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_path, end_id=2)
    assert (
        read_tokens(spark, str(tmp_path)).collect()
        == read_range(spark, str(tmp_path), 0, 9).collect()
        == []
    )
    with pytest.raises(AnalysisException):
        write_tokens(
            documents(spark, [(1, "late")]), str(tmp_path), tokenizer_path, end_id=2
        )
