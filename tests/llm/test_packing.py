from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linernotes.llm import queries
from linernotes.llm.packing import pack, build_sequences
from linernotes.llm.tokens import Encoder, tokenizer_file
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    token_ids_crc32,
    documents,
    decode_token_ids,
    get_executed_plan,
)

FRAGMENTS = [
    *" \n\t\r.,!?'<|0a7Zé×  　\u0085\x1c東😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_path):
    return Encoder(spark, tokenizer_path, end_id=7)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        encode(text) + [7] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in EDGE_CASE_TEXTS
    ]
    assert [
        ids.tolist()
        for ids in Encoder(spark, path, 1).encode(pa.array(EDGE_CASE_TEXTS))
    ] == expected


def assert_contiguous_and_full(segments, seq_length):
    token_counts = Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            segment.offset == token_counts[segment.sequence_id] and segment.length > 0
        )
        token_counts[segment.sequence_id] += segment.length
    assert list(token_counts) == list(range(len(token_counts)))
    assert (
        set(list(token_counts.values())[:-1]) == {seq_length}
        and token_counts[len(token_counts) - 1] <= seq_length
    )


def test_every_sample_token_is_packed_exactly_once(
    spark, sample_dir, sample_docs, encode
):
    segments = queries.pack_sequences(spark, sample_dir).collect()
    expected = {doc["doc_id"]: encode(doc["text"]) + [0] for doc in sample_docs}
    packed_counts = Counter()
    for segment in sorted(segments):
        ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == token_ids_crc32(
            ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert_contiguous_and_full(segments, 1024)


def test_edge_cases_round_trip_through_packed_sequences(spark, tokenizer_path, encode):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
    ]
    segments_df = pack(
        documents(spark, rows, partitions=20), tokenizer_path, length=100, end_id=50256
    )
    assert_contiguous_and_full(segments_df.collect(), 100)
    assert "Exchange hashpartitioning" not in get_executed_plan(segments_df)
    unpacked = defaultdict(list)
    for sequence in sorted(build_sequences(segments_df, 100).collect()):
        for segment in sequence.boundaries:
            if segment.start == 0:
                unpacked[segment.doc_id].append([])
            unpacked[segment.doc_id][-1] += decode_token_ids(sequence.ids)[
                segment.offset : segment.offset + segment.length
            ]
    actual = Counter(
        (doc_id, tuple(ids))
        for doc_id, token_lists in unpacked.items()
        for ids in token_lists
    )
    assert actual == Counter((doc_id, (*encode(text), 50256)) for doc_id, text in rows)


@pytest.mark.parametrize(
    "text, expected",
    [("a b", [64, 275, 0, 9, 9, 9, 9, 9]), ("a b c", [64, 275, 269, 0])],
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, tokenizer_path, text, expected
):
    (sequence,) = build_sequences(
        pack(documents(spark, [(1, text)]), tokenizer_path, length=8), 8, pad_id=9
    ).collect()
    assert decode_token_ids(sequence.ids) == expected


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert build_sequences(pack(documents(spark, []), tokenizer_path)).collect() == []
