import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linernotes.llm import queries
from linernotes.llm.language_id import predict, train
from linernotes.llm.suffix_automaton import count_phrases, transitions
from linernotes.operators.columns import create_small_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents

ENGLISH_TEXT = "the weather is nice and the children are playing in the garden while their mother reads the paper"
GERMAN_TEXT = "das wetter ist schön und die kinder spielen im garten während ihre mutter die zeitung liest"


def create_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


def greedy_phrases(text, reference):
    n_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        n_phrases, start = n_phrases + 1, stop
    return n_phrases


@settings(max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", min_size=1, max_size=60))
def test_automaton_phrase_count_matches_substring_search(reference, text):
    byte_matrix = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert count_phrases(transitions(reference.encode()), byte_matrix).tolist() == [
        greedy_phrases(text, reference)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_docs):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    rows = queries.identify_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark):
    model = train(
        create_labelled_df(
            spark,
            [
                ("en", ENGLISH_TEXT),
                ("de", GERMAN_TEXT),
                (None, "ignored"),
                ("xx", None),
                ("yy", "12"),
            ],
        )
    )
    mostly_german = f"{ENGLISH_TEXT} " * 50 + f"{GERMAN_TEXT} " * 500
    rows = [
        *EDGE_CASE_ROWS,
        (1, "The CHILDREN, the garden!"),
        (2, mostly_german),
        (3, "12 + 34 €"),
        *[(None, GERMAN_TEXT)] * 2,
    ]
    predictions = predict(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows)
    assert [by_id[doc_id].lang_pred for doc_id in (1, 2, None)] == ["en", "de", "de"]
    assert {row.doc_id for row in predictions if row[1:3] == ("und", 0)} == {
        3,
        9000,
        9001,
        9002,
        9003,
    }
    text = "the children the garden "
    bits = [
        greedy_phrases(text.encode(), reference.encode())
        * math.log2(len(reference.encode()) + 1)
        for reference in (ENGLISH_TEXT, GERMAN_TEXT)
    ]
    assert (by_id[1].score, by_id[1].bits_per_byte) == pytest.approx(
        (1 - bits[0] / bits[1], bits[0] / len(text))
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    rows = [("en", f"{ENGLISH_TEXT} {n} " * n) for n in range(1, 40)]
    unique_df = create_labelled_df(spark, rows)
    duplicated_df = create_labelled_df(spark, rows + rows[:1] * 500).repartition(7)
    assert (
        train(unique_df, sample_rows=8).collect()
        == train(duplicated_df, sample_rows=8).collect()
    )


def test_handles_ties_and_empty_inputs_and_rejects_oversized_models(spark):
    tied_model = train(
        create_labelled_df(spark, [("b", ENGLISH_TEXT), ("a", ENGLISH_TEXT)])
    )
    single_doc_df = documents(spark, [(1, ENGLISH_TEXT)])
    assert predict(single_doc_df, tied_model).first()[:3] == (1, "a", 0.0)
    assert predict(single_doc_df, train(create_labelled_df(spark, []))).collect() == [
        (1, "und", 0.0, None)
    ]
    assert predict(documents(spark, []), tied_model).collect() == []
    with pytest.raises(ValueError, match="max_model_bytes"):
        predict(single_doc_df, tied_model, max_model_bytes=100)
