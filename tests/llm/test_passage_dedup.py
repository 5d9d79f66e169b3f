import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linernotes.llm import queries
from linernotes.llm.passage_dedup import remove_repeated_passages
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, words


def word_ngrams_with_offsets(text, width):
    """Return (hash, start offset, exclusive end offset) for each n-gram of `width` words."""
    matches = list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    tokens = [match[0] for match in matches]
    start_indices = range(len(matches) - width + 1)
    return [
        (
            hash(tuple(tokens[i : i + width])),
            matches[i].start(),
            matches[i + width - 1].end(),
        )
        for i in start_indices
    ]


def cut(text, spans):
    for start, stop in reversed(spans):
        text = text[:start] + text[stop:]
    return text


def dedup_texts_by_id(spark, rows, **options):
    return dict(
        remove_repeated_passages(documents(spark, rows), **options)
        .select("doc_id", "text")
        .collect()
    )


def test_removes_all_long_duplicates_from_sample_and_preserves_other_text(
    spark, sample_dir, sample_docs
):
    results = {
        row.doc_id: row
        for row in queries.remove_repeated_passages(spark, sample_dir).collect()
    }
    seen_long, seen_short, duplicate_count = set(), set(), 0
    for doc in sorted(sample_docs, key=lambda doc: doc["doc_id"]):
        result, long_ngrams, short_ngrams = (
            results[doc["doc_id"]],
            word_ngrams_with_offsets(doc["text"], 50),
            word_ngrams_with_offsets(doc["text"], 32),
        )
        assert result.text == cut(doc["text"], result.removed)
        assert result.removed_chars == len(doc["text"]) - len(result.text)
        for _, start, stop in (ngram for ngram in long_ngrams if ngram[0] in seen_long):
            duplicate_count += 1
            assert any(
                span.start <= start and stop <= span.stop for span in result.removed
            )
        duplicate_starts = {
            start
            for digest, start, _ in short_ngrams
            if digest in seen_short or seen_short.add(digest)
        }
        assert {span.start for span in result.removed} <= duplicate_starts
        seen_long |= {digest for digest, _, _ in long_ngrams}
    assert duplicate_count > 1000


@pytest.mark.parametrize("unit, gap", [("line", "\n"), ("paragraph", "\n\n")])
def test_keeps_top_ranked_occurrence_of_line_or_paragraph(spark, unit, gap):
    shared = generate_text("shared", 40, line_words=40 if unit == "line" else 10)
    rows = [
        (7, gap.join(["Début 😀", shared, "end"])),
        (3, gap.join([shared, "short line", shared])),
        (9, gap.join(["short line", shared.upper().replace(" ", ",  ")])),
        (11, f"pasted {shared} into a line"),
    ]
    expected = {
        7: f"Début 😀{gap}end",
        3: f"{shared}{gap}short line{gap}",
        9: f"short line{gap}",
        11: rows[3][1],
    }
    assert dedup_texts_by_id(spark, rows, unit=unit, passage_words=None) == expected
    custom_ranked = dedup_texts_by_id(
        spark, rows, unit=unit, passage_words=None, rank=F.when(F.col("doc_id") == 7, 1)
    )
    assert (custom_ranked[7], custom_ranked[3]) == (rows[0][1], f"short line{gap}")


def test_removes_inline_passage_from_all_but_first_document(spark, many_partitions):
    passage = words("passage", 90)
    rows = [
        (n, " ".join(words(n, 30 + n) + passage + words(f"after {n}", 60)))
        for n in range(300)
    ]
    actual = dedup_texts_by_id(spark, rows)
    assert actual[0] == rows[0][1]
    expected = {n: words(n, 30 + n) + words(f"after {n}", 60) for n in range(1, 300)}
    # Documents 49 and 124 happen to share the word after the passage, so the duplicate span in 124 is one word longer.
    assert expected[124].pop(30 + 124) == expected[49][30 + 49]
    for doc_id, expected_words in expected.items():
        assert actual[doc_id] == " ".join(expected_words)


def test_removes_passage_at_exact_word_boundaries(spark):
    rows, expected = [], {}
    for n in range(40):
        passage = words(f"passage {n}", 50 + n)
        before = ["Été😀", *words(n, n)]
        after = words(f"after {n}", 40 - n)
        original_words = words(f"head {n}", 25) + passage + words(f"tail {n}", 25)
        rows += [
            (n, " ".join(original_words + passage + ["end"])),
            (100 + n, " ".join(before + passage + after)),
        ]
        expected |= {
            n: " ".join([*original_words, "end"]),
            100 + n: " ".join(before + after),
        }
    assert dedup_texts_by_id(spark, rows) == expected


def test_removes_full_passage_when_another_document_retains_its_middle(spark):
    rows, expected = [], {}
    for n in range(20):
        passage = words(f"passage {n}", 70)
        for doc_id, shared in (
            (200 + n, passage[4:-4]),
            (100 + n, passage),
            (n, passage),
        ):
            before = words(doc_id, 30)
            after = words(f"after {doc_id}", 30)
            rows.append((doc_id, " ".join(before + shared + after)))
            retained_words = {
                200 + n: shared,
                100 + n: passage[:4] + passage[-4:],
                n: [],
            }[doc_id]
            expected[doc_id] = " ".join(before + retained_words + after)
    assert dedup_texts_by_id(spark, rows, rank=-F.col("doc_id")) == expected


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(2)),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (9999, long_text),
    ]
    docs = documents(spark, rows)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    expected_changes = {
        (1, generate_text(1)): "",
        (9999, long_text): "",
        EDGE_CASE_ROWS[-2]: "again " * 32,
    }
    expected = Counter((row[0], expected_changes.get(row, row[1])) for row in rows)
    assert Counter(result.select("doc_id", "text").collect()) == expected
    assert remove_repeated_passages(documents(spark, [])).collect() == []
