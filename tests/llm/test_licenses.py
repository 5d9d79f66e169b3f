import re
from collections import Counter

import pytest

from linernotes.llm import queries
from linernotes.llm.license_templates import TEMPLATES
from linernotes.llm.licenses import scan
from tests.llm.made_up import EDGE_CASE_ROWS, ascii_lower, documents, generate_text

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
GPL_NOTICE = (
    "Frobnicator is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or any later version."
)


def brute_force_license_matches(doc_id, text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(name.split(), label) for name, label in LICENSE_LABELS.items()]
    matches = [
        (i, label)
        for phrase, label in phrases
        for i in range(len(tokens))
        if tokens[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def scan_labels_by_id(spark, rows):
    return {
        row.doc_id: {match.label for match in row.matches}
        for row in scan(documents(spark, rows)).collect()
    }


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    rows = sorted(queries.scan_licenses(spark, sample_dir).collect())
    assert [row[:6] for row in rows] == sorted(
        brute_force_license_matches(doc["doc_id"], doc["text"]) for doc in sample_docs
    )
    assert {
        "gpl,gpl-3.0",
        "apache,apache-2.0",
        "cc-by,cc-by-nc",
        "all-rights-reserved",
    } <= {row.labels for row in rows}
    assert all(row.score == bool(row.labels) for row in rows)


def test_edge_cases_match_brute_force_and_phrases_do_not_span_documents(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "see the MIT"),
        (2, "license cc"),
        (3, "by"),
        (None, "cc_by"),
        (4, "cc by"),
        (4, "cc by"),
    ]
    rows += [
        (5, "cc cc by by cc\nBY; mit apache license"),
        (6, "mit license émit license"),
        (7, "cc by " * 3000),
    ]
    rows.append((8, f"{generate_text(1, 20_000)} GNU General-Public  LICENSE"))
    documents(spark, rows, partitions=1).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.scan_licenses(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        brute_force_license_matches(*row) for row in rows
    )


def test_every_template_matches_its_own_text(spark):
    rows = [
        (n, f"{generate_text(n)} {re.sub('[{}]', '', text)} {generate_text(-n)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    labels = scan_labels_by_id(spark, [*rows, (-1, generate_text("clean", 5000))])
    assert (
        all(label in labels[doc_id] for doc_id, (label, _) in enumerate(TEMPLATES))
        and labels[-1] == set()
    )


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    edited = GPL_NOTICE.replace("Foundation,", "Foundation, Inc.,").replace(
        "you can", "anyone may"
    )
    fragmented = f" {generate_text(1, 10)} ".join(
        GPL_NOTICE.partition("GNU General Public License")
    )
    rows = [
        (1, GPL_NOTICE),
        (2, edited),
        (3, GPL_NOTICE.replace("version 3", "version 9")),
        (4, fragmented),
    ]
    rows += [(doc_id, generate_text(doc_id)) for doc_id in range(10, 60)]
    labels = scan_labels_by_id(spark, rows)
    assert [labels[doc_id] for doc_id in (1, 2, 3, 4)] == [
        {"gpl", "gpl-3.0"},
        {"gpl", "gpl-3.0"},
        {"gpl"},
        {"gpl"},
    ]


def test_downweights_frequent_corpus_words(spark):
    rows = [
        (1, "zebra terms of x"),
        (2, "zebra terms x quagga"),
        *[(doc_id, "of") for doc_id in range(3, 200)],
    ]
    actual = (
        scan(documents(spark, rows), [("zoo", "{zebra terms} of quagga")])
        .where("size(matches) > 0")
        .collect()
    )
    assert [(row.doc_id, round(row.matches[0].score, 2)) for row in actual] == [
        (2, 1.0)
    ]


def test_handles_empty_input_and_rejects_templates_without_key_phrases(spark):
    assert scan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan(documents(spark, []), [("vague", "no braces")])
