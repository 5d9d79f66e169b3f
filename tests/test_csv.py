"""Tests that all CSV read paths agree regardless of file size and correctly parse Python's csv writer output."""

import gzip
import random
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linernotes.concurrency import run_concurrently
from linernotes.operators.columns import create_small_df
from linernotes.sources.csv_exports import read_csv_export, write_csv_export
from linernotes.sources.deliveries import Delivery
from tests.compare import to_sorted_tuples
from tests.records import csv_text

FIELDS = ("id", "name")

# Synthetic CSV contents, most intentionally malformed, mapped to the expected status and records.
CSV_CASES = {
    "id,name\n1,a\n": ("ok", [("1", "a")]),
    '"name",x,id\r\n"a ""b"", c\r\n",,\\': ("ok", [("\\", 'a "b", c\r\n')]),
    'id,name\n#, \n"",""""\n"\n\n","\r"': (
        "ok",
        [("#", " "), ("", '"'), ("\n\n", "\r")],
    ),
    "id,name": ("ok", []),
    "": ("empty", []),
    'id,name\n1,"cut\n': ("bad_quoting", []),
    'id,name\n1,"cut\n2,b\n3,c\n': ("bad_quoting", []),
    'id,name\n1,a"b\n': ("bad_quoting", []),
    'id,name\n1,a"b\n2,c"d\n': ("bad_quoting", []),
    'id,name\n1,"a" \n': ("bad_quoting", []),
    "id,name\n1,a\rb\n": ("bad_quoting", []),
    'id\n"': ("bad_quoting", []),
    "id;name\n1;a\n": ("bad_header", []),
    "id,name,id\n1,a\n": ("bad_header", []),
    "ID,name\n": ("bad_header", []),
    "\n": ("bad_header", []),
    "id,name\n1,a\n\n": ("ragged", []),
    "id,name\n1,a\n\n2,b\n": ("ragged", []),
    "id,name\n1,a,b\n": ("ragged", []),
    "id,name\n1\n": ("ragged", []),
}
BOM = "\N{BYTE ORDER MARK}"
STORED_CSV_CASES = CSV_CASES | {
    f"{BOM}id,name\r\n1,a\r\n": ("ok", [("1", "a")]),
    f'{BOM}"id",name\n{BOM}1,a': ("ok", [(f"{BOM}1", "a")]),
    f"{BOM}{BOM}id,name\n": ("bad_header", []),
    BOM: ("empty", []),
}
parametrize_whole_and_split = pytest.mark.parametrize(
    "whole_file_bytes", [10**9, 0], ids=["whole", "split"]
)

_CELLS = st.text(
    'ab ,"\\\n\r#\t\0é\N{GUITAR}\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}',
    max_size=6,
)


def collect_results_by_file(delivery):
    records = to_sorted_tuples(delivery.records)
    return {
        int(Path(file).stem): (status, [row[2:] for row in records if row[0] == file])
        for file, status, _ in to_sorted_tuples(delivery.files)
    }


def make_edge_case_records(count):
    random_choices = random.Random(1).choices
    fragments = ["a", ",", '"', "\n", "\r\n", "é"]
    return [
        {"id": str(number), "name": "".join(random_choices(fragments, k=40))}
        for number in range(count)
    ]


def test_validates_and_parses_csv_strings(spark):
    files = [(str(number), text) for number, text in enumerate(CSV_CASES)]
    files_df = create_small_df(spark, files, "file string, csv_text string")
    assert collect_results_by_file(Delivery.from_texts(files_df, FIELDS)) == dict(
        enumerate(CSV_CASES.values())
    )


@parametrize_whole_and_split
def test_validates_and_parses_csv_folder(spark, tmp_path, configure, whole_file_bytes):
    configure(
        **{
            "spark.sql.files.maxPartitionBytes": 16,
            "spark.sql.files.maxPartitionNum": 24,
        }
    )
    folder = tmp_path / "drop folder [1]"
    folder.mkdir()
    for number, text in enumerate(STORED_CSV_CASES):
        (folder / f"{number}.csv").write_bytes(text.encode())
    delivery = Delivery.from_folder(spark, str(folder), FIELDS, whole_file_bytes)
    assert collect_results_by_file(delivery) == dict(
        enumerate(STORED_CSV_CASES.values())
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@parametrize_whole_and_split
def test_read_export_preserves_values_and_row_order(
    spark, tmp_path, configure, whole_file_bytes, line_end
):
    configure(**{"spark.sql.files.maxPartitionBytes": 1500})
    records = make_edge_case_records(300)
    (tmp_path / "export.csv").write_bytes(
        csv_text(records, ["name", "id"], line_end).encode()
    )
    df = read_csv_export(spark, str(tmp_path / "export.csv"), FIELDS, whole_file_bytes)
    assert [row[2:] for row in to_sorted_tuples(df)] == [
        tuple(record.values()) for record in records
    ]


@given(st.lists(st.tuples(_CELLS, _CELLS), min_size=60, max_size=60))
def test_export_round_trips(spark, tmp_path_factory, value_pairs):
    path = str(tmp_path_factory.mktemp("export") / "csv")
    records = [(number, *pair) for number, pair in enumerate(value_pairs)]
    write_csv_export(
        create_small_df(spark, records, "record_no bigint, id string, name string"),
        path,
    )
    assert to_sorted_tuples(read_csv_export(spark, path, FIELDS)) == records


@parametrize_whole_and_split
def test_reads_gzipped_export_with_record_numbers(spark, tmp_path, whole_file_bytes):
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress(b"name,record_no,id\n,7,x\n")
    )
    assert to_sorted_tuples(
        read_csv_export(spark, str(tmp_path), FIELDS, whole_file_bytes)
    ) == [(7, "x", "")]


@parametrize_whole_and_split
def test_rejects_malformed_exports(spark, tmp_path, whole_file_bytes):
    def assert_rejected(number, text, expected_error):
        (tmp_path / f"{number}.csv").write_bytes(text.encode())
        with pytest.raises(ValueError, match=expected_error):
            read_csv_export(
                spark, str(tmp_path / f"{number}.csv"), FIELDS, whole_file_bytes
            )

    cases = [
        (text, status)
        for text, (status, _) in STORED_CSV_CASES.items()
        if status != "ok"
    ]
    cases.append(("id,title\n1,a\n", "lacks or repeats name"))
    run_concurrently(
        spark,
        *[partial(assert_rejected, number, *case) for number, case in enumerate(cases)],
    )


@parametrize_whole_and_split
def test_reads_valid_and_empty_part_files(spark, tmp_path, whole_file_bytes):
    parts = {
        text: records
        for text, (status, records) in STORED_CSV_CASES.items()
        if status in ("ok", "empty")
    }
    for number, text in enumerate(parts):
        (tmp_path / f"part[{number}].csv").write_bytes(text.encode())
    df = read_csv_export(spark, str(tmp_path), FIELDS, whole_file_bytes)
    assert [row[2:] for row in to_sorted_tuples(df)] == sum(parts.values(), [])
    single_part_df = read_csv_export(
        spark, str(tmp_path / "part[0].csv"), FIELDS, whole_file_bytes
    )
    assert [row[1:] for row in to_sorted_tuples(single_part_df)] == [(1, "1", "a")]


def test_rejects_export_when_only_some_parts_have_record_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,record_no\n1,a,1\n")
    (tmp_path / "b.csv").write_text("id,name\n2,b\n")
    with pytest.raises(ValueError, match="only some parts"):
        read_csv_export(spark, str(tmp_path), FIELDS)


def test_large_file_does_not_overflow_stack(spark):
    records = [*make_edge_case_records(20_000), {"id": "last", "name": '"' * 100_000}]
    files_df = create_small_df(
        spark, [("0", csv_text(records))], "file string, csv_text string"
    )
    assert collect_results_by_file(Delivery.from_texts(files_df, FIELDS)) == {
        0: ("ok", [tuple(record.values()) for record in records])
    }
