from linernotes.sources.csv_exports import read_csv_export
from tests.cluster import count_shuffled_rows, stored_steps
from tests.records import csv_text


def test_only_multiline_records_are_shuffled(spark, tmp_path, configure):
    configure(**{"spark.sql.files.maxPartitionBytes": "20k"})
    names = [f'Song "{i}"' if i % 500 else "a,\n\nb" for i in range(10_000)]
    names[4321] = "verse\n" * 1200
    (tmp_path / "songs.csv").write_text(
        csv_text([{"id": i, "name": name} for i, name in enumerate(names)])
    )
    with stored_steps(spark) as steps:
        records = read_csv_export(
            spark, str(tmp_path), ["id", "name"], whole_file_bytes=0
        )
    assert sorted((row.record_no, row.name) for row in records.collect()) == list(
        enumerate(names, 1)
    )
    for column in ("text", "cells"):
        assert (
            sum(count_shuffled_rows(step, column) for step in (*steps, records))
            < len(names) / 2
        )
