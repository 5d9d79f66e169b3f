"""Compare results with their SQL definitions."""

import math
from functools import cache
from pathlib import Path

import duckdb

from linernotes.definitions import build_sql
from linernotes.sources.datasets import SCHEMAS


@cache
def defined_table(data_dir, name):
    with duckdb.connect() as database:
        for dataset in SCHEMAS:
            path = Path(data_dir, f"{dataset}.parquet")
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(dataset)
        return database.sql(build_sql(name)).to_arrow_table()


def get_reference_rows(data_dir, name):
    """The rows of a definition, as dictionaries."""
    return defined_table(data_dir, name).to_pylist()


def to_sorted_tuples(rows):
    """The rows of a DataFrame in a fixed order. Timestamps keep their zone."""
    return _sort_rows(rows.toArrow())


def assert_matches_reference(rows, data_dir, name):
    expected = defined_table(data_dir, name)
    assert rows.columns == expected.column_names
    assert_close(to_sorted_tuples(rows), _sort_rows(expected))


def assert_close(actual, expected):
    for got, wanted in zip(actual, expected):
        assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(table):
    def key(row):
        exact_first = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (
                type(value).__name__,
                round(value, 8) if isinstance(value, float) else value,
            )
            for value in exact_first
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=key)
