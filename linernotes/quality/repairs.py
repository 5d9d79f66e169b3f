"""Recover rejected tracks by normalizing values whose format the load cannot parse.

Only unambiguous values are repaired. Ambiguous dates such as 05/06/1987 and empty cells are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import cell, plain_name
from linernotes.operators.columns import concat_matching_names
from linernotes.plans import staging
from linernotes.plans.catalogue import EXPORT_ORDER

# Semitones above C for each natural note, and the offset for a sharp or flat.
NOTES = {"c": 0, "d": 2, "e": 4, "f": 5, "g": 7, "a": 9, "b": 11}
ACCIDENTALS = {"": 0, "#": 1, "b": -1}
FLAGS = {"false": 0, "no": 0, "true": 1, "yes": 1}

# Applied in order: strip a trailing time; convert year-first dates to YYYY-MM-DD; strip a trailing dash.
_DATE_REWRITES = (
    (r"[T ][0-9]{2}:[0-9]{2}[0-9:.+Z-]*\z", ""),
    (r"\A([12][0-9]{3})([/.]?)(0[1-9]|1[0-2])\2(0[1-9]|[12][0-9]|3[01])\z", "$1-$3-$4"),
    (r"\A([0-9]{4}(?:-[0-9]{2})?)-\z", "$1"),
)


def repair_tracks(track_records: DataFrame) -> DataFrame:
    """Normalize the release date, explicit flag and musical key of raw track records for loading."""
    return track_records.withColumns(_repair_expressions())


def find_recoverable_tracks(
    track_records: DataFrame, order_cols: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """For each rejected record, return the fields that `repair_tracks` changes and whether it can then be loaded."""
    staged = staging.stage_tracks(track_records)
    rejected = staged.where(F.col("outcome") == staging.REJECTED).select(
        *order_cols, "record.*"
    )
    changed_fields = concat_matching_names(
        {name: expr != F.col(name) for name, expr in _repair_expressions().items()}
    )
    restaged = staging.stage_tracks(
        repair_tracks(rejected.withColumn("repaired_fields", changed_fields))
    )
    is_recovered = staging.is_stored().alias("recovered")
    return restaged.select(
        *order_cols, F.col("TrackId").alias("track_id"), "repaired_fields", is_recovered
    )


def _repair_expressions() -> dict[str, Column]:
    date = cell("release_date")
    for pattern, replacement in _DATE_REWRITES:
        date = F.regexp_replace(date, pattern, replacement)
    keys = {
        note + sign: (pitch + offset) % 12
        for note, pitch in NOTES.items()
        for sign, offset in ACCIDENTALS.items()
    }
    return {
        "explicit": _map_to_number("explicit", FLAGS),
        "release_date": date,
        "key": _map_to_number("key", keys),
    }


def _map_to_number(field: str, mapping: dict[str, int]) -> Column:
    lookup = F.map_from_arrays(
        F.lit(list(mapping)), F.lit([str(number) for number in mapping.values()])
    )
    return F.coalesce(lookup[plain_name(cell(field))], cell(field))
