"""Track-level reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.operators.ordering import add_row_numbers
from linernotes.schemas import TRACKS
from linernotes.scratch import checkpoint


def current_tracks(tracks: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each TrackId, with its total (`copies`) and distinct (`versions`) row counts."""
    versions = tracks.groupBy(*TRACKS.names).agg(
        row_count().alias("copies"), F.max(F.struct(*order_cols)).alias("last")
    )
    latest = versions.groupBy("TrackId").agg(
        F.max_by(F.struct(*TRACKS.names[1:]), "last").alias("row"),
        F.sum("copies").alias("copies"),
        row_count().alias("versions"),
    )
    return latest.select("TrackId", "row.*", "copies", "versions")


def rank_by_energy(tracks: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Rank tracks by descending energy within each release year, breaking ties by record order.

    A window would sort each year in a single task, so rows are numbered globally and each year's offset is subtracted.
    """
    projected = checkpoint(
        tracks.select("ReleaseYear", "TrackId", "TrackName", "Energy", *order_cols)
    )
    numbered, _ = add_row_numbers(
        projected, ["ReleaseYear", F.desc("Energy"), *order_cols, "TrackId"], "number"
    )
    # Safe to broadcast: the year is a smallint, so there are at most 32,768 years.
    year_offsets = F.broadcast(
        numbered.groupBy("ReleaseYear").agg(F.min("number").alias("start"))
    )
    position = (F.col("number") - F.col("start") + 1).alias("PosId")
    return numbered.join(year_offsets, "ReleaseYear").select(
        "ReleaseYear", position, "TrackId", "TrackName", "Energy"
    )
