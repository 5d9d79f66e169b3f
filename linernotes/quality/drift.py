"""Detect schema drift (changed headers) and data drift (changed value distributions) in supplier data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions import csv
from linernotes.functions.aggregates import row_count
from linernotes.functions.numbers import clip
from linernotes.operators.columns import union_all
from linernotes.schemas import FEATURE_RANGES, Entity


def summarize_header_layouts(files: DataFrame, entity: Entity) -> DataFrame:
    """Return each distinct header's file count, first and last arrival, and differences from the expected header."""
    header = csv.first_record(F.col("csv_text")).alias("header")
    layouts = (
        files.where(F.col("csv_text") != "")
        .groupBy(F.lit(entity.dataset).alias("dataset"), header)
        .agg(
            row_count().alias("files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    actual = F.transform(csv.split_cells(F.col("header")), csv.unquote)
    expected = F.lit(list(entity.fields))
    return layouts.select(
        "*",
        F.array_join(F.array_except(expected, actual), "|").alias("missing_fields"),
        F.array_join(F.array_except(actual, expected), "|").alias("extra_fields"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
    )


def compute_feature_drift(
    stored_tracks: DataFrame, new_tracks: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Return each audio feature's mean in both sets of tracks and its population stability index (PSI).

    PSI compares proportions over equal-width bins of the feature's expected range. Each observed bin is smoothed by
    adding 0.5 to avoid zero proportions. By convention, below 0.1 is stable and above 0.25 is a significant shift.
    """
    binned_features = [
        F.struct(
            F.lit(name).alias("feature"),
            clip(
                F.floor((F.col(name) - low) * num_bins / (high - low)), 0, num_bins - 1
            ).alias("bin"),
            F.col(name).cast("double").alias("value"),
        )
        for name, (low, high) in FEATURE_RANGES.items()
    ]
    sides = {"stored": stored_tracks, "new": new_tracks}
    tracks = union_all(
        df.select(F.lit(side).alias("side"), *FEATURE_RANGES)
        for side, df in sides.items()
    )
    values = tracks.select("side", F.inline(F.array(*binned_features)))
    histogram = values.groupBy("feature", "bin").pivot("side", list(sides))
    counts = histogram.agg(
        row_count().alias("tracks"), F.sum("value").alias("sum")
    ).fillna(0)

    smoothed_counts = [F.col(f"{side}_tracks") + 0.5 for side in sides]
    stored_share, new_share = (
        count / F.sum(count).over(Window.partitionBy("feature"))
        for count in smoothed_counts
    )
    return (
        counts.withColumn(
            "term", (new_share - stored_share) * F.log(new_share / stored_share)
        )
        .groupBy("feature")
        .agg(
            *[
                F.try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_tracks")).alias(
                    f"{side}_mean"
                )
                for side in sides
            ],
            F.sum("term").alias("stability_index"),
        )
    )
