"""Plausibility checks for stored values that conform to the schema but are likely wrong."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.functions.dates import decade
from linernotes.operators.columns import cast_decimals_to_double
from linernotes.operators.quantiles import compute_quartiles
from linernotes.scratch import checkpoint

OUTLIER_MEASURES = ("DurationMS", "Loudness", "Tempo")
# Represents any bigint or stored feature value without loss of precision.
_EXACT_DECIMAL_TYPE = "decimal(29,10)"


def release_date_quality(tracks: DataFrame) -> DataFrame:
    """Count complete, partial and invalid dates per release year, with each status's share of the year."""
    year = F.col("ReleaseYear").cast("int")
    month = F.col("ReleaseMonth")
    day = F.col("ReleaseDay")
    status = (
        F.when(~year.between(1, 9999), "bad_year")
        .when(month.isNull(), "year_only")
        .when(~month.between(1, 12), "bad_month")
        .when(day.isNull(), "year_month")
        .when(
            ~day.between(1, F.day(F.last_day(F.make_date(year, month, F.lit(1))))),
            "bad_day",
        )
        .otherwise("complete")
    )
    counts = tracks.groupBy(year.alias("release_year"), status.alias("status")).agg(
        row_count().alias("track_rows")
    )
    year_total = F.sum("track_rows").over(Window.partitionBy("release_year"))
    return counts.withColumn("share", F.col("track_rows") / year_total)


def find_outliers(current_tracks: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return duration, loudness and tempo values more than `iqr_multiplier` IQRs outside their decade's quartiles."""
    group_keys = ["decade", "measure"]
    tracks = current_tracks.select(
        F.col("TrackId").alias("track_id"),
        decade(F.col("ReleaseYear")).alias("decade"),
        *OUTLIER_MEASURES
    )
    decimal_cols = [
        F.col(name).cast(_EXACT_DECIMAL_TYPE).alias(name) for name in OUTLIER_MEASURES
    ]
    values = checkpoint(tracks).unpivot(
        ["track_id", "decade"], decimal_cols, "measure", "value"
    )
    # Safe to broadcast: the year is a smallint, so there are at most 3,277 decades.
    quartiles = F.broadcast(compute_quartiles(values, group_keys, "value"))
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    outliers = values.join(quartiles, group_keys).where(
        ~F.col("value").between(F.col("q1") - margin, F.col("q3") + margin)
    )
    return cast_decimals_to_double(
        outliers.select("track_id", "measure", "decade", "value", "q1", "q3")
    )
