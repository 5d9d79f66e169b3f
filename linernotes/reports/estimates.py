"""Approximate aggregates from mergeable sketches, for metrics too expensive to compute exactly every day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.functions.dates import decade
from linernotes.plans.catalogue import Catalogue
from linernotes.schemas import FEATURES

YEARLY_SKETCHES = "YearlyArtistSketches"
PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Partial sketches are first merged into this many groups, so no single task has to merge one from every partition.
_MERGE_GROUPS = 256


def yearly_artist_sketches(catalogue: Catalogue) -> DataFrame:
    """Return a HyperLogLog sketch of the credited artists and the exact credit count for each release year."""
    return (
        catalogue.credited_tracks("ReleaseYear")
        .groupBy(F.col("ReleaseYear").cast("int").alias("year"))
        .agg(
            F.hll_sketch_agg("ArtistId", _REGISTER_BITS).alias("sketch"),
            row_count().alias("credits"),
        )
    )


def estimate_artists_per_period(sketches: DataFrame) -> DataFrame:
    """Merge the yearly sketches to estimate distinct active artists per year, per decade and overall."""
    year = F.col("year")
    periods = F.create_map(
        F.lit("year"), year, F.lit("decade"), decade(year), F.lit("all"), F.lit(0)
    )
    period_sketches = sketches.select(
        F.explode(periods).alias("level", "period"), "sketch", "credits"
    )
    placeholder_row = sketches.sparkSession.range(1).selectExpr(
        "'all' AS level", "0 AS period", "0L AS credits"
    )
    return (
        period_sketches.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("level", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("artists"),
            F.sum("credits").alias("credits"),
        )
    )


def feature_quantiles(current_tracks: DataFrame) -> DataFrame:
    """Return approximate percentiles of each audio feature by decade."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = [
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, _RANK_ACCURACY
        ).alias(name)
        for name in FEATURES
    ]
    decades = current_tracks.groupBy(decade(F.col("ReleaseYear")).alias("decade"))
    features = decades.agg(row_count().alias("tracks"), *estimates).unpivot(
        ["decade", "tracks"], None, "feature", "at"
    )
    values = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "at")).alias(
        "percentile", "value"
    )
    return features.select("decade", "feature", values, "tracks")


def most_credited_artists(
    track_artists: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find heavy hitters: artists with at least 1 / `share_denominator` of all credit rows.

    Runs in a single pass and shuffles only sketches. A frequent-items sketch that tracks 12 x `share_denominator`
    artists never underestimates, and overestimates by less than a quarter of the threshold. There are therefore no
    false negatives, and any false positives are close to the threshold.
    """
    capacity = 12 * share_denominator
    non_empty_credits = track_artists.where(F.col("ArtistId") != "")
    partial_sketches = (
        non_empty_credits.withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(ArtistId, {capacity}) AS sketch"),
            row_count().alias("credits"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("credits").alias("total_rows"),
    )
    top_k = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * share_denominator}))", "total_rows"
    )
    estimates = top_k.toDF("artist_id", "estimated_rows", "total_rows")
    return estimates.where(
        F.col("estimated_rows") * share_denominator >= F.col("total_rows")
    )
