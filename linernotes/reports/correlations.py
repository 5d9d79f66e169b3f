"""Pairwise correlations among the audio features and popularity."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.joins import broadcast_if_small, skew_join
from linernotes.operators.quantiles import compute_value_ranks
from linernotes.schemas import FEATURES
from linernotes.scratch import checkpoint_with_metrics

MEASURES = tuple(sorted([*FEATURES, "Popularity"]))


def compute_correlations(current_tracks: DataFrame) -> DataFrame:
    """Return the Pearson and Spearman correlations for each pair of measures, or null if either is constant.

    Both are cosine similarities of mean-centred columns: the values for Pearson, and exact ranks (averaged for ties)
    for Spearman. Ranks are joined one measure at a time, which keeps one row per track and avoids regrouping by track.
    """
    indexes = range(len(MEASURES))
    tracks, means = checkpoint_with_metrics(
        current_tracks.select(*MEASURES),
        **{name: F.avg(F.col(name).cast("double")) for name in MEASURES},
    )
    # Rank at the stored decimal precision, since some distinct values would be equal as doubles.
    ranked = _with_ranks(
        tracks.select(*[_to_scaled_integer(name).alias(name) for name in MEASURES])
    )
    values = F.array(
        *[
            F.col(name) / (1e10 if name in FEATURES else 1.0) - (means[name] or 0.0)
            for name in MEASURES
        ]
    )
    ranks = F.array(*[f"{name}_rank" for name in MEASURES])
    vectors = ranked.select(values.alias("pearson"), ranks.alias("spearman")).unpivot(
        [], None, "method", "x"
    )
    dot_products = vectors.groupBy("method").agg(
        *[
            F.expr(f"sum(x[{a}] * x[{b}]) AS p{a}_{b}")
            for a, b in combinations_with_replacement(indexes, 2)
        ]
    )
    cosines_sql = ", ".join(
        f"named_struct('measure_a', '{MEASURES[a]}', 'measure_b', '{MEASURES[b]}', "
        f"'cosine', try_divide(p{a}_{b}, sqrt(p{a}_{a} * p{b}_{b})))"
        for a, b in combinations(indexes, 2)
    )
    # Add a row of nulls so that every pair appears even when there are no tracks.
    padded = dot_products.unionByName(
        tracks.sparkSession.range(1).select(), allowMissingColumns=True
    )
    pairs = padded.selectExpr("method", f"inline(array({cosines_sql}))").groupBy(
        "measure_a", "measure_b"
    )
    pearson, spearman = (
        F.max(F.when(F.col("method") == name, F.col("cosine")))
        for name in ("pearson", "spearman")
    )
    # Detect constant measures from their ranks, since floating-point error can give their values a nonzero variance.
    return pairs.agg(
        F.when(spearman.isNotNull(), pearson).alias("pearson"),
        spearman.alias("spearman"),
    )


def _with_ranks(tracks: DataFrame) -> DataFrame:
    """Add each measure's centred rank as `<measure>_rank`. Only high-cardinality measures need a shuffle join."""
    unpivoted = tracks.select(
        F.posexplode(F.array(*MEASURES)).alias("measure", "units")
    )
    centred_rank = (F.col("below") + (F.col("equal") - F.col("total")) / 2).alias(
        "rank"
    )
    is_measure = {
        name: F.col("measure") == index for index, name in enumerate(MEASURES)
    }
    ranks, distinct_counts = checkpoint_with_metrics(
        compute_value_ranks(unpivoted, ["measure"], "units").select(
            "measure", "units", centred_rank
        ),
        **{name: F.count_if(is_measure[name]) for name in MEASURES},
    )
    for name in MEASURES:
        lookup = ranks.where(is_measure[name]).select(
            F.col("units").alias(name), F.col("rank").alias(f"{name}_rank")
        )
        tracks = skew_join(
            tracks, broadcast_if_small(lookup, distinct_counts[name]), name, "left"
        )
    return tracks


def _to_scaled_integer(measure: str) -> Column:
    """Convert a measure to a bigint, scaling decimal features by 10^10 to preserve precision."""
    return (F.col(measure) * 10**10 if measure in FEATURES else F.col(measure)).cast(
        "bigint"
    )
