"""Standardized audio feature vectors and their principal component analysis (PCA)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.operators.columns import create_small_df
from linernotes.schemas import FEATURES
from linernotes.scratch import checkpoint_with_metrics
from linernotes.sinks.store import TableStore

AXES_TABLE = "PrincipalAxes"
DIMENSIONS = len(FEATURES)


def standardize_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Replace the feature columns with a standardized `sound` array, and return the result with its row count.

    Each feature is scaled to mean 0 and population standard deviation 1. Constant features become 0.
    """
    metric_exprs = {"rows": row_count()}
    for name in FEATURES:
        metric_exprs[f"mean_{name}"] = F.expr(f"coalesce(avg({name}), 0)")
        metric_exprs[f"scale_{name}"] = F.expr(
            f"if(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
        )
    checkpointed, metrics = checkpoint_with_metrics(
        df.withColumns({name: F.col(name).cast("double") for name in FEATURES}),
        **metric_exprs,
    )
    scaled = [
        f"({name} - {metrics[f'mean_{name}']}D) * {metrics[f'scale_{name}']}D"
        for name in FEATURES
    ]
    return (
        checkpointed.selectExpr("*", f"array({', '.join(scaled)}) AS sound").drop(
            *FEATURES
        ),
        metrics["rows"],
    )


def build_track_vectors(current_tracks: DataFrame) -> tuple[DataFrame, int]:
    """Return each `track_id` with its standardized `sound` vector, along with the track count."""
    return standardize_features(
        current_tracks.select(F.col("TrackId").alias("track_id"), *FEATURES)
    )


def project_onto(direction: Sequence[float]) -> Column:
    """Return the dot product of `sound` with a constant vector."""
    return F.expr(
        " + ".join(
            f"sound[{index}] * {float(weight)}D"
            for index, weight in enumerate(direction)
        )
    )


def covariance(vectors: DataFrame) -> np.ndarray:
    """Compute the covariance matrix of standardized `sound` vectors."""
    upper_indices = np.triu_indices(DIMENSIONS)
    matrix = np.zeros((DIMENSIONS, DIMENSIONS))
    matrix[upper_indices] = vectors.selectExpr(
        *[f"coalesce(avg(sound[{i}] * sound[{j}]), 0)" for i, j in zip(*upper_indices)]
    ).first()
    return matrix + np.triu(matrix, 1).T


def principal_components(
    current_tracks: DataFrame, store: TableStore, count: int = 2
) -> DataFrame:
    """Project each track onto the top `count` principal axes, and save the axes with their explained variance ratios.

    The sign of each axis is chosen so that its largest-magnitude entry is positive.
    """
    track_vectors, _ = build_track_vectors(current_tracks)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance(track_vectors))
    variance_ratios = eigenvalues[::-1] / (eigenvalues.sum() or 1)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:count]
    ]

    rows = [
        (component, float(ratio), *map(float, axis))
        for component, (axis, ratio) in enumerate(zip(axes, variance_ratios), 1)
    ]
    schema = f"component int, variance_share double, {', '.join(f'{name} double' for name in FEATURES)}"
    store.save(AXES_TABLE, create_small_df(store.spark, rows, schema).coalesce(1))
    return track_vectors.select(
        "track_id",
        *[
            project_onto(axis).alias(f"pc{component}")
            for component, axis in enumerate(axes, 1)
        ],
    )
