"""Impute the danceability label for tracks that default to Low because their score is missing."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.functions.numbers import DANCEABILITY_LABELS, clip, leading_number
from linernotes.models.evaluation import Predictions, Score, is_held_out
from linernotes.models.features import plausible_features
from linernotes.operators.ordering import get_latest_per_key
from linernotes.plans.catalogue import EXPORT_ORDER
from linernotes.plans.staging import stage_valid_tracks
from linernotes.scratch import checkpoint_with_metrics


def impute(
    track_records: DataFrame, order_by: Sequence[str] = EXPORT_ORDER
) -> Predictions:
    """Return each current track's `role` (train, held_out or missing), `label` if known, and `predicted` label.

    This reads raw records because the stored table does not distinguish a missing score from a low one.
    """
    is_training = F.col("role") == "train"
    tracks, label_counts = checkpoint_with_metrics(
        _build_examples(track_records, order_by),
        **{
            label: F.count_if(is_training & (F.col("label") == label))
            for label in DANCEABILITY_LABELS
        },
    )
    majority_label = max(DANCEABILITY_LABELS, key=label_counts.get)
    seen_labels = [label for label in DANCEABILITY_LABELS if label_counts[label]]
    if len(seen_labels) < 2:
        predictions = tracks.withColumn("predicted", F.lit(majority_label))
    else:
        tracks = tracks.withColumn("features", array_to_vector("inputs"))
        labels = F.lit(seen_labels)
        train_df = tracks.where(is_training).withColumn(
            "class", F.array_position(labels, F.col("label")) - 1
        )
        predictions = (
            fit(train_df)
            .transform(tracks)
            .withColumn("predicted", labels[F.col("prediction").cast("int")])
        )

    predictions = predictions.select("track_id", "role", "label", "predicted")
    accuracies = [
        F.avg((F.col("label") == predicted).cast("int"))
        for predicted in (F.col("predicted"), majority_label)
    ]
    metrics = (
        predictions.where(F.col("role") == "held_out")
        .agg(row_count(), *accuracies)
        .first()
    )
    return Predictions(predictions, Score("danceability", "accuracy", *metrics))


def fit(train_df: DataFrame, tolerance: float = 1e-6) -> LogisticRegressionModel:
    """Fit a logistic regression of `class` on `features`. Runs until convergence, which the convex loss guarantees."""
    return LogisticRegression(
        labelCol="class", regParam=0.001, tol=tolerance, maxIter=2**31 - 1
    ).fit(train_df)


def _build_examples(track_records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    has_score = F.col("scored")
    role = (
        F.when(~has_score, "missing")
        .when(is_held_out("TrackId"), "held_out")
        .otherwise("train")
    )
    time_signature_flags = [
        (F.col("TimeSignature") == beats).cast("double") for beats in (3, 4)
    ]
    flagged = track_records.withColumn(
        "scored", leading_number(F.col("danceability")).isNotNull()
    )
    tracks = stage_valid_tracks(flagged).select(
        *order_by,
        F.col("TrackId").alias("track_id"),
        role.alias("role"),
        F.when(has_score, F.col("Danceability")).alias("label"),
        F.array(
            *plausible_features(), clip(F.col("Mode"), 0, 1), *time_signature_flags
        ).alias("inputs"),
    )
    return get_latest_per_key(tracks, "track_id", order_by).drop(*order_by)
