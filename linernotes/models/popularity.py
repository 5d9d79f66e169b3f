"""Predict a track's popularity from its audio features, release year and artists' follower counts."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.functions.numbers import clip
from linernotes.models.evaluation import Predictions, Score, is_held_out
from linernotes.models.features import plausible_features
from linernotes.operators.joins import skew_join
from linernotes.plans.catalogue import Catalogue
from linernotes.schemas import FEATURES
from linernotes.scratch import checkpoint_with_metrics
from linernotes.sinks.store import TableStore

MODEL_NAME = "PopularityModel"
TRACK_COLUMNS = ("Popularity", "ReleaseYear", "DurationMS", "Explicit", *FEATURES)

# Fallback prediction when there is no training data.
_SCALE_MIDPOINT = 50.0


def build_examples(catalogue: Catalogue) -> DataFrame:
    """Return the `popularity` label, `held_out` flag and `inputs` feature array for each current track."""
    log_followers = F.log1p(F.greatest("Followers", F.lit(0)))
    follower_stats = (
        skew_join(
            catalogue.credits,
            catalogue.current_artists.select("ArtistId", "Followers"),
            "ArtistId",
        )
        .groupBy("TrackId")
        .agg(
            F.max(log_followers).alias("top_reach"),
            F.avg(log_followers).alias("mean_reach"),
            row_count().alias("known"),
        )
    )
    inputs = F.array(
        *plausible_features(),
        clip(F.col("ReleaseYear"), 1900, 2100),
        F.log1p(clip(F.col("DurationMS"), 0, 3_600_000)),
        clip(F.col("Explicit"), 0, 1),
        "top_reach",
        "mean_reach",
        F.log1p("known"),
        F.signum("known"),
    )
    tracks = catalogue.current_tracks.join(follower_stats, "TrackId", "left").fillna(
        0, follower_stats.columns[1:]
    )
    return tracks.select(
        F.col("TrackId").alias("track_id"),
        is_held_out("TrackId").alias("held_out"),
        F.col("Popularity").alias("popularity"),
        inputs.alias("inputs"),
    )


def predict(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Score the output of `build_examples`, replacing `inputs` with a `predicted` popularity from 0 to 100."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return predictions.select(
        "track_id",
        "held_out",
        "popularity",
        _clip_to_scale("prediction").alias("predicted"),
    )


def load_model(store: TableStore) -> LinearRegressionModel:
    return LinearRegressionModel.load(store.folders(MODEL_NAME)[0])


def train_and_predict(catalogue: Catalogue, store: TableStore) -> Predictions:
    """Fit a ridge regression in one pass, save it to the store, and predict the popularity of every track."""
    examples, train_metrics = checkpoint_with_metrics(
        build_examples(catalogue),
        mean=F.avg(F.when(~F.col("held_out"), F.col("popularity"))),
    )
    if train_metrics["mean"] is None:
        predictions = examples.drop("inputs").withColumn(
            "predicted", F.lit(_SCALE_MIDPOINT)
        )
    else:
        train_columns = [
            array_to_vector("inputs").alias("features"),
            _clip_to_scale("popularity").alias("label"),
        ]
        model = LinearRegression(solver="normal", regParam=0.001).fit(
            examples.where("NOT held_out").select(*train_columns)
        )
        model_dir = store.new_folder(MODEL_NAME)
        model.save(model_dir)
        store.publish({MODEL_NAME: [model_dir]})
        predictions = predict(model, examples)

    model_and_baseline = (F.col("predicted"), F.lit(train_metrics["mean"]))
    rmse_exprs = [
        F.sqrt(F.avg((F.col("popularity") - estimate) ** 2))
        for estimate in model_and_baseline
    ]
    test_metrics = predictions.where("held_out").agg(row_count(), *rmse_exprs).first()
    return Predictions(
        predictions, Score("popularity", "root mean squared error", *test_metrics)
    )


def _clip_to_scale(column: str) -> Column:
    return clip(F.col(column), 0, 100)
