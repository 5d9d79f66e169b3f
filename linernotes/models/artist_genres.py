"""Predict artist genres from the audio features of their tracks.

The model is a linear discriminant: a genre's score combines its prior frequency with the distance from its centroid
to the artist's feature vector. Training takes two aggregations, regardless of the number of genres.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.models import kernels
from linernotes.models.evaluation import Predictions, Score, is_held_out
from linernotes.models.features import plausible_features
from linernotes.models.sound import DIMENSIONS, covariance, standardize_features
from linernotes.operators.columns import create_empty_df, union_all
from linernotes.operators.joins import skew_semi_join, skew_join
from linernotes.operators.ordering import top_n_per_group
from linernotes.plans.catalogue import Catalogue
from linernotes.schemas import FEATURES
from linernotes.scratch import checkpoint, checkpoint_with_count

# Pseudo-count of average artists used to shrink each genre centroid towards the global mean.
_PRIOR_ARTISTS = 10
# Within-genre variance is about half of the total variance.
_VARIANCE_WITHIN = 0.5
# Added to the covariance diagonal to keep the matrix invertible when features are constant or identical.
_RIDGE_PENALTY = 0.01
# Genres are scored in blocks of about this size to limit the data that a job sends to its tasks.
GENRES_PER_BLOCK = 10_000

_SCORED_SCHEMA = "ArtistId string, role string, class string, score double"


def predict_genres(
    catalogue: Catalogue, count: int = 3, genres_per_block: int = GENRES_PER_BLOCK
) -> Predictions:
    """Predict each credited artist's top genres, ranked by `place`, with its `role` (train, held_out or untagged)."""
    tags = checkpoint(catalogue.genres)
    artists = _artist_features(catalogue, tags)
    genres, genre_count = checkpoint_with_count(
        _genre_centroids(
            skew_join(tags, artists.where(F.col("role") == "train"), "ArtistId")
        )
    )
    precision = np.linalg.inv(
        _VARIANCE_WITHIN * covariance(artists) + _RIDGE_PENALTY * np.eye(DIMENSIONS)
    )

    weighted_features = F.transform(
        F.array_append("sound", 1.0), lambda value: value * F.col("trust")
    )
    inputs = artists.select(
        "ArtistId", "role", F.array_append(weighted_features, 1.0).alias("inputs")
    )
    block_count = math.ceil(genre_count / genres_per_block)
    candidates = [create_empty_df(tags.sparkSession, _SCORED_SCHEMA)]
    for block in range(block_count):
        if rows := sorted(
            genres.where(
                F.pmod(F.hash("GenreName"), F.lit(block_count)) == block
            ).collect()
        ):
            names = [row.GenreName for row in rows]
            weights = _discriminants(rows, precision)
            score_batches = partial(
                kernels.best_classes, classes=names, weights=weights, count=count
            )
            candidates.append(
                checkpoint(inputs.mapInArrow(score_batches, _SCORED_SCHEMA))
            )

    top_genres = top_n_per_group(
        union_all(candidates), ["ArtistId"], [F.desc("score"), "class"], count
    )
    rows = top_genres.selectExpr(
        "ArtistId AS artist_id", "place", "role", "class AS genre"
    )
    most_common = [
        row.GenreName
        for row in genres.orderBy(F.desc("artists"), "GenreName").limit(count).collect()
    ]
    return Predictions(
        rows,
        _evaluate(
            rows,
            skew_semi_join(tags, artists.where("role = 'held_out'"), "ArtistId"),
            most_common,
        ),
    )


def _artist_features(catalogue: Catalogue, tags: DataFrame) -> DataFrame:
    """Return each artist's role, standardized mean features (`sound`) and a weight based on track count (`trust`)."""
    tracks = catalogue.credited_tracks(*FEATURES).select(
        "ArtistId", *plausible_features()
    )
    means = tracks.groupBy("ArtistId").agg(
        (row_count() / (row_count() + 1)).alias("trust"),
        *[F.avg(name).alias(name) for name in FEATURES],
    )
    roles = tags.select(
        "ArtistId",
        F.when(is_held_out("ArtistId"), "held_out").otherwise("train").alias("role"),
    )
    return standardize_features(
        means.join(roles.distinct(), "ArtistId", "left").fillna("untagged", "role")
    )[0]


def _genre_centroids(tagged_artists: DataFrame) -> DataFrame:
    means = [
        f"sum(trust * sound[{index}]) / (sum(trust) + {_PRIOR_ARTISTS})"
        for index in range(DIMENSIONS)
    ]
    centroid = F.expr(f"array({', '.join(means)})")
    return tagged_artists.groupBy("GenreName").agg(
        row_count().alias("artists"), centroid.alias("sound")
    )


def _discriminants(genres: list[Row], precision: np.ndarray) -> np.ndarray:
    """Return each genre's discriminant weights for the inputs: `sound` times `trust`, `trust`, and the constant 1."""
    means = np.array([genre.sound for genre in genres])
    coefs = means @ precision
    return np.column_stack(
        [
            coefs,
            -(coefs * means).sum(axis=1) / 2,
            np.log([genre.artists for genre in genres]),
        ]
    )


def _evaluate(
    predictions: DataFrame, held_out_tags: DataFrame, most_common: list[str]
) -> Score:
    """Compute the share of held-out artists with a correctly predicted genre, against a most-common-genres baseline."""
    joined = held_out_tags.toDF("artist_id", "genre").join(
        predictions, ["artist_id", "genre"], "left"
    )
    hits = joined.groupBy("artist_id").agg(
        (F.count("place") > 0).alias("model"),
        F.bool_or(F.col("genre").isin(most_common)).alias("baseline"),
    )
    metrics = hits.selectExpr(
        "count(*)", "avg(int(model))", "avg(int(baseline))"
    ).first()
    return Score("artist genres", "hit rate", *metrics)
