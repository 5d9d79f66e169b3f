"""Train models on the export in a data directory. Model artifacts and metrics are written to a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.models import (
    artist_genres,
    clusters,
    collaborators,
    danceability,
    genre_rules,
    neighbours,
    popularity,
)
from linernotes.models.sound import principal_components
from linernotes.network.collaborations import multi_artist_credits
from linernotes.plans.export import read_catalogue, read_current_tracks, read_genres
from linernotes.schemas import FEATURES
from linernotes.sinks.store import create_scratch_store
from linernotes.sources.datasets import read_dataset


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's five nearest neighbours by audio features."""
    return neighbours.similar_tracks(read_current_tracks(spark, data_dir, *FEATURES))


def cluster_tracks_by_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tracks into eight clusters by audio features, as a basis for mood playlists."""
    return clusters.sound_clusters(
        read_current_tracks(spark, data_dir, *FEATURES), create_scratch_store(spark)
    )


def audio_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track's audio features onto the first two principal components."""
    return principal_components(
        read_current_tracks(spark, data_dir, *FEATURES), create_scratch_store(spark)
    )


def predict_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity from its audio features, release year and artists' follower counts."""
    catalogue = read_catalogue(
        spark, data_dir, *popularity.TRACK_COLUMNS, all_artists=True
    )
    store = create_scratch_store(spark)
    return popularity.train_and_predict(catalogue, store).reported(store)


def impute_danceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's danceability label from its other audio features."""
    return danceability.impute(read_dataset(spark, data_dir, "raw_tracks")).reported(
        create_scratch_store(spark)
    )


def predict_artist_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three genres for each artist from the audio features of its tracks."""
    catalogue = read_catalogue(spark, data_dir, *FEATURES, all_artists=True)
    return artist_genres.predict_genres(catalogue).reported(create_scratch_store(spark))


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between genres, to suggest missing tags."""
    return genre_rules.association_rules(read_genres(spark, data_dir))


def recommend_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend likely future collaborators for each artist, based on collaborations before 2020."""
    credits = multi_artist_credits(
        read_catalogue(spark, data_dir, "ReleaseYear", all_artists=True)
    )
    return collaborators.recommend(credits).reported(create_scratch_store(spark))
