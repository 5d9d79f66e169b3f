"""Entry points that run the reports on the export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators.columns import cast_decimals_to_double
from linernotes.plans.catalogue import EXPORT_ORDER
from linernotes.plans.export import read_catalogue, read_current_tracks, read_tracks
from linernotes.plans.staging import link_rows
from linernotes.plans.views import FOLLOWER_VIEW_COLUMNS, TRACK_FOLLOWERS
from linernotes.reports import artists, correlations, estimates, genres, tracks, trends
from linernotes.schemas import FEATURES, TRACK_ARTISTS
from linernotes.sinks.store import create_scratch_store


def current_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored record for each track id."""
    return cast_decimals_to_double(
        tracks.current_tracks(read_tracks(spark, data_dir), EXPORT_ORDER)
    )


def rank_by_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracks by descending energy within each release year."""
    return cast_decimals_to_double(
        tracks.rank_by_energy(read_tracks(spark, data_dir), EXPORT_ORDER)
    )


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's track counts, career span, and mean popularity and energy."""
    return artists.artist_summary(
        read_catalogue(spark, data_dir, "ReleaseYear", "Popularity", "Energy")
    )


def top_tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most popular tracks for each credited artist."""
    return artists.top_tracks(
        read_catalogue(spark, data_dir, "TrackName", "Popularity", all_artists=True)
    )


def artist_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's runs of consecutive release years and the gaps between them."""
    return artists.active_spells(
        read_catalogue(spark, data_dir, "ReleaseYear", all_artists=True)
    )


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each genre's artist and track counts, followers, popularity and audio features."""
    return genres.genre_summary(
        read_catalogue(spark, data_dir, "Popularity", "Energy", "Tempo", "Danceability")
    )


def annual_energising_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-energy track by an artist with followers for each genre and release year."""
    catalogue = read_catalogue(
        spark, data_dir, "ReleaseYear", "TrackName", "Energy", all_artists=True
    )
    return genres.most_energetic_by_year(catalogue)


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share and rank per decade."""
    return genres.share_by_decade(
        read_catalogue(spark, data_dir, "ReleaseYear", all_artists=True)
    )


def yearly_audio_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trends in audio features and track duration."""
    return trends.yearly_audio_trends(
        read_current_tracks(spark, data_dir, *trends.TREND_COLUMNS)
    )


def danceability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track counts and popularity by decade, danceability and explicit flag, with all subtotals."""
    columns = ("ReleaseYear", "Danceability", "Explicit", "Popularity")
    return trends.danceability_cube(
        read_catalogue(spark, data_dir, *columns, all_artists=True)
    )


def popularity_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize track popularity by follower decile and danceability."""
    catalogue = read_catalogue(
        spark, data_dir, *FOLLOWER_VIEW_COLUMNS, all_artists=True
    )
    return trends.popularity_by_reach(TRACK_FOLLOWERS.of(catalogue))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson and Spearman correlations among the audio features and popularity."""
    return correlations.compute_correlations(
        read_current_tracks(spark, data_dir, *correlations.MEASURES)
    )


def approx_artists_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save yearly artist sketches and use them to estimate distinct artists per year, per decade and overall."""
    sketches = estimates.yearly_artist_sketches(
        read_catalogue(spark, data_dir, "ReleaseYear", all_artists=True)
    )
    return estimates.estimate_artists_per_period(
        create_scratch_store(spark).save(estimates.YEARLY_SKETCHES, sketches)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each audio feature by decade."""
    return estimates.feature_quantiles(
        read_current_tracks(spark, data_dir, "ReleaseYear", *FEATURES)
    )


def approx_most_credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that account for at least 0.1% of all credits, with estimated counts."""
    return estimates.most_credited_artists(
        link_rows(read_tracks(spark, data_dir), TRACK_ARTISTS)
    )
