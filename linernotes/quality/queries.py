"""Entry points that run the data quality checks on the raw datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.changes import messages
from linernotes.plans.export import (
    Export,
    read_catalogue,
    read_current_tracks,
    read_genres,
    read_tracks,
)
from linernotes.plans.staging import stage_tracks
from linernotes.plans.views import FOLLOWER_VIEW_COLUMNS
from linernotes.quality import (
    artist_names,
    drift,
    duplicate_artists,
    inputs,
    integrity,
    reissues,
    repairs,
    values,
)
from linernotes.quality.genre_spellings import find_variant_spellings
from linernotes.schemas import ARTIST, ARTISTS, DATE_PARTS, TRACK, TRACKS
from linernotes.sources.datasets import read_dataset


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's parse status, record count and whether it duplicates an earlier file."""
    track_audit = inputs.audit_files(
        read_dataset(spark, data_dir, "track_files"), TRACK
    )
    return track_audit.unionByName(
        inputs.audit_files(read_dataset(spark, data_dir, "artist_files"), ARTIST)
    )


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, length and numeric range of every field in the export."""
    export = Export.read(spark, data_dir)
    return inputs.profile_fields(export.tracks, TRACK).unionByName(
        inputs.profile_fields(export.artists, ARTIST)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export records that a load filters out, rejects and stores, broken down by reason."""
    return inputs.reconcile(Export.read(spark, data_dir))


def dangling_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credited artists that are missing from the Artists table, with the likely cause."""
    export = Export.read(spark, data_dir)
    return integrity.find_dangling_credits(
        export.catalogue(all_artists=True), export.artists
    )


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate track and artist ids, with the columns whose values differ."""
    catalogue = read_catalogue(spark, data_dir, *TRACKS.names[1:])
    track_conflicts = integrity.find_conflicting_ids(catalogue.tracks, TRACKS)
    return track_conflicts.unionByName(
        integrity.find_conflicting_ids(catalogue.artists, ARTISTS)
    )


def follower_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose follower total is distorted by duplicate tracks, credits or artists."""
    return integrity.follower_overcount(
        read_catalogue(spark, data_dir, *FOLLOWER_VIEW_COLUMNS, all_artists=True)
    )


def credit_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists whose credited name on a track differs from their name in the Artists table."""
    export = Export.read(spark, data_dir)
    return integrity.find_credit_name_mismatches(
        export.tracks, export.current_artists()
    )


def release_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, partial and invalid stored dates per release year."""
    return values.release_date_quality(read_tracks(spark, data_dir))


def audio_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose duration, loudness or tempo is an outlier for their decade."""
    return values.find_outliers(
        read_current_tracks(spark, data_dir, "ReleaseYear", *values.OUTLIER_MEASURES)
    )


def reissued_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs released under multiple track ids and map each track to the original."""
    return reissues.reissued_tracks(
        read_catalogue(spark, data_dir, "TrackName", *DATE_PARTS, all_artists=True)
    )


def similar_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names that are identical or one edit apart."""
    return artist_names.find_similar_names(
        Export.read(spark, data_dir).current_artists()
    )


def resolve_duplicate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate artists by mapping every artist id to its canonical id."""
    return duplicate_artists.resolve(read_catalogue(spark, data_dir, "ReleaseYear"))


def genre_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of stored genres to the more common, canonical spelling."""
    return find_variant_spellings(read_genres(spark, data_dir))


def recoverable_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected tracks could be loaded after normalizing their dates, flags and musical keys."""
    return repairs.find_recoverable_tracks(read_dataset(spark, data_dir, "raw_tracks"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header layout in the delivered files, when it was used and its missing, extra or reordered fields."""
    layouts = drift.summarize_header_layouts(
        read_dataset(spark, data_dir, "track_files"), TRACK
    )
    return layouts.unionByName(
        drift.summarize_header_layouts(
            read_dataset(spark, data_dir, "artist_files"), ARTIST
        )
    )


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each audio feature between the stored tracks and the feed's upserts."""
    latest = messages.get_latest_messages(
        stage_tracks(read_dataset(spark, data_dir, "track_feed")), "TrackId"
    )
    return drift.compute_feature_drift(
        read_tracks(spark, data_dir), latest.where(messages.is_upsert())
    )
