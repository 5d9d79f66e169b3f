"""Queries that run the CSV readers on the files stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.schemas import ARTIST_FIELDS, TRACK_FIELDS
from linernotes.sources.deliveries import Delivery


def scan_tracks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all valid track files, regardless of column order, quoting or line endings."""
    return Delivery.from_dataset(
        spark, data_dir, "track_files", TRACK_FIELDS
    ).records.select("file_id", *TRACK_FIELDS)


def scan_artists_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all valid artist files, regardless of column order, quoting or line endings."""
    delivery = Delivery.from_dataset(spark, data_dir, "artist_files", ARTIST_FIELDS)
    return delivery.records.select("file_id", *ARTIST_FIELDS)
