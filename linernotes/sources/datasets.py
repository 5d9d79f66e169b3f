"""Readers for the six raw datasets, each a Parquet file or folder named `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from linernotes import filesystem
from linernotes.schemas import ARTIST_FIELDS, TRACK_FIELDS, string_schema_ddl

_FILE_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp, csv_text string"
_ENVELOPE_SCHEMA = (
    "message_id bigint, changed_at timestamp, arrived_at timestamp, is_deleted boolean"
)

SCHEMAS = {
    "raw_tracks": f"record_no bigint, {string_schema_ddl(TRACK_FIELDS)}",
    "raw_artists": f"record_no bigint, {string_schema_ddl(ARTIST_FIELDS)}",
    "track_files": _FILE_SCHEMA,
    "artist_files": _FILE_SCHEMA,
    "track_feed": f"{_ENVELOPE_SCHEMA}, {string_schema_ddl(TRACK_FIELDS)}",
    "artist_feed": f"{_ENVELOPE_SCHEMA}, {string_schema_ddl(ARTIST_FIELDS)}",
}

# Below this size, parsing a row group in a single task is faster than repartitioning it.
REPARTITION_MIN_BYTES = 1_500_000
_MAX_FOOTERS_READ = 32
# By default a stream skips new files over a week older than the newest one, which can drop moved or backfilled files.
_MAX_FILE_AGE = "365000d"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its fixed schema, repartitioning if its files cannot be split across the available cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_needed(df, df.inputFiles())


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a dataset as a stream that picks up every Parquet file added to it, regardless of age."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if not filesystem.is_file(spark, path):
        return reader.parquet(path)
    # The file source requires a folder or a glob, so use a glob that matches only this file.
    df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return repartition_if_needed(
        df, spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    )


def repartition_if_needed(df: DataFrame, files: list[str]) -> DataFrame:
    """Repartition `df` only if a scan would leave most cores idle while a few parse large row groups."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(files) >= num_cores or len(files) > _MAX_FOOTERS_READ:
        return df
    row_group_sizes = [
        size
        for file in files
        for size in filesystem.row_group_sizes(df.sparkSession, file)
    ]
    if (
        2 * len(row_group_sizes) >= num_cores
        or max(row_group_sizes, default=0) < REPARTITION_MIN_BYTES
    ):
        return df
    # Hash partitioning on a unique column avoids the sort that round-robin requires. Feeds have no such column.
    return df.repartition(
        num_cores, *[name for name in df.columns if name in ("record_no", "file_id")]
    )
