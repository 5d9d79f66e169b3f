"""File utilities that use Spark's Hadoop configuration, so they work on any Hadoop-compatible filesystem."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def as_pattern(spark: SparkSession, path: str) -> str:
    """Return a glob pattern for a Spark reader: escape the path if it exists, otherwise treat it as a pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return escape_glob(path) if fs.exists(hadoop_path) else path


def listed_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input files, including empty ones, in a `file` column. The listing stays in the JVM."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    # Normalize file:/// to file:/ to match the paths in the scan's file metadata.
    return DataFrame(jdf, spark).select(
        F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("file")
    )


def size_in_bytes(spark: SparkSession, folders: list[str]) -> int:
    resolved_paths = (_resolve_path(spark, folder) for folder in folders)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    fs, hadoop_path = _resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


_owned_folders: set[str] = set()


def new_folder(parent: str, label: str) -> str:
    """Generate a unique folder path under `parent` and register it as owned by this process."""
    folder = f"{parent}/{label}.{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if `new_folder` registered it in this process."""
    if folder not in _owned_folders:
        return False
    _owned_folders.remove(folder)
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def row_group_sizes(spark: SparkSession, file_uri: str) -> list[int]:
    """Read the uncompressed size in bytes of each row group from a Parquet file's footer."""
    jvm = spark._jvm
    parquet = jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return [
            row_group.getTotalByteSize()
            for row_group in reader.getRowGroups().toArray()
        ]
    finally:
        reader.close()
