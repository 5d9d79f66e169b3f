"""Read and validate delivered CSV files, which may differ in column order or be malformed.

A file's `status` is the first that applies of: empty, bad_quoting, bad_header (a required field is missing or
duplicated), ragged (a record has fewer or more fields than the header) and ok. Only ok files produce records.

A leading byte order mark in a stored file is treated as part of the encoding and stripped. File size affects only how
the work is split across tasks, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import filesystem
from linernotes.functions import csv
from linernotes.functions.text import cell
from linernotes.operators.columns import evaluate_once, union_all
from linernotes.operators.joins import broadcast_if_small, skew_join
from linernotes.scratch import checkpoint_with_count
from linernotes.sources.datasets import read_dataset
from linernotes.sources.large_csv import read_split_records, scan_lines

EMPTY = "empty"
OK = "ok"

# Files up to this size are parsed in memory by a single task. Larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 << 20
# Extensions that Spark treats as compressed. The size of such a file does not indicate its uncompressed size.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


@dataclass(frozen=True)
class Delivery:
    """The validation results and parsed records of a set of CSV files.

    `judged` is `files` plus each file's `header`. `bound` is `records` plus `stated_no`, the raw value of the file's
    own `record_no` field, if it has one.
    """

    judged: DataFrame
    bound: DataFrame

    @property
    def files(self) -> DataFrame:
        """Each file's `status` and, if it is ok, its number of `records`."""
        return self.judged.drop("header")

    @property
    def records(self) -> DataFrame:
        """Each record's 1-based `record_no` within its file, and the requested fields as non-null strings."""
        return self.bound.drop("stated_no")

    @classmethod
    def from_texts(cls, texts: DataFrame, fields: Sequence[str]) -> "Delivery":
        """Parse the `csv_text` column without a shuffle. Other columns identify the file and are passed through."""
        id_columns = [name for name in texts.columns if name != "csv_text"]
        text, rows = cell("csv_text"), F.col("rows")
        split_rows = F.when(
            csv.is_well_quoted(text),
            F.transform(csv.split_records(text), csv.split_cells),
        )
        parsed = evaluate_once(texts, rows=split_rows).withColumn(
            "header", F.transform(F.get(rows, 0), csv.unquote)
        )
        has_uniform_width = (
            F.size(F.array_distinct(F.transform(rows, lambda cells: F.size(cells))))
            == 1
        )
        status = F.when(text == "", EMPTY).otherwise(
            _file_status(rows.isNotNull(), has_uniform_width, fields)
        )
        validated = evaluate_once(
            parsed, status=status, positions=_field_positions(fields)
        )

        files = validated.select(
            *id_columns,
            "status",
            _null_unless_ok(F.size(rows) - 1).alias("records"),
            "header"
        )
        records = validated.where(F.col("status") == OK).select(
            *id_columns,
            "positions",
            F.posexplode_outer(rows).alias("record_no", "cells")
        )
        return cls(files, _select_fields_by_header(records, id_columns, fields))

    @classmethod
    def from_split_records(
        cls, quoting_checks: DataFrame, records: DataFrame, fields: Sequence[str]
    ) -> "Delivery":
        """Parse files of any size from the output of `read_split_records`. Both DataFrames have a `file` column."""
        file_stats = records.groupBy("file").agg(
            F.transform(
                F.max(F.when(F.col("record_no") == 0, F.col("cells"))), csv.unquote
            ).alias("header"),
            (F.min(F.size("cells")) == F.max(F.size("cells"))).alias("even"),
            F.max("record_no").alias("records"),
        )
        validation_columns = {
            "status": _file_status(F.col("well_quoted"), F.col("even"), fields),
            "positions": _field_positions(fields),
        }
        validated, count = checkpoint_with_count(
            quoting_checks.join(file_stats, "file", "left").withColumns(
                validation_columns
            )
        )
        valid_files = broadcast_if_small(
            validated.where(F.col("status") == OK).select("file", "positions"), count
        )
        files = validated.select(
            "file",
            "status",
            _null_unless_ok(F.col("records")).alias("records"),
            "header",
        )
        return cls(
            files,
            _select_fields_by_header(
                skew_join(records, valid_files, "file"), ["file"], fields
            ),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        fields: Sequence[str],
        max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> "Delivery":
        """Read all UTF-8 files in a folder, or a single file. Both DataFrames have a `file` column."""
        pattern = filesystem.as_pattern(spark, folder)
        is_large = (F.col("_metadata.file_size") > max_whole_file_bytes) | F.col(
            "_metadata.file_name"
        ).rlike(_COMPRESSED_SUFFIX_PATTERN)
        whole_files = spark.read.text(pattern, wholetext=True)
        parts = [cls.from_texts(_file_texts(whole_files.where(~is_large)), fields)]
        if not scan_listing(spark, pattern).where(is_large).isEmpty():
            split_result = read_split_records(
                scan_lines(spark, pattern).where(is_large)
            )
            parts.append(cls.from_split_records(*split_result, fields))

        # Spark lists zero-byte files but never opens them.
        listing = filesystem.listed_files(whole_files)
        files = listing.join(
            union_all(part.judged for part in parts), "file", "left"
        ).fillna(EMPTY, "status")
        return cls(files, union_all(part.bound for part in parts))

    @classmethod
    def from_dataset(
        cls, spark: SparkSession, data_dir: str, name: str, fields: Sequence[str]
    ) -> "Delivery":
        """Read the files stored in a dataset. Both DataFrames have `file_id` and a `file` name that includes it."""
        return cls.from_texts(
            dataset_texts(read_dataset(spark, data_dir, name)), fields
        )

    def broken_files(self, dataset: str) -> DataFrame:
        """Return the files that failed validation, labelled with their dataset."""
        return self.files.where(F.col("status") != OK).select(
            F.lit(dataset).alias("dataset"), "file", "status"
        )


def dataset_texts(files: DataFrame) -> DataFrame:
    """Select `file_id`, `file` and `csv_text` from a batch or stream. `file` includes the ID, as names may repeat."""
    return files.select(
        "file_id", F.concat_ws("#", "file_name", "file_id").alias("file"), "csv_text"
    )


def content_digest() -> Column:
    """Return the SHA-256 hash of `csv_text`, used to deduplicate files without shuffling their contents."""
    return F.sha2(cell("csv_text"), 256)


def scan_listing(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of each non-empty file without reading its contents."""
    return spark.read.format("binaryFile").load(pattern).drop("content")


def _file_texts(whole_files: DataFrame) -> DataFrame:
    text = F.col("value")
    without_bom = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    return whole_files.select(
        F.col("_metadata.file_path").alias("file"), without_bom.alias("csv_text")
    )


def _file_status(
    is_well_quoted: Column, has_uniform_width: Column, fields: Sequence[str]
) -> Column:
    matched_fields = F.array_sort(F.filter("header", lambda name: name.isin(*fields)))
    return (
        F.when(~is_well_quoted, "bad_quoting")
        .when(matched_fields != F.lit(sorted(fields)), "bad_header")
        .when(~has_uniform_width, "ragged")
        .otherwise(OK)
    )


def _null_unless_ok(count: Column) -> Column:
    return F.when(F.col("status") == OK, count).cast("bigint")


def _field_positions(fields: Sequence[str]) -> Column:
    return F.transform(
        F.lit([*fields, "record_no"]),
        lambda field: F.array_position("header", field).cast("int") - 1,
    )


def _select_fields_by_header(
    records: DataFrame, id_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Select each field by its position in the file's header."""
    field_values = F.transform(
        "positions", lambda position: csv.unquote(F.get("cells", position))
    )
    data_rows = evaluate_once(
        records.where(F.col("record_no") > 0), picked=field_values
    )
    field_columns = [
        F.col("picked")[index].alias(field)
        for index, field in enumerate([*fields, "stated_no"])
    ]
    return data_rows.select(
        *id_columns, F.col("record_no").cast("bigint"), *field_columns
    )
