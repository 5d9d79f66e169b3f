"""Full CSV exports: one file or a folder of part files. Parsed like deliveries, but malformed files raise an error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.sources.deliveries import EMPTY, OK, MAX_WHOLE_FILE_BYTES, Delivery

# Quotes are escaped by doubling, there is no other escape character, and whitespace around values is preserved.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_export(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read `fields` as strings, resolved against each part file's header. Raises ValueError on any malformed part.

    If the export has a `record_no` field, it defines the record order. Otherwise the order is defined by `file` and a
    generated `record_no` that increases within each file.
    """
    delivery = Delivery.from_folder(spark, path, fields, whole_file_bytes)
    is_ok = F.col("status") == OK
    has_record_no = F.array_contains("header", "record_no")
    summary = delivery.judged.agg(
        F.min(
            F.when(
                ~is_ok & (F.col("status") != EMPTY),
                F.struct("file", "status", "header"),
            )
        ).alias("damaged"),
        F.count_if(is_ok).alias("parts"),
        F.count_if(is_ok & has_record_no).alias("numbered"),
    ).first()
    if (malformed := summary.damaged) and malformed.status == "bad_header":
        invalid_fields = [
            field for field in fields if malformed.header.count(field) != 1
        ]
        raise ValueError(
            f"{malformed.file} is damaged: bad_header, which lacks or repeats {', '.join(invalid_fields)}"
        )
    if malformed:
        raise ValueError(f"{malformed.file} is damaged: {malformed.status}")
    if not summary.parts:
        raise ValueError(f"{path} is empty")
    if 0 < summary.numbered < summary.parts:
        raise ValueError(f"only some parts of {path} have a record_no")
    if summary.numbered:
        return delivery.bound.select(
            F.col("stated_no").cast("bigint").alias("record_no"), *fields
        )
    return delivery.records


def write_csv_export(records: DataFrame, path: str) -> None:
    """Write raw records to a new folder, in a format that round-trips through `read_csv_export`."""
    records.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)
