"""Read the corpus tables and join per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.sieve import bloom_left_join, matching, unmatched
from linernotes.scratch import checkpoint_with_count
from linernotes.sources.datasets import repartition_if_needed

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
ROW_KEY = ["doc_key", "text_hash"]
_MIN_BIGINT = -(1 << 63)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    return repartition_if_needed(docs, docs.inputFiles())


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def as_documents(rows: DataFrame) -> DataFrame:
    """Select the columns of the documents table, recomputing `n_chars` from the current text."""
    return rows.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("bigint").alias("n_chars"),
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that tasks expect, along with any extra columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_columns
    )


def row_key() -> list[Column]:
    """Build the `ROW_KEY` columns. They are never null and distinguish rows with the same id but different text."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_BIGINT)).alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the documents, packed in a `doc` struct, to `results`, which must have at most one row per row key.

    Documents without results skip the shuffle. The others are shuffled but not sorted.
    """
    return bloom_left_join(
        _pack_documents(docs), *checkpoint_with_count(results), *ROW_KEY
    )


def unpack_documents(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the `doc` struct and add the result columns, replacing any existing column with the same name."""
    doc_columns = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in rows.schema["doc"].dataType.names
    }
    return rows.select(
        *(
            doc_columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join the documents against `excluded_keys` on the row key, moving the keys to avoid shuffling the text."""
    return unpack_documents(
        unmatched(
            _pack_documents(docs),
            *checkpoint_with_count(excluded_keys.select(*ROW_KEY).distinct()),
            *ROW_KEY,
        )
    )


def select_unique_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per row key in `selected_keys`. The documents are not scanned if there are no keys."""
    keys, key_count = checkpoint_with_count(selected_keys.select(*ROW_KEY).distinct())
    matched_docs = matching(
        _pack_documents(docs if key_count else docs.limit(0)), keys, key_count, *ROW_KEY
    )
    return unpack_documents(matched_docs.dropDuplicates(ROW_KEY))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack the document columns into a `doc` struct to avoid name collisions in joins, and add the row key."""
    return docs.select(F.struct("*").alias("doc"), *row_key())
