"""Queries that run each operator on a data directory's full `documents` table. Texts and ids are reported as checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm import (
    decontamination,
    language_id,
    license_templates,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    quality_rules,
    sharding,
    token_shards,
)
from linernotes.llm.corpus import ROW_KEY, read_benchmark, read_documents, select_texts
from linernotes.llm.tokens import tokenizer_file
from linernotes.scratch import scratch_folder, scratch_table

TOKENIZER = "byte_bpe_50k.json"


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each document segment."""
    return _with_checksum(
        packing.pack(
            read_documents(spark, data_dir), tokenizer_file(TOKENIZER), 1024, end_id=0
        )
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 20% of documents marked `held_out`."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-coverage item."""
    docs = read_documents(spark, data_dir)
    return decontamination.summarize_contamination(
        docs, decontamination.find_leaks(docs, read_benchmark(spark, data_dir))
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences. Base matches cover the four licence names; `labels` also includes notices."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(license_templates.NAMES)
    )
    return licenses.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _join_labels(base_matches["label"]).alias("base_labels"),
        _join_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each document's cleaned text and removed spans."""
    cleaned = passage_dedup.remove_repeated_passages(
        select_texts(read_documents(spark, data_dir))
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    span_count = F.size("removed").cast("bigint")
    return cleaned.select(
        "doc_id",
        span_count.alias("n_removed"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return a checksum per document."""
    path = scratch_folder(spark, "tokens")
    token_shards.write_tokens(
        read_documents(spark, data_dir), path, tokenizer_file(TOKENIZER), end_id=2
    )
    return _with_checksum(token_shards.read_tokens(spark, path))


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line statistics, fraction of text removed by line filtering, and `kept` flag."""
    return quality_rules.assess(select_texts(read_documents(spark, data_dir))).drop(
        "text"
    )


def remove_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents and return line counts and a checksum of each remaining text."""
    cleaned = line_dedup.remove_common_lines(
        select_texts(read_documents(spark, data_dir)), min_docs=3, min_chars=20
    )
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", checksum.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return near_dedup.near_duplicate_groups(
        read_documents(spark, data_dir), percent=85
    ).drop(*ROW_KEY)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one, co-locating identical texts where they fit."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + 1
    digest = F.unhex(F.md5(text))
    docs = read_documents(spark, data_dir)
    docs = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        digest.alias("digest"),
    )
    docs = scratch_table(docs)
    sharded_docs = sharding.assign_shards(
        docs.drop("digest"), sharding.links_within_groups(docs, F.col("digest")), 16
    )
    balance_metric = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
