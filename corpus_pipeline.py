"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All but the last return the five columns of the documents table, with `n_chars` matching the output
text. Extra columns are dropped, and empty input gives empty output. Null ids, languages and sources are preserved.
"""

from pyspark.sql import DataFrame, SparkSession

from linernotes.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
)
from linernotes.llm.corpus import as_documents, read_benchmark, read_documents
from linernotes.llm.queries import TOKENIZER
from linernotes.llm.tokens import tokenizer_file
from linernotes.scratch import scratch_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return as_documents(quality_rules.assess(docs).where("kept"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last one. Rows left empty are kept."""
    return as_documents(line_dedup.remove_common_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% similarity), and all documents with no words.

    At most one row is kept among those with the same id and text.
    """
    return as_documents(
        near_dedup.drop_near_duplicates(docs, percent=80, shingle_words=5)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark. Null and empty texts never match."""
    return as_documents(
        decontamination.decontaminate(docs, read_benchmark(spark, sf_dir))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences, returning chunks with ids and positions. Null text yields only EOS."""
    return packing.pack(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", remove_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
