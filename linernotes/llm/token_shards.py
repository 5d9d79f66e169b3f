"""Store a corpus as token ids in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables. `shards` has one row per shard, ordered by `doc_id` across files, with
the document ids, their token counts and the `Grammar` fields. `starts` has one row per file, with its global token
offset. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, rebatch_by_size
from linernotes.llm.corpus import select_texts
from linernotes.llm.grammar import Grammar
from linernotes.llm.tokens import (
    ENCODE_BATCH_BYTES,
    OFFSETS_SCHEMA,
    Encoder,
    compute_partition_offsets,
)
from linernotes.operators.joins import broadcast_if_small

SHARD_TOKENS = 500_000
_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "part int, part_end bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Each shard is one large row. Small row groups keep read batches small and let range reads skip row groups.
_WRITER_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents, append `end_id` to each, and write them to a new store at `path` in `doc_id` order.

    Documents are never split, regardless of length: a shard is flushed once it has at least `shard_tokens` tokens. A
    null or empty text is stored as just `end_id`. Null ids sort first; rows with duplicate ids are all stored, ordered
    by text hash. Other columns are ignored. Empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    compress = partial(
        _compress_partition, Encoder(spark, tokenizer_path, end_id), shard_tokens
    )
    sorted_docs.mapInArrow(compress, _SHARD_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/shards")
    offsets, _ = compute_partition_offsets(_read_shards(spark, path))
    offsets.coalesce(1).write.parquet(f"{path}/starts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    offsets = _read_partition_offsets(spark, path)
    shards = _read_shards(spark, path).join(
        broadcast_if_small(offsets, offsets.count()), "part"
    )
    return _decode_range(shards, _shard_start(), _shard_end())


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the global token range [`start`, `stop`) with the schema of `read_tokens`, one row per document segment.

    Only files that overlap the range are read, and only the grammar symbols that cover it are expanded.
    """
    offsets = _read_partition_offsets(spark, path).where(F.col("part_start") < stop)
    first_part, last_part = offsets.agg(
        F.max(F.when(F.col("part_start") <= start, F.col("part"))), F.max("part")
    ).first()
    first_part = first_part or 0
    last_part = last_part or 0
    shards = _read_shards(spark, path).where(
        F.col("part").between(first_part, last_part)
    )
    shards = shards.join(
        broadcast_if_small(
            offsets.where(F.col("part") >= first_part), last_part - first_part + 1
        ),
        "part",
    )
    return _decode_range(
        shards,
        F.greatest(_shard_start(), F.lit(start)),
        F.least(_shard_end(), F.lit(stop)),
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_partition_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSETS_SCHEMA).parquet(f"{path}/starts")


def _shard_end() -> Column:
    return F.col("part_start") + F.col("part_end")


def _shard_start() -> Column:
    return _shard_end() - F.col("n_tokens")


def _decode_range(shards: DataFrame, start: Column, stop: Column) -> DataFrame:
    overlapping_shards = shards.where(start < stop).select(
        _shard_start().alias("origin"),
        start.alias("start"),
        stop.alias("stop"),
        "doc_ids",
        "doc_tokens",
        *_GRAMMAR_FIELDS,
    )
    return overlapping_shards.mapInArrow(_decode_shards, _DOCUMENT_SCHEMA)


def _iter_shards(
    encoder: Encoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[list, Ragged]]:
    doc_ids, encoded_docs, token_count = [], [], 0
    for batch in rebatch_by_size(batches, ENCODE_BATCH_BYTES):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(token_ids)
            token_count += len(token_ids)
            if token_count >= shard_tokens:
                yield doc_ids, Ragged.of_rows(encoded_docs)
                doc_ids, encoded_docs, token_count = [], [], 0
    if encoded_docs:
        yield doc_ids, Ragged.of_rows(encoded_docs)


def _compress_partition(
    encoder: Encoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    cumulative_tokens = 0
    for doc_ids, token_ids in _iter_shards(encoder, shard_tokens, batches):
        cumulative_tokens += len(token_ids.values)
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "part_end": [cumulative_tokens],
                "n_tokens": [len(token_ids.values)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": [token_ids.lengths],
                **{
                    name: [data]
                    for name, data in Grammar.of(token_ids.values).to_bytes().items()
                },
            }
        )


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            shard_offset, start, stop = (
                shard[name].as_py() for name in ("origin", "start", "stop")
            )
            grammar = Grammar.from_bytes(
                **{name: shard[name].as_py() for name in _GRAMMAR_FIELDS}
            )
            doc_bounds = np.cumsum(
                np.append(shard_offset, shard["doc_tokens"].values)
            ).clip(start, stop)
            token_ids = Ragged(
                grammar.extract(start - shard_offset, stop - shard_offset),
                doc_bounds - start,
            )
            columns = {
                "start": doc_bounds[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.as_binary(),
            }
            first_doc, last_doc = token_ids.owners(
                np.array([0, stop - start - 1])
            ).tolist()
            yield pa.record_batch({"doc_id": shard["doc_ids"].values, **columns}).slice(
                first_doc, last_doc - first_doc + 1
            )
