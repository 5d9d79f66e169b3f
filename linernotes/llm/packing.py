"""Pack documents into training sequences by concatenating their token ids and splitting into fixed-length windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import rebatch_by_size
from linernotes.llm.corpus import select_texts
from linernotes.llm.tokens import (
    ID_TYPE,
    ENCODE_BATCH_BYTES,
    Encoder,
    compute_partition_offsets,
)
from linernotes.operators.joins import broadcast_if_small
from linernotes.scratch import scratch_table

SEQUENCE_LENGTH = 1024
_ENCODED_SCHEMA = "doc_id bigint, ids binary, part int, part_end bigint"


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment. Every sequence but the last is full.

    Each row has the `doc_id`, the segment's `start` within the document, its `length` and `ids`, the document's total
    `doc_tokens`, the zero-based `sequence_id`, and the segment's `offset` within that sequence.

    The first pass encodes each partition and stores it with a running token count. Prefix sums over the partition
    totals give each document's global offset, and the second pass splits at sequence boundaries. Documents are not
    shuffled, so the token stream follows the input order; shuffle or sort `docs` first to change it.

    A null or empty text encodes to just `end_id`, and a long text spans multiple sequences. Duplicate rows are each
    packed, and null ids are passed through. Other columns are ignored. Empty input produces empty output.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)
    encoded = scratch_table(
        select_texts(docs).mapInArrow(
            partial(_encode_partition, encoder), _ENCODED_SCHEMA
        )
    )
    doc_tokens = _floor_divide(F.octet_length("ids"), ID_TYPE.itemsize)
    with_offsets = encoded.join(
        broadcast_if_small(*compute_partition_offsets(encoded)), "part"
    ).select(
        "doc_id",
        "ids",
        doc_tokens.alias("doc_tokens"),
        (F.col("part_start") + F.col("part_end")).alias("doc_end"),
    )
    doc_start = F.col("doc_end") - F.col("doc_tokens")
    window_start = F.col("sequence_id") * length
    sequence_ids = F.sequence(
        _floor_divide(doc_start, length), _floor_divide(F.col("doc_end") - 1, length)
    )
    segment_start = F.greatest(doc_start, window_start)
    start = segment_start - doc_start
    size = F.least("doc_end", window_start + length) - segment_start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        F.substring("ids", _tokens_to_bytes(start) + 1, _tokens_to_bytes(size)).alias(
            "ids"
        ),
        "doc_tokens",
        "sequence_id",
        (segment_start - window_start).alias("offset"),
    )


def build_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble training rows with `sequence_id`, `ids`, `n_tokens` before padding, and segment `boundaries`.

    A short sequence is padded to `length`, unless its own length is a power of two.
    """
    record = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(record)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            ids,
            _tokens_to_bytes(padded_length),
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value.cast("bigint"), F.lit(divisor))


def _tokens_to_bytes(n_tokens: Column) -> Column:
    return (n_tokens * ID_TYPE.itemsize).cast("int")


def _encode_partition(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in rebatch_by_size(batches, ENCODE_BATCH_BYTES):
        ids = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids.as_binary(),
                "part": np.full(len(batch), partition_id, np.int32),
                "part_end": token_offset + ids.bounds[1:],
            }
        )
        token_offset += len(ids.values)
