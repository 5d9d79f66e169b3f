"""Detect short benchmark items in long documents using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. Items are
therefore partitioned by size (as in Zhu et al., 2016), and for each partition a document is split into blocks no
larger than that partition's items. If a document contains a fraction `t` of an item's shingles, in any positions, then
under one hash function the item has the same MinHash value as some block with probability at least `t / 2`. This bound
determines the number of hash functions. Every candidate is then verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, distinct, rebatch_by_size, concat_ranges
from linernotes.llm.corpus import ROW_KEY, row_key, select_texts, exclude_documents
from linernotes.llm.words import (
    PUNCTUATION_AND_SPACE,
    Words,
    as_sets,
    permutations,
    shingles,
)
from linernotes.operators.columns import create_empty_df, union_all
from linernotes.operators.joins import skew_join
from linernotes.scratch import scratch_table

# Changing one word can alter a third of a short item's shingles, so partial matches must count as leaks.
CONTAINMENT_THRESHOLD = 0.5
INDEX_CHARS = 8_000_000

_MAX_BLOCK_SIZE = 256
# Index overhead of one item's signature, expressed in characters of text.
_SIGNATURE_CHARS = 200
_LEAK_SCHEMA = "doc_id bigint, doc_key bigint, text_hash bigint, item_id bigint, item_shingles bigint, containment double"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-6,
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Find documents containing at least a `containment` fraction of a benchmark item's shingles.

    `benchmark` has `item_id` and `text` columns. The result has one row per matching document and item, with `doc_id`,
    the row key, `item_id`, `item_shingles` and the exact `containment`. Matching ignores case and ASCII punctuation.
    A leak is missed with probability at most `false_negative_rate`, and there are no false positives.

    The corpus is never shuffled. The benchmark is broadcast as indexes of about `index_chars` characters each,
    so a larger benchmark requires one corpus scan per index.

    Null texts and texts without words never match, on either side. An item with fewer than `shingle_words` words
    matches only a document consisting of exactly those words. Benchmark rows are deduplicated, duplicate documents are
    each reported, and null ids are preserved. Other columns are ignored. The result is empty if either input is empty.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    spark = docs.sparkSession
    multipliers = permutations(
        math.ceil(math.log(false_negative_rate) / math.log(1 - containment / 2))
    )
    leak_dfs = [create_empty_df(spark, _LEAK_SCHEMA)]
    for items in _chunk_benchmark(benchmark, index_chars):
        index = spark.sparkContext.broadcast(
            _build_index(items, shingle_words, multipliers)
        )
        search = partial(_search_index, index, multipliers, shingle_words, containment)
        leak_dfs.append(
            scratch_table(
                select_texts(docs, *row_key()).mapInArrow(search, _LEAK_SCHEMA)
            )
        )
        index.destroy()
    return union_all(leak_dfs)


def summarize_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count (`n_items`) and highest-containment item, if any."""
    top_match = F.min(F.struct((-F.col("containment")).alias("order"), "item_id"))
    per_document = (
        leaks.distinct()
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("n_items"),
            top_match["item_id"].alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return skew_join(
        docs.select("doc_id", *row_key()), per_document, ROW_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT_THRESHOLD
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving the remaining rows and their columns unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, containment))


def _chunk_benchmark(benchmark: DataFrame, index_chars: int) -> Iterator[list[Row]]:
    items, char_count = [], 0
    for item in (
        benchmark.select("item_id", "text")
        .where(F.col("text") != "")
        .distinct()
        .toLocalIterator()
    ):
        items.append(item)
        char_count += len(item.text) + _SIGNATURE_CHARS
        if char_count >= index_chars:
            yield items
            items, char_count = [], 0
    if items:
        yield items


def _compute_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    return shingles(
        Words.of(Ragged.of_texts(pc.utf8_lower(texts)), PUNCTUATION_AND_SPACE).hashes(),
        shingle_words,
    )


def _bucket_keys(hash_index: int, minhashes: np.ndarray) -> np.ndarray:
    return minhashes | np.int64(hash_index << 32)


def _build_index(items: list[Row], shingle_words: int, multipliers: np.ndarray) -> dict:
    """Build an index of item ids, shingle sets and hash buckets partitioned by block size, using only plain data."""
    sets = as_sets(
        _compute_shingles(pa.array([item.text for item in items]), shingle_words)
    )
    block_sizes = np.array(
        [
            min(1 << size.bit_length() >> 1, _MAX_BLOCK_SIZE)
            for size in sets.lengths.tolist()
        ]
    )
    partitions = {
        int(size): _build_buckets(
            np.flatnonzero(block_sizes == size), sets, multipliers
        )
        for size in distinct(block_sizes[block_sizes > 0])
    }
    ids = pa.array([item.item_id for item in items], pa.int64())
    return {"ids": ids, "sets": (sets.values, sets.bounds), "partitions": partitions}


def _build_buckets(
    item_indices: np.ndarray, sets: Ragged, multipliers: np.ndarray
) -> dict:
    """Build the sorted bucket `keys`, their `items`, and a low-bit prefilter (`sieve`) that avoids most lookups."""
    item_sets = sets.take(item_indices)
    hashes = item_sets.values.astype(np.uint32)
    signatures = (
        np.minimum.reduceat(hashes * multiplier, item_sets.bounds[:-1])
        for multiplier in multipliers
    )
    entries = np.concatenate(
        [
            _bucket_keys(hash_index, minhashes)
            for hash_index, minhashes in enumerate(signatures)
        ]
    )
    keys, sizes = np.unique(entries, return_counts=True)
    items = Ragged.of_lengths(
        np.tile(item_indices, len(multipliers))[np.argsort(entries)], sizes
    )
    prefilter = np.zeros(1 << (16 * len(keys)).bit_length(), bool)
    prefilter[keys & (len(prefilter) - 1)] = True
    return {"keys": keys, "items": (items.values, items.bounds), "sieve": prefilter}


def _probe_buckets(
    documents: Ragged, block_size: int, buckets: dict, multipliers: np.ndarray
) -> Ragged:
    """For each document, return the buckets in one partition that match the signature of any of its blocks."""
    block_counts = -(-documents.lengths // block_size)
    doc_indices = np.repeat(np.arange(len(documents)), block_counts)
    block_starts = documents.bounds[doc_indices] + block_size * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    # Pad each document's last block by repeating its last shingle.
    positions = np.minimum(
        block_starts + np.arange(block_size)[:, None],
        documents.bounds[doc_indices + 1] - 1,
    )
    hashes = documents.values[positions].astype(np.uint32)
    keys = buckets["keys"]
    prefilter = buckets["sieve"]
    permuted = np.empty_like(hashes)
    hits = []
    for hash_index, multiplier in enumerate(multipliers):
        minhashes = np.multiply(hashes, multiplier, out=permuted).min(axis=0)
        candidate_blocks = np.flatnonzero(
            prefilter.take(minhashes & (len(prefilter) - 1))
        )
        probe_keys = _bucket_keys(hash_index, minhashes[candidate_blocks])
        slots = np.searchsorted(keys, probe_keys) % len(keys)
        hits.append(
            (doc_indices[candidate_blocks] * len(keys) + slots)[
                keys[slots] == probe_keys
            ]
        )
    hit_doc_indices, slots = np.divmod(distinct(np.concatenate(hits)), len(keys))
    return Ragged.of_lengths(
        slots, np.bincount(hit_doc_indices, minlength=len(documents))
    )


def _find_candidates(
    documents: Ragged, partitions: dict, multipliers: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for block_size, buckets in partitions.items():
        items, hits = Ragged(*buckets["items"]), _probe_buckets(
            documents, block_size, buckets, multipliers
        )
        for doc_index in np.flatnonzero(hits.lengths):
            yield doc_index, distinct(
                np.concatenate([items[slot] for slot in hits[doc_index]])
            )


def _containment_scores(doc_shingles: np.ndarray, items: Ragged) -> np.ndarray:
    sorted_shingles = np.sort(doc_shingles)
    is_present = (
        sorted_shingles[
            np.searchsorted(sorted_shingles, items.values) % len(sorted_shingles)
        ]
        == items.values
    )
    return (
        np.add.reduceat(is_present, items.bounds[:-1], dtype=np.int64) / items.lengths
    )


def _search_index(
    index: Broadcast,
    multipliers: np.ndarray,
    shingle_words: int,
    containment: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ids = index.value["ids"]
    sets = Ragged(*index.value["sets"])
    partitions = index.value["partitions"]
    for batch in rebatch_by_size(batches):
        documents = _compute_shingles(batch["text"], shingle_words)
        leaks = []
        for doc_index, items in _find_candidates(documents, partitions, multipliers):
            scores = _containment_scores(documents[doc_index], sets.take(items))
            leaks += [
                (doc_index, items[i], scores[i])
                for i in np.flatnonzero(scores >= containment)
            ]
        if leaks:
            rows, items, scores = map(np.array, zip(*leaks))
            columns = {name: batch[name].take(rows) for name in ("doc_id", *ROW_KEY)}
            yield pa.record_batch(
                columns
                | {
                    "item_id": ids.take(items),
                    "item_shingles": sets.lengths[items],
                    "containment": scores,
                }
            )
