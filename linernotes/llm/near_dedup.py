"""Cluster near-duplicate documents using LSH forest candidates verified by exact Jaccard similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm import crowds
from linernotes.llm.batches import Ragged, rebatch_by_size
from linernotes.llm.components import contract_graph
from linernotes.llm.corpus import (
    ROW_KEY,
    select_unique_documents,
    row_key,
    select_texts,
    exclude_documents,
)
from linernotes.llm.lsh_forest import Forest
from linernotes.llm.words import WHITE_SPACE, Words, as_sets, shingles
from linernotes.operators.graphs import symmetrize_edges, resolve_components
from linernotes.operators.joins import broadcast_if_small, skew_join
from linernotes.operators.ordering import first_per_group
from linernotes.operators.sieve import matching
from linernotes.scratch import checkpoint, checkpoint_with_count, scratch_table

_SKETCH_SCHEMA = "doc_id bigint, doc_key bigint, text_hash bigint, n_shingles bigint, digest binary, signature binary"
# Keep batches small enough for their shingles to stay in the CPU cache while all hash functions are applied.
_BATCH_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    forest: Forest | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, row key, `n_shingles`, `component_id` and a `kept` flag for the representative.

    Each text becomes a set of shingles of `shingle_words` words, split on whitespace with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at least `percent`
    percent, and each connected component is identified by its smallest document id.

    Identical sets are first collapsed into one node. The forest generates candidate pairs, and the remaining pairs in
    crowded buckets are resolved exactly, so an edge is missed only if its sets share no root bucket in any tree. By
    default, the probability is 1e-5 at the threshold and far lower above it. Every edge is verified on the full sets
    of 64-bit shingle hashes.

    Null texts and texts without words have no edges, and long texts are not truncated. Each row is assigned by its own
    text, so duplicate rows get the same result. A component id is null only if the component has no non-null id. Other
    columns are ignored. Empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    forest = forest or Forest.reaching(percent / 100)
    texts = select_texts(docs, *row_key())
    sketches = scratch_table(
        texts.mapInArrow(partial(_sketch, forest, shingle_words), _SKETCH_SCHEMA)
    )
    sets = first_per_group(
        sketches.where("n_shingles > 0"),
        ["digest"],
        [F.asc_nulls_last("doc_id"), "text_hash"],
    )
    sets = scratch_table(sets.withColumn("node", F.monotonically_increasing_id()))

    lsh_pairs = checkpoint(
        forest.neighbours(sets)
        .groupBy("node", "partner")
        .agg(F.max("depth").alias("depth"))
    )
    candidate_nodes = (
        symmetrize_edges(lsh_pairs).where("node IS NOT NULL").groupBy("node")
    )
    candidate_nodes = candidate_nodes.agg(
        F.bool_or(F.col("partner").isNull()).alias("crowded")
    )
    nodes, n_nodes = checkpoint_with_count(
        sets.drop("signature").join(candidate_nodes, "node")
    )
    shingle_sets = _load_shingle_sets(
        matching(texts, nodes.select(*ROW_KEY, "node", "crowded"), n_nodes, *ROW_KEY),
        shingle_words,
    )

    crowded = shingle_sets.where("crowded")
    postings = crowds.postings(crowded, percent)
    candidates = _filter_candidates(
        lsh_pairs,
        broadcast_if_small(nodes.select("node", "n_shingles", "crowded"), n_nodes),
        percent,
    )
    passes = contract_graph(
        _verify_pairs(
            candidates.union(crowds.hub_pairs(postings)), shingle_sets, percent
        )
    )
    extra_edges = _verify_pairs(
        crowds.find_candidate_pairs(
            resolve_components(postings, passes), crowded, percent
        ),
        shingle_sets,
        percent,
    )
    components = resolve_components(
        nodes.select("node", "digest", "doc_id"), contract_graph(extra_edges, passes)
    )

    component_ids = components.groupBy("group").agg(F.min("doc_id").alias("linked_id"))
    linked = skew_join(components, component_ids, "group").select("digest", "linked_id")
    labelled = sets.join(linked, "digest", "left").select(
        "digest", F.coalesce("linked_id", "doc_id").alias("name")
    )
    component_id = F.coalesce("name", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    assignments = skew_join(sketches, labelled, "digest", "left")
    return assignments.select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all their columns.

    Among rows with the same id and text, an arbitrary one is retained.
    """
    row_counts = (
        near_duplicate_groups(docs, percent, shingle_words)
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicates = checkpoint(row_counts.where("NOT kept OR count > 1"))
    return exclude_documents(docs, duplicates).union(
        select_unique_documents(docs, duplicates.where("kept"))
    )


def _load_shingle_sets(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Recompute `shingles` for these nodes. Rereading their texts is cheaper than storing every document's set."""
    node_texts = nodes.select("node", "crowded", "text").dropDuplicates(["node"])
    schema = "node bigint, crowded boolean, shingles array<bigint>"
    return scratch_table(
        node_texts.mapInArrow(partial(_list_shingles, shingle_words), schema)
    )


def _filter_candidates(
    candidates: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Keep the candidate pairs whose set sizes allow them to reach the similarity threshold.

    Among pairs of two crowded nodes, each node needs only the partner with the longest common prefix.
    """
    partners = nodes.select(
        F.col("node").alias("partner"), F.struct("n_shingles", "crowded").alias("other")
    )
    pairs = skew_join(skew_join(candidates, nodes, "node"), partners, "partner")
    size_cols = "n_shingles", "other.n_shingles"
    pairs = pairs.where(100 * F.least(*size_cols) >= percent * F.greatest(*size_cols))
    partner_key = F.when(~(F.col("crowded") & F.col("other.crowded")), F.col("partner"))
    best_partner = F.max(F.struct("depth", "partner"))["partner"]
    return (
        pairs.groupBy("node", partner_key.alias("rival"))
        .agg(best_partner.alias("partner"))
        .drop("rival")
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    partner_sets = shingle_sets.select(
        F.col("node").alias("partner"), F.col("shingles").alias("others")
    )
    joined = skew_join(
        skew_join(pairs.distinct(), shingle_sets.drop("crowded"), "node"),
        partner_sets,
        "partner",
    )
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("others")
    return joined.where(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("node", "partner")


def _compute_shingle_sets(column: pa.Array, shingle_words: int) -> Ragged:
    return as_sets(
        shingles(Words.of(Ragged.of_texts(column), WHITE_SPACE).hashes(), shingle_words)
    )


def _sketch(
    forest: Forest, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        sets = _compute_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
                "n_shingles": sets.lengths,
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "signature": forest.signatures(sets).as_binary(),
            }
        )


def _list_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        sets = _compute_shingle_sets(batch["text"], shingle_words)
        signed = Ragged(sets.values.view(np.int64), sets.bounds)
        yield batch.drop_columns("text").append_column("shingles", signed.as_list())
