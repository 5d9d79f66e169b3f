"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, built by sorting.

Each tree takes its label from a different offset in the signature. After sorting by label, the sets in any subtree
occupy contiguous rows, and each set shares its longest common prefixes with the adjacent rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, rebatch_by_rows
from linernotes.llm.words import permutations

# Candidates must share a label prefix of this length (a root bucket). Each tree uses a disjoint signature band for it.
ROOT_DEPTH = 6
FULL_DEPTH = 15
_MAX_TREES = 256


@dataclass(frozen=True)
class Forest:
    """An LSH forest of `trees` prefix trees, whose buckets are split until at most `leaf_size` sets share a prefix."""

    trees: int
    leaf_size: int = 8
    block_rows: int = 250_000

    @staticmethod
    def reaching(similarity: float, miss_rate: float = 1e-5) -> "Forest":
        """Return the smallest forest whose false negative rate at this Jaccard similarity is at most `miss_rate`.

        A false negative is a pair of sets that shares no root bucket in any tree.
        """
        trees = math.ceil(
            math.log(miss_rate) / math.log1p(-min(similarity**ROOT_DEPTH, 0.5))
        )
        if trees > _MAX_TREES:
            raise ValueError(
                f"a similarity of {similarity} is too low for this miss rate: it needs {trees} trees"
            )
        return Forest(trees)

    def signatures(self, sets: Ragged) -> Ragged:
        """Compute MinHash signatures with one byte per hash function. An empty set has an empty signature."""
        hashes = sets.values.astype(np.uint32)
        non_empty = sets.lengths > 0
        starts = sets.bounds[:-1][non_empty]
        permuted = np.empty(len(sets.values), np.uint32)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in permutations(max(self.trees * ROOT_DEPTH, FULL_DEPTH))
        ]
        symbols = (np.stack(min_hashes, axis=1) * np.uint32(0x9E3779B1) >> 24).astype(
            np.uint8
        )
        return Ragged.of_lengths(symbols.ravel(), non_empty * len(min_hashes))

    def neighbours(self, sets: DataFrame) -> DataFrame:
        """Return candidate pairs (`node`, `partner`, common prefix `depth`) for sets with a `node` and `signature`.

        Sets are paired if they share a leaf or are adjacent in a root bucket, so each has few candidates. Several trees
        may emit the same pair. A null partner flags the node as crowded: its root bucket may hold sets it was not
        paired with, all of which are also flagged. Range partitioning spreads even the largest bucket across tasks.
        """
        doubled = F.concat("signature", "signature")
        labels = [
            F.concat(
                F.lit(bytes([tree])),
                F.substring("twice", tree * ROOT_DEPTH + 1, FULL_DEPTH),
            )
            for tree in range(self.trees)
        ]
        entries = sets.select("node", doubled.alias("twice")).select(
            F.explode(F.array(*labels)).alias("label"), "node"
        )
        ordered = entries.repartitionByRange("label", "node").sortWithinPartitions(
            "label", "node"
        )
        return ordered.mapInArrow(
            self._neighbours_in_order, "node bigint, partner bigint, depth int"
        )

    def _neighbours_in_order(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_rows(batches, self.block_rows):
            nodes = block["node"].to_numpy()
            lcp = _common_prefixes(
                Ragged.of_texts(block["label"]).values.reshape(len(block), -1),
                self.leaf_size,
            )
            depths = _leaf_depths(lcp[-1], self.leaf_size)
            for gap, prefix_lengths in enumerate(lcp, start=1):
                rows = np.flatnonzero(
                    prefix_lengths >= (ROOT_DEPTH if gap == 1 else depths)
                )
                low, high = np.sort([nodes[rows], nodes[rows + gap]], axis=0)
                yield pa.record_batch(
                    {"node": low, "partner": high, "depth": prefix_lengths[rows]}
                )

            # The first and last root buckets may extend into another block, so their sizes are unknown.
            bucket_ids = np.append(0, np.cumsum(lcp[0][:-1] < ROOT_DEPTH))
            crowded = np.flatnonzero(
                (depths > ROOT_DEPTH)
                | (bucket_ids == 0)
                | (bucket_ids == bucket_ids[-1])
            )
            null_partners = pa.nulls(len(crowded), pa.int64())
            yield pa.record_batch(
                {
                    "node": nodes[crowded],
                    "partner": null_partners,
                    "depth": depths[crowded],
                }
            )


def _common_prefixes(labels: np.ndarray, reach: int) -> list[np.ndarray]:
    """Return longest common prefix (LCP) lengths for labels 1 to `reach` rows apart, or -1 across trees."""
    differs = np.pad(labels[1:] != labels[:-1], ((0, 0), (0, 1)), constant_values=True)
    adjacent = np.pad(
        differs.argmax(axis=1).astype(np.int32) - 1, (0, reach), constant_values=-1
    )
    lcp = [adjacent[: len(labels)]]
    for gap in range(1, reach):
        lcp.append(np.minimum(lcp[-1], adjacent[gap : gap + len(labels)]))
    return lcp


def _leaf_depths(window_lcp: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the length of each row's shortest prefix shared by at most `leaf_size` rows, at least `ROOT_DEPTH`.

    `window_lcp` holds the common prefix length of each window of `leaf_size` + 1 consecutive rows.
    """
    padded = np.pad(window_lcp, (leaf_size, 0))
    shifted = (
        padded[shift : shift + len(window_lcp)] for shift in range(leaf_size + 1)
    )
    return np.maximum(np.maximum.reduce(list(shifted)) + 1, ROOT_DEPTH)
