"""NumPy kernels that run on executors, one Arrow batch at a time."""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_ROWS = 128


def to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def smallest_k_indices(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` lowest costs, lowest first. Overwrites those costs in place."""
    rows = np.arange(len(costs))
    indices = np.empty((len(costs), count), dtype=np.intp)
    for rank in range(count):
        indices[:, rank] = costs.argmin(axis=1)
        costs[rows, indices[:, rank]] = np.inf
    return indices


def on_curves(
    batches: Iterator[pa.RecordBatch], frames: np.ndarray, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each row once per rotation in `frames`, adding the `curve` index and the row's Z-order key (`position`)."""
    for batch in filter(len, batches):
        points = to_matrix(batch["sound"])
        for curve, (frame, offset) in enumerate(zip(frames, offsets)):
            rotated = points @ frame
            cells = (
                (np.arctan(rotated / 8) / (2 * np.pi) + 0.25 + offset / 2) * 2**32
            ).astype(">u4")
            bits = np.unpackbits(cells.view(np.uint8).reshape(*cells.shape, 4), axis=2)
            keys = np.ascontiguousarray(np.packbits(bits, axis=1))
            position = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(32), len(keys), [None, pa.py_buffer(keys)]
            )
            with_curve = batch.append_column(
                "curve", pa.array(np.full(len(keys), curve, dtype=np.int32))
            )
            yield with_curve.append_column("position", position.cast(pa.binary()))


def nearest_in_blocks(
    batches: Iterator[pa.RecordBatch], count: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Apply `nearest_in_block` to each (`block`, `curve`) group. The input must be sorted by those columns."""
    for _, slices in groupby(_iter_block_slices(batches), key=lambda item: item[0]):
        yield from nearest_in_block(
            pa.Table.from_batches([rows for _, rows in slices]), count, reach
        ).to_batches()


def nearest_in_block(rows: pa.Table, count: int, reach: int) -> pa.Table:
    """Find each row's `count` nearest tracks among at least `reach` rows on either side.

    Overlap rows from adjacent blocks (`is_lent`) are used only as candidates.
    """
    rows = rows.sort_by("number")
    points = to_matrix(rows["sound"].combine_chunks())
    ids = rows["track_id"].combine_chunks()
    query_indices = np.flatnonzero(~rows["is_lent"].to_numpy())
    neighbour_indices = _nearest_neighbours(points, min(count, len(rows) - 1), reach)[
        query_indices
    ]
    distances = np.linalg.norm(
        points[neighbour_indices] - points[query_indices, None], axis=2
    )
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), ids.take(neighbour_indices.ravel())],
        ["distance", "similar_id"],
    )
    neighbour_lists = pa.ListArray.from_arrays(
        np.arange(len(query_indices) + 1, dtype=np.int32) * neighbour_indices.shape[1],
        neighbours,
    )
    return pa.table({"track_id": ids.take(query_indices), "near": neighbour_lists})


def nearest_to_probes(
    batches: Iterator[pa.RecordBatch], probes: list[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's `track_id` with the `distance` to each of its `count` nearest rows in every batch."""
    for batch in filter(len, batches):
        points = to_matrix(batch["sound"])
        for probe_batch in probes:
            queries = to_matrix(probe_batch["sound"])
            neighbour_indices = smallest_k_indices(
                np.einsum("ij,ij->i", points, points) - 2 * queries @ points.T,
                min(count, len(points)),
            )
            distances = np.linalg.norm(
                points[neighbour_indices] - queries[:, None], axis=2
            )
            ids = probe_batch["track_id"].take(
                np.repeat(np.arange(len(probe_batch)), neighbour_indices.shape[1])
            )
            yield pa.record_batch({"track_id": ids, "distance": distances.ravel()})


def best_classes(
    batches: Iterator[pa.RecordBatch],
    classes: list[str],
    weights: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each row once for each of its top `count` classes by linear `score`, dropping the `inputs` column."""
    names, count = pa.array(classes), min(count, len(classes))
    for batch in filter(len, batches):
        inputs = to_matrix(batch["inputs"])
        chunk_starts = range(0, len(inputs), _CHUNK_ROWS)
        top_indices = np.vstack(
            [
                smallest_k_indices(
                    -inputs[start : start + _CHUNK_ROWS] @ weights.T, count
                )
                for start in chunk_starts
            ]
        )
        scores = np.einsum("ij,ikj->ik", inputs, weights[top_indices])
        rows = batch.drop_columns("inputs").take(
            np.repeat(np.arange(len(inputs)), count)
        )
        yield rows.append_column(
            "class", names.take(top_indices.ravel())
        ).append_column("score", pa.array(scores.ravel()))


def _iter_block_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        curves = batch["curve"].to_numpy()
        boundaries = np.flatnonzero(np.diff(blocks) | np.diff(curves)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (blocks[start], curves[start]), batch.slice(start, end - start)


def _nearest_neighbours(points: np.ndarray, count: int, reach: int) -> np.ndarray:
    neighbour_indices = []
    for start in range(0, len(points), _CHUNK_ROWS):
        window_start = max(start - reach, 0)
        queries = points[start : start + _CHUNK_ROWS] - points[start]
        candidates = points[window_start : start + _CHUNK_ROWS + reach] - points[start]
        # Squared distance without the query's squared norm, which is constant across its candidates.
        costs = -2 * queries @ candidates.T
        costs += np.einsum("ij,ij->i", candidates, candidates)
        np.fill_diagonal(costs[:, start - window_start :], np.inf)
        neighbour_indices.append(smallest_k_indices(costs, count) + window_start)
    return np.vstack(neighbour_indices)
