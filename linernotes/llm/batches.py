"""Convert Arrow batches to flat NumPy arrays, and rebatch them to bound memory use per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2 << 20


class Ragged:
    """Variable-length rows stored in one flat array: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return Ragged(values, bounds)

    @staticmethod
    def of_rows(rows: list[np.ndarray]) -> "Ragged":
        return Ragged.of_lengths(
            np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))
        )

    @staticmethod
    def of_texts(texts: pa.Array) -> "Ragged":
        """Build a ragged array with one row of UTF-8 bytes per text. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return Ragged(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.bounds[row_indices]
        lengths = self.bounds[1:][row_indices] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def as_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying their bytes."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def as_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def text_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    max_size: int = MAX_BATCH_BYTES,
    size_fn: Callable = text_bytes,
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches whose row sizes (per `size_fn`), excluding the last row, total at most `max_size`."""
    for batch in batches:
        sizes = size_fn(batch).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_size, prepend=-1)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], rows_per_batch: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly `rows_per_batch` rows. The last batch may be smaller but is never empty."""
    buffer, remaining = [], rows_per_batch
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = rows_per_batch
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < rows_per_batch:
        yield pa.concat_batches(buffer)
