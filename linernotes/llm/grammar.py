"""Re-Pair grammar compression (Larsson and Moffat, 1999) of a shard's token ids, with random-access decoding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linernotes.llm.tokens import ID_TYPE

# A rule costs about three symbols to store and saves one symbol per use.
_MIN_PAIR_COUNT = 4
_MIN_GAIN = 0.03


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Terminal symbols index into `alphabet`; each later symbol expands to two earlier ones.

    `lefts` and `rights` hold the two symbols of each rule, `lengths` holds each symbol's expanded length in token ids,
    and `sequence` is the compressed shard.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @staticmethod
    def of(ids: np.ndarray) -> "Grammar":
        """Build a grammar by replacing frequent pairs with new symbols until a pass saves less than `_MIN_GAIN`.

        Each pass replaces many pairs at once. When two overlap, the more frequent one takes priority, as it would with
        sequential replacement.
        """
        alphabet, sequence = _factorize(ids)
        sequence = sequence.astype(np.uint32)
        lefts = rights = np.zeros(0, np.uint32)
        lengths = np.ones(len(alphabet), np.uint32)
        while len(sequence) > _MIN_PAIR_COUNT:
            pairs, pair_ids = _factorize(
                sequence[:-1].astype(np.uint64) << np.uint64(32) | sequence[1:]
            )
            starts = _select_merge_positions(pair_ids, len(pairs))
            selected = pair_ids[starts]
            keep = np.bincount(selected, minlength=len(pairs)) >= _MIN_PAIR_COUNT
            merges = np.flatnonzero(keep[selected])
            sequence = _replace_pairs(
                sequence,
                starts[merges],
                (len(lengths) + np.cumsum(keep) - 1)[selected[merges]],
            )
            left = (pairs[keep] >> np.uint64(32)).astype(np.uint32)
            right = pairs[keep].astype(np.uint32)
            lefts = np.append(lefts, left)
            rights = np.append(rights, right)
            lengths = np.append(lengths, lengths[left] + lengths[right])
            if len(merges) < _MIN_GAIN * len(pair_ids):
                break
        return Grammar(alphabet, lefts, rights, lengths, sequence)

    @staticmethod
    def from_bytes(**fields: bytes) -> "Grammar":
        return Grammar(**{name: _unpack(data) for name, data in fields.items()})

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise each field as a four-byte value count followed by its used bit planes, least significant first."""
        return {name: _pack(values) for name, values in vars(self).items()}

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        bounds = np.concatenate(
            [[0], np.cumsum(self.lengths[self.sequence], dtype=np.int64)]
        )
        first = np.searchsorted(bounds, start, side="right") - 1
        last = np.searchsorted(bounds, stop)
        ids = np.empty(bounds[last] - bounds[first], ID_TYPE)
        symbols = self.sequence[first:last]
        offsets = bounds[first:last] - bounds[first]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[offsets[terminals]] = self.alphabet[symbols[terminals]]
            rules = symbols[nonterminals] - np.intp(len(self.alphabet))
            offsets = offsets[nonterminals]
            lefts = self.lefts[rules]
            symbols = np.append(lefts, self.rights[rules])
            offsets = np.append(offsets, offsets + self.lengths[lefts])
        return ids[start - bounds[first] : stop - bounds[first]]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _select_merge_positions(pair_ids: np.ndarray, n_pairs: int) -> np.ndarray:
    """Return the positions whose pair is more frequent than both overlapping pairs. No two positions are adjacent."""
    # Break ties by hash: with first-appearance order, a repeated passage would shrink by only one pair per pass.
    tie_breaker = np.arange(n_pairs, dtype=np.uint32) * np.uint32(0x9E3779B1)
    priority = (np.bincount(pair_ids) << 32 | tie_breaker)[pair_ids]
    # In a run of identical symbols, skip every second position so that merges do not overlap.
    repeats = np.flatnonzero(pair_ids[1:] == pair_ids[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    priority[repeats[(repeats - run_starts) % 2 == 0]] = 0
    padded = np.pad(priority, 1)
    return np.flatnonzero((priority > padded[:-2]) & (priority > padded[2:]))


def _replace_pairs(
    sequence: np.ndarray, positions: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    merged = np.delete(sequence, positions + 1)
    merged[positions - np.arange(len(positions))] = symbols
    return merged


def _pack(values: np.ndarray) -> bytes:
    planes = (
        np.packbits(values & 1 << bit > 0)
        for bit in range(int(values.max(initial=0)).bit_length())
    )
    return len(values).to_bytes(4, "little") + b"".join(
        plane.tobytes() for plane in planes
    )


def _unpack(data: bytes) -> np.ndarray:
    values = np.zeros(int.from_bytes(data[:4], "little"), np.uint32)
    for plane in np.frombuffer(data, np.uint8)[4:].reshape(
        -1, max(1, -(-len(values) // 8))
    )[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=len(values))
    return values
