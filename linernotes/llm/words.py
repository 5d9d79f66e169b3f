"""Vectorized word splitting and shingling, using 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from linernotes.llm.batches import Ragged, distinct, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION_AND_SPACE = bytes(code for code in range(128) if not chr(code).isalnum())
_SPACE_BYTE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words per text: `codes` index into `vocabulary`, and `starts` holds the byte offsets."""

    codes: Ragged
    vocabulary: pa.Array
    starts: np.ndarray

    @staticmethod
    def of(texts: Ragged, separators: bytes) -> "Words":
        """Split UTF-8 texts on ASCII `separators`, which must include the space. Only A to Z are lowercased."""
        translation_table = bytes(
            _SPACE_BYTE if code in separators else code for code in range(256)
        ).lower()
        normalized = texts.values.tobytes().translate(translation_table)
        in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != _SPACE_BYTE
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        words = (
            Ragged.of_lengths(word_bytes, ends - starts).as_binary().dictionary_encode()
        )
        return Words(
            Ragged(words.indices.to_numpy(), np.searchsorted(starts, texts.bounds)),
            words.dictionary,
            starts,
        )

    def hashes(self) -> Ragged:
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return Ragged(hashes[self.codes.values], self.codes.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def permutations(count: int) -> np.ndarray:
    """Return `count` deterministic odd multipliers, each defining a MinHash permutation of 32-bit hashes."""
    return np.array(
        [xxhash.xxh32_intdigest(str(index).encode()) | 1 for index in range(count)],
        np.uint32,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's `width`-word shingles, in order. Shorter texts yield one shingle, or none if empty."""
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, lengths > 0)
    windows = window_hashes(np.pad(words.values, (0, width - 1)), width)
    result = Ragged.of_lengths(
        windows[concat_ranges(words.bounds[:-1], counts)], counts
    )
    for text_index in np.flatnonzero((lengths > 0) & (lengths < width)):
        result.values[result.bounds[text_index]] = xxhash.xxh3_64_intdigest(
            words[text_index]
        )
    return result


def as_sets(rows: Ragged) -> Ragged:
    """Deduplicate the values in each row and sort them in ascending order."""
    return Ragged.of_rows([distinct(row) for row in rows])
