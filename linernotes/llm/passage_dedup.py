"""Passage-level deduplication: hash normalised text units and keep only the first-ranked occurrence of each."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, distinct, rebatch_by_size, concat_ranges
from linernotes.llm.corpus import ROW_KEY, join_results, row_key, unpack_documents
from linernotes.llm.words import PUNCTUATION_AND_SPACE, Words, window_hashes
from linernotes.operators.joins import skew_join
from linernotes.operators.sieve import matching
from linernotes.scratch import checkpoint_with_count, scratch_table

# Minimum number of line breaks between two words that marks a boundary, by unit type.
_LINE_BREAKS = {"line": 1, "paragraph": 2}
_RANK_COLUMNS = ["rank", *ROW_KEY]
_UNIT_SCHEMA = (
    "rank double, doc_key bigint, text_hash bigint, start int, stop int, digest bigint"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_RESULT_SCHEMA = "struct<text: string, removed: array<struct<start: int, stop: int>>>"


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 32,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from `text` and add the `removed` spans as code point offsets into the original text.

    Units are lines or paragraphs of at least `min_words` words, compared ignoring case, ASCII punctuation and
    whitespace. A passage embedded in a line changes that line's hash, so n-grams of `min_words` words at
    content-defined positions are also used as units. Any two copies of a passage of `passage_words` words share such an
    n-gram, and the match is then extended to the passage's first and last word. With `passage_words=None`, only whole
    lines or paragraphs are compared and matches are not extended.

    The first occurrence of a unit is kept, ordered by the optional numeric `rank` (nulls last), then `doc_id` (nulls
    first), then position. Units are identified by 64-bit digests, so among 10^12 units, one in 10^7 has a collision.

    All rows and columns are preserved. Null, empty and short texts are unchanged, and long texts are scanned in full.
    Rows with the same id, text and rank are treated as one document and get the same result. An existing `removed`
    column is overwritten. Empty input produces empty output.
    """
    if (
        unit not in _LINE_BREAKS
        or min_words < 1
        or passage_words is not None
        and passage_words < min_words
    ):
        raise ValueError(
            "unit must be 'line' or 'paragraph', and 1 <= min_words <= passage_words"
        )
    rank = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    splitter = _Splitter(_LINE_BREAKS[unit], min_words, passage_words)
    units = scratch_table(
        docs.select(rank.alias("rank"), *row_key(), "text").mapInArrow(
            splitter.units, _UNIT_SCHEMA
        )
    )

    # Most units are unique, so find duplicate digests first and shuffle only the digest for the rest.
    duplicate_digests, digest_count = checkpoint_with_count(
        units.groupBy("digest").count().where("count > 1").select("digest")
    )
    occurrences = scratch_table(
        matching(units, duplicate_digests, digest_count, "digest")
    )
    flagged_units = _flag_duplicate_units(occurrences, occurrences)
    duplicates = (
        _extend_matches(docs, flagged_units, splitter)
        if splitter.reach
        else flagged_units
    ).where("is_later")
    spans = duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )

    cleaned = F.arrow_udf(_remove_spans, _RESULT_SCHEMA)(
        F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans"
    )
    results = join_results(docs, spans).withColumn("cut", cleaned)
    return unpack_documents(
        results, text=F.coalesce("cut.text", "doc.text"), removed=F.col("cut.removed")
    )


def _flag_duplicate_units(units: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add `is_later`, which is true for units that follow the first row in `occurrences` with the same digest."""
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(F.struct(*_RANK_COLUMNS, "start", "stop")).alias("first")
    )
    # Within the same document, a duplicate must not overlap the kept occurrence, or removing it would truncate that one.
    in_other_doc = (F.col("doc_key") != F.col("first.doc_key")) | (
        F.col("text_hash") != F.col("first.text_hash")
    )
    return skew_join(units, first_occurrences, "digest").withColumn(
        "is_later", in_other_doc | (F.col("start") >= F.col("first.stop"))
    )


def _extend_matches(
    docs: DataFrame, flagged_units: DataFrame, splitter: "_Splitter"
) -> DataFrame:
    """Return the spans and `is_later` flags of `flagged_units` and of the n-grams extending past the removed spans.

    In every copy of a passage, each n-gram is within `splitter.reach` words of a repeated unit. Boundary n-grams are
    therefore ranked against the n-grams around all repeated units: the copy with the longest overlap is not necessarily
    the one in which the unit is kept.
    """
    span_columns = ["start", "stop", "is_later"]
    units_by_doc = flagged_units.groupBy(*ROW_KEY).agg(
        F.min("rank").alias("rank"),
        F.collect_set(F.struct(*span_columns)).alias("units"),
    )
    matched_docs = join_results(docs.select("doc_id", "text"), units_by_doc).where(
        "units IS NOT NULL"
    )
    matched_docs = scratch_table(
        matched_docs.select(*_RANK_COLUMNS, "doc.text", "units")
    )
    boundary_ngrams = scratch_table(
        matched_docs.mapInArrow(
            partial(splitter.runs_around, only_ends=True), _UNIT_SCHEMA
        )
    )
    digests, digest_count = checkpoint_with_count(
        boundary_ngrams.select("digest").distinct()
    )
    occurrences = matching(
        matched_docs.mapInArrow(splitter.runs_around, _UNIT_SCHEMA),
        digests,
        digest_count,
        "digest",
    )
    return matched_docs.select(*ROW_KEY, F.inline("units")).unionByName(
        _flag_duplicate_units(boundary_ngrams, occurrences).select(
            *ROW_KEY, *span_columns
        )
    )


@dataclass(frozen=True)
class _Splitter:
    line_breaks: int
    min_words: int
    passage_words: int | None

    @property
    def reach(self) -> int:
        """Maximum number of words a duplicate passage can extend before its first shared unit or after its last."""
        return self.passage_words - self.min_words if self.passage_words else 0

    def units(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            utf8, word_starts, hashes = _split_words(batch)
            unit_arrays = [self._whole_units(utf8, word_starts, hashes)]
            if self.passage_words:
                unit_arrays.append(self._inner_units(hashes))
            yield _as_units(
                batch, utf8, word_starts, *map(np.concatenate, zip(*unit_arrays))
            )

    def runs_around(
        self, batches: Iterator[pa.RecordBatch], only_ends: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield every n-gram of `min_words` words within `reach` words of a document's `units`.

        With `only_ends`, yield only the n-grams near a removed unit that contain at least one retained word.
        """
        for batch in rebatch_by_size(batches):
            utf8, word_starts, hashes = _split_words(batch)
            row_indices = np.repeat(
                np.arange(len(batch)), batch["units"].value_lengths().to_numpy()
            )
            *span_bounds, is_later = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["units"].flatten().flatten()
            )
            doc_offsets, word_offsets = _to_code_point_offsets(
                utf8.values, utf8.bounds[row_indices], word_starts
            )
            unit_starts, unit_stops = (
                np.searchsorted(word_offsets, doc_offsets + bound)
                for bound in span_bounds
            )
            search_starts = np.maximum(
                unit_starts - self.reach, hashes.bounds[row_indices]
            )
            search_stops = (
                np.minimum(unit_stops + self.reach, hashes.bounds[row_indices + 1])
                - self.min_words
                + 1
            )
            if only_ends:
                ngram_starts = _covered_positions(
                    search_starts[is_later], search_stops[is_later]
                )
                removed = _covered_positions(
                    unit_starts[is_later], unit_stops[is_later]
                )
                ngram_starts = ngram_starts[
                    np.searchsorted(removed, ngram_starts + self.min_words)
                    - np.searchsorted(removed, ngram_starts)
                    < self.min_words
                ]
            else:
                ngram_starts = _covered_positions(search_starts, search_stops)
            digests = window_hashes(hashes.values, self.min_words)[ngram_starts]
            yield _as_units(
                batch,
                utf8,
                word_starts,
                ngram_starts,
                ngram_starts + self.min_words,
                digests,
            )

    def _whole_units(
        self, utf8: Ragged, word_starts: np.ndarray, hashes: Ragged
    ) -> tuple[np.ndarray, ...]:
        """Return the [start, stop) word indices and digest of each line or paragraph of at least `min_words` words."""
        newline_offsets = np.flatnonzero(utf8.values == ord("\n"))
        next_words, newline_counts = np.unique(
            np.searchsorted(word_starts, newline_offsets), return_counts=True
        )
        units = Ragged(
            hashes.values,
            distinct(
                np.append(next_words[newline_counts >= self.line_breaks], hashes.bounds)
            ),
        )
        eligible = np.flatnonzero(units.lengths >= self.min_words)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, units.take(eligible)),
            np.uint64,
            len(eligible),
        )
        return units.bounds[eligible], units.bounds[eligible + 1], digests

    def _inner_units(self, hashes: Ragged) -> tuple[np.ndarray, ...]:
        """Return the [start, stop) word indices and digests of winnowed n-grams and each text's first and last n-gram.

        Winnowing (Schleimer et al., 2003) selects the lowest digest in every window of `passage_words` words.
        """
        ngram_counts = np.maximum(hashes.lengths - self.min_words + 1, 0)
        ngram_starts = concat_ranges(hashes.bounds[:-1], ngram_counts)
        positions = concat_ranges(np.zeros_like(ngram_counts), ngram_counts)
        digests = window_hashes(hashes.values, self.min_words)[ngram_starts]
        window_size = self.passage_words - self.min_words + 1
        remaining = np.repeat(ngram_counts, ngram_counts) - positions
        window_minima = np.where(
            remaining >= window_size,
            _rolling_extreme(np.minimum, digests, window_size),
            np.uint64(0),
        )
        is_selected = (
            _rolling_extreme(np.maximum, window_minima[::-1], window_size)[::-1]
            == digests
        )
        # In a run of one repeated word all n-grams tie, so keeping both ends and every `min_words`-th one is enough.
        is_tied = (digests[1:-1] == digests[:-2]) & (digests[1:-1] == digests[2:])
        tied = np.flatnonzero(is_tied) + 1
        is_selected[tied[positions[tied] % self.min_words != 0]] = False
        selected = np.flatnonzero(is_selected | (positions == 0) | (remaining == 1))
        return (
            ngram_starts[selected],
            ngram_starts[selected] + self.min_words,
            digests[selected],
        )


def _split_words(batch: pa.RecordBatch) -> tuple[Ragged, np.ndarray, Ragged]:
    """Return the lowercased texts, the byte offset of each word, and the word hashes of each text."""
    # Lowercasing preserves the code point count, so code point offsets also apply to the original text.
    utf8 = Ragged.of_texts(pc.utf8_lower(batch["text"]))
    words = Words.of(utf8, PUNCTUATION_AND_SPACE)
    return utf8, words.starts, words.hashes()


def _as_units(
    batch: pa.RecordBatch,
    utf8: Ragged,
    word_starts: np.ndarray,
    unit_starts: np.ndarray,
    unit_stops: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of units, each spanning from its first word to the word that follows it or the end of the text."""
    row_indices = utf8.owners(word_starts[unit_starts])
    byte_stops = np.minimum(
        np.append(word_starts, len(utf8.values))[unit_stops],
        utf8.bounds[row_indices + 1],
    )
    doc_offsets, start, stop = _to_code_point_offsets(
        utf8.values, utf8.bounds[row_indices], word_starts[unit_starts], byte_stops
    )
    columns = {
        "start": start - doc_offsets,
        "stop": stop - doc_offsets,
        "digest": digests.view(np.int64),
    }
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in _RANK_COLUMNS} | columns
    )


def _covered_positions(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the sorted positions covered by at least one [start, stop) range."""
    size = stops.max(initial=0) + 1
    return np.flatnonzero(
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
    )


def _rolling_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the rolling minimum or maximum over a forward-looking window, truncated at the end of the array."""
    values, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


def _to_code_point_offsets(
    utf8: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    continuation_offsets = np.flatnonzero(utf8 & 0xC0 == 0x80)
    return [
        (offsets - np.searchsorted(continuation_offsets, offsets)).astype(np.int32)
        for offsets in byte_offsets
    ]


def _merged(text: str, starts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans. A span that starts mid-line excludes its trailing line break."""
    merged: list[list[int]] = []
    for start, stop in sorted(zip(starts, stops)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return [
        (start, stop - (start > 0 and text[start - 1] != "\n" == text[stop - 1]))
        for start, stop in merged
    ]


def _remove_spans(originals: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(spans)
    removed = [[]] * len(spans)
    for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
        text = originals[row].as_py()
        removed[row] = _merged(
            text, *(field.to_numpy().tolist() for field in spans[row].values.flatten())
        )
        bounds = [0, *(bound for span in removed[row] for bound in span), len(text)]
        cleaned_texts[row] = "".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), pa.array(removed, _SPANS_TYPE)],
        ["text", "removed"],
    )
