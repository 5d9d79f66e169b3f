"""Detect licence names and notices using a positional inverted index of their rarest words."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, distinct, rebatch_by_size
from linernotes.llm.corpus import select_texts
from linernotes.llm.license_templates import TEMPLATES
from linernotes.llm.words import PUNCTUATION_AND_SPACE, Words

_NO_WORD = -1
_MATCH = pa.struct(
    {
        "first_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<first_word: bigint, template: int, label: string, score: double>>"
)


def scan(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.75,
    slack: int = 3,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and licence `matches`, with matches ordered by position.

    Words are split on ASCII punctuation and whitespace, and ASCII letters are lowercased. The first pass weights
    template words by their inverse document frequency in `docs`. The second looks up each document's words in an index
    of the rarest template words, where each posting gives a candidate start for its template. A template word counts
    if it occurs within `slack` words of its expected position, which tolerates names and small edits. A match requires
    `min_score` of the template's weight and every key phrase word for word. Enough words are indexed that every match
    contains at least one.

    Each match holds `first_word` (the zero-based position of its first key phrase), the `template` index, `label` and
    `score`. Null and empty texts have no words or matches, and long texts are scanned in full. Null and duplicate ids
    are passed through and other columns are ignored. Empty input produces empty output.
    """
    vocabulary, parsed = _parse_templates(templates)
    counts = docs.select("text").mapInArrow(
        partial(_count_documents, vocabulary), "word bigint, documents bigint"
    )
    doc_counts = dict(counts.groupBy("word").agg(F.sum("documents")).collect())
    frequencies = np.array([doc_counts.get(word, 0) for word in range(len(vocabulary))])
    weights = np.log((doc_counts.get(_NO_WORD, 0) + 2) / (frequencies + 1))
    return select_texts(docs).mapInArrow(
        _InvertedIndex(vocabulary, parsed, weights, min_score, slack).scan, _SCAN_SCHEMA
    )


@dataclass(frozen=True)
class _Template:
    label: str
    words: np.ndarray
    key_phrases: list[range]


def _parse_templates(
    templates: Sequence[tuple[str, str]],
) -> tuple[pa.Array, list[_Template]]:
    """Return the shared vocabulary and each template encoded as indices into it."""
    vocabulary: dict[bytes, int] = {}
    parsed = []
    for label, text in templates:
        parts = Words.of(
            Ragged.of_texts(pa.array(re.split("[{}]", text))), PUNCTUATION_AND_SPACE
        )
        phrases = [
            range(start, stop)
            for start, stop in zip(parts.codes.bounds[1::2], parts.codes.bounds[2::2])
        ]
        if not phrases or not all(phrases):
            raise ValueError(
                f"a template of {label} needs key phrases in braces, each with a word"
            )
        codes = [
            vocabulary.setdefault(word, len(vocabulary))
            for word in parts.vocabulary.to_pylist()
        ]
        parsed.append(_Template(label, np.array(codes)[parts.codes.values], phrases))
    return pa.array(list(vocabulary), pa.binary()), parsed


def _encode_words(column: pa.Array, vocabulary: pa.Array) -> Ragged:
    """Encode each text as vocabulary indices, using `_NO_WORD` for out-of-vocabulary words."""
    words = Words.of(Ragged.of_texts(column), PUNCTUATION_AND_SPACE)
    vocab_indices = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(_NO_WORD).to_numpy()
    )
    return Ragged(vocab_indices[words.codes.values], words.codes.bounds)


def _count_documents(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in a partition, with the total document count under `_NO_WORD`."""
    n_docs = 0
    doc_counts = np.zeros(len(vocabulary), np.int64)
    for batch in rebatch_by_size(batches):
        words = _encode_words(batch["text"], vocabulary)
        offsets = np.flatnonzero(words.values != _NO_WORD)
        doc_word_keys = distinct(
            words.owners(offsets) * len(vocabulary) + words.values[offsets]
        )
        doc_counts += np.bincount(
            doc_word_keys % len(vocabulary), minlength=len(vocabulary)
        )
        n_docs += len(batch)
    yield pa.record_batch(
        {
            "word": np.arange(_NO_WORD, len(vocabulary)),
            "documents": np.append(n_docs, doc_counts),
        }
    )


class _InvertedIndex:
    """An index from each rare word to its postings, as (template index, position in template) pairs."""

    def __init__(
        self,
        vocabulary: pa.Array,
        templates: list[_Template],
        weights: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self.vocabulary = vocabulary
        self.templates = templates
        self.weights = weights
        self.min_score = min_score
        self.shifts = np.arange(-slack, slack + 1)
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for index, template in enumerate(templates):
            for position in self._rarest_positions(template):
                self.postings.setdefault(int(template.words[position]), []).append(
                    (index, position)
                )

    def _rarest_positions(self, template: _Template) -> list[int]:
        """Return the smallest set of positions of which at least one must match to reach `min_score`."""
        weights = self.weights[template.words]
        order = np.argsort(-weights, kind="stable")
        max_missing = np.searchsorted(
            np.cumsum(weights[order]),
            (1 - self.min_score) * weights.sum(),
            side="right",
        )
        return order[: max_missing + 1].tolist()

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = _encode_words(batch["text"], self.vocabulary)
            best_scores: list[dict[tuple[int, int], float]] = [
                {} for _ in range(len(batch))
            ]
            for index, alignments in self._alignments(words).items():
                for doc, first_word, score in self._verified(
                    self.templates[index], words, *alignments
                ):
                    best_scores[doc][first_word, index] = max(
                        score, best_scores[doc].get((first_word, index), 0)
                    )
            matches = [
                [
                    (word, index, self.templates[index].label, score)
                    for (word, index), score in sorted(scores.items())
                ]
                for scores in best_scores
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.lengths,
                    "matches": pa.array(matches, pa.list_(_MATCH)),
                }
            )

    def _alignments(self, words: Ragged) -> dict[int, np.ndarray]:
        """Return each template's candidate alignments, as document indices and start offsets into `words`."""
        offsets = np.flatnonzero(np.isin(words.values, list(self.postings)))
        candidates: dict[int, list[np.ndarray]] = {}
        for word in distinct(words.values[offsets]).tolist():
            word_offsets = offsets[words.values[offsets] == word]
            for index, position in self.postings[word]:
                candidates.setdefault(index, []).append(
                    np.stack([words.owners(word_offsets), word_offsets - position])
                )
        return {
            index: np.unique(np.hstack(parts), axis=1)
            for index, parts in candidates.items()
        }

    def _verified(
        self,
        template: _Template,
        words: Ragged,
        doc_indices: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """Verify candidate alignments and return (document index, first word position, score) for each match."""
        low = words.bounds[doc_indices, None]
        high = words.bounds[doc_indices + 1, None]

        def matches_at(position: int) -> np.ndarray:
            """Check whether the template word at `position` matches the document, for each alignment and shift."""
            offsets = starts[:, None] + position + self.shifts
            is_equal = (
                words.values.take(offsets, mode="clip") == template.words[position]
            )
            return is_equal & (low <= offsets) & (offsets < high)

        weights = self.weights[template.words]
        missing_weight = sum(
            weight * ~matches_at(pos).any(axis=1) for pos, weight in enumerate(weights)
        )
        scores = 1 - missing_weight / weights.sum()
        phrase_masks = [
            np.logical_and.reduce([matches_at(pos) for pos in phrase])
            for phrase in template.key_phrases
        ]
        is_match = np.logical_and.reduce(
            [scores >= self.min_score, *(mask.any(axis=1) for mask in phrase_masks)]
        )
        rows, shifts = np.nonzero(phrase_masks[0] & is_match[:, None])
        first_words = (
            starts[rows]
            + template.key_phrases[0].start
            + self.shifts[shifts]
            - low[rows, 0]
        )
        return zip(
            doc_indices[rows].tolist(), first_words.tolist(), scores[rows].tolist()
        )
