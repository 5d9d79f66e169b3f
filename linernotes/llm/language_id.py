"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases found in each language's reference text. The phrase count times the log of the
reference length estimates the encoding cost in bits, and the language with the lowest cost is predicted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import Ragged, rebatch_by_size
from linernotes.llm.corpus import select_texts
from linernotes.llm.suffix_automaton import PADDING, count_phrases, transitions
from linernotes.scratch import checkpoint_with_metrics

UNDETERMINED = "und"
SAMPLE_ROWS = 128
EXCERPT_CHARS = 512
MAX_MODEL_BYTES = 256 << 20
# Parsing restarts after this many bytes so that it can be vectorised across the segments of a long text.
SEGMENT_BYTES = 512

_BATCH_BYTES = 4 << 20
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = bytes(
    code if code >= 0x80 or chr(code).isalpha() else _SPACE_BYTE for code in range(256)
)
_MODEL_SCHEMA = "lang string, specimen_bytes bigint, automaton binary"
_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, bits_per_byte double"
)


def train(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> DataFrame:
    """Train a model: a DataFrame with one suffix automaton per `lang`, which can be saved like any other table.

    Each language's reference text is a bounded sample: one excerpt of `excerpt_chars` from each of up to `sample_rows`
    texts. The text hash determines both the sampling and the excerpt offset, so the model is independent of ids,
    partitioning and duplicates. Rows with a null language or no letters are ignored.
    """
    digest = F.xxhash64("text")
    start = F.pmod(
        F.shiftright(digest, 20),
        F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1,
    ).cast("int")
    excerpts = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        digest.alias("luck"),
        F.substring("text", start + 1, excerpt_chars).alias("excerpt"),
    )
    sample = excerpts.groupBy("lang", F.pmod("luck", F.lit(sample_rows))).agg(
        F.min_by("excerpt", "luck").alias("text")
    )
    references = sample.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")
    )
    return references.mapInArrow(_build_automata, _MODEL_SCHEMA)


def predict(
    docs: DataFrame, model: DataFrame, max_model_bytes: int = MAX_MODEL_BYTES
) -> DataFrame:
    """Predict each row's language from its full text alone.

    Returns `doc_id`, `lang_pred`, `score` and the predicted language's `bits_per_byte`. The score is the fraction of
    bits saved over the second-best language: 0 for a tie (broken alphabetically) and 1 for a single-language model.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty. Null and
    duplicate ids are passed through and other columns are ignored. Empty input produces empty output. The model is
    broadcast to every executor, so a model larger than `max_model_bytes` raises `ValueError`.
    """
    model, size = checkpoint_with_metrics(
        model, bytes=F.sum(F.octet_length("automaton"))
    )
    if (size["bytes"] or 0) > max_model_bytes:
        raise ValueError(
            f"the model has {size['bytes']} bytes; train it on a smaller sample or raise max_model_bytes"
        )
    languages = docs.sparkSession.sparkContext.broadcast(
        sorted(
            (row.lang, row.specimen_bytes, bytes(row.automaton))
            for row in model.collect()
        )
    )
    return select_texts(docs).mapInArrow(
        partial(_predict_batches, languages), _PREDICTION_SCHEMA
    )


def _normalise_texts(column: pa.Array) -> Ragged:
    """Return lowercase UTF-8 with each run of ASCII digits, punctuation and whitespace collapsed to one space."""
    utf8 = Ragged.of_texts(pc.utf8_lower(column))
    letters = np.frombuffer(utf8.values.tobytes().translate(_LETTERS_ONLY), np.uint8)
    drop_mask = np.zeros(len(letters) + 1, bool)
    drop_mask[1:-1] = (letters[1:] == _SPACE_BYTE) & (letters[:-1] == _SPACE_BYTE)
    drop_mask[utf8.bounds] = False
    return Ragged(
        letters[~drop_mask[:-1]],
        utf8.bounds - np.searchsorted(np.flatnonzero(drop_mask), utf8.bounds),
    )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        references = _normalise_texts(batch["text"])
        automata = [
            transitions(reference.tobytes()).tobytes() for reference in references
        ]
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "specimen_bytes": references.lengths,
                "automaton": automata,
            }
        )


def _encoding_costs(
    normalised: Ragged, languages: list[tuple[str, int, bytes]]
) -> np.ndarray:
    """Return the estimated encoding costs in bits, with one row per language and one column per text."""
    n_segments = normalised.lengths // SEGMENT_BYTES + 1
    padding = n_segments * SEGMENT_BYTES - normalised.lengths
    padded = b"".join(
        text.tobytes() + bytes([PADDING]) * n_pad
        for text, n_pad in zip(normalised, padding.tolist())
    )
    segments = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T
    )
    bits = np.empty((len(languages), len(normalised)))
    for row, (_, reference_bytes, automaton) in enumerate(languages):
        phrase_counts = count_phrases(
            np.frombuffer(automaton, np.int32).reshape(-1, 3), segments
        )
        phrase_counts = (
            np.add.reduceat(phrase_counts, np.cumsum(n_segments) - n_segments) - padding
        )
        bits[row] = phrase_counts * np.log2(reference_bytes + 1)
    return bits


def _predict_batches(
    languages: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*(lang for lang, _, _ in languages.value), UNDETERMINED])
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        normalised = _normalise_texts(batch["text"])
        bits = np.vstack(
            [
                _encoding_costs(normalised, languages.value),
                np.full((2, len(batch)), np.inf),
            ]
        )
        best, second_best = np.sort(bits, axis=0)[:2]
        has_letter = (
            pc.match_substring_regex(batch["text"], r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        has_prediction = has_letter & np.isfinite(best)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(
                    np.where(has_prediction, bits.argmin(axis=0), len(labels) - 1)
                ),
                "score": 1
                - np.divide(
                    best, second_best, out=np.ones(len(batch)), where=has_prediction
                ),
                "bits_per_byte": pa.array(
                    best / np.maximum(normalised.lengths, 1), mask=~has_prediction
                ),
            }
        )
