"""Tokenize text with a `tokenizers` file and compute offsets into the corpus-wide token stream."""

import json
import os
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linernotes.llm.batches import Ragged
from linernotes.operators.columns import create_small_df

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
OFFSETS_SCHEMA = "part int, part_start bigint"
# Every encode call scans the word cache, so pass this much text per call to amortize the cost.
ENCODE_BATCH_BYTES = 4 << 20

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_RUN = 200
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_OTHER, _BLANK, _STOP, _VISIBLE, _LETTER = range(5)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens, appending `end_id` to each text.

    A plain byte-level BPE encodes each word independently, and nearly all words in a corpus are repeats. Texts are
    therefore split at guaranteed token boundaries, and only words missing from the worker's cache are tokenized. Other
    tokenizer types receive whole texts. The tokenizer file is read on the driver, so executors do not need it.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = _encodes_word_by_word(tokenizer)
        # Workers reuse broadcast values across tasks, so the dict serves as a per-worker word cache.
        self._worker_state = spark.sparkContext.broadcast(
            (tokenizer, _token_sizes(tokenizer), {})
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, treating nulls as empty strings."""
        # Spark allocates one core per task and does not account for the library's own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = texts.fill_null("")
        ids = self._word_by_word(texts) if self._by_word else self._text_by_text(texts)
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], self._end_id),
            ids.bounds + np.arange(len(ids) + 1),
        )

    def _text_by_text(self, texts: pa.Array) -> Ragged:
        tokenizer, _, _ = self._worker_state.value
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return Ragged.of_rows(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )

    def _word_by_word(self, texts: pa.Array) -> Ragged:
        utf8 = Ragged.of_texts(texts)
        is_split = _safe_split_mask(utf8.values)
        is_split[utf8.bounds] = True
        split_offsets = np.flatnonzero(is_split)
        words = Ragged(utf8.values, split_offsets).as_binary().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(
            words.indices.to_numpy().astype(np.intp)
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(split_offsets, utf8.bounds)]
        )

    def _ids_of(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct words, caching new words if they fit within the cache size limit."""
        tokenizer, token_sizes, cache = self._worker_state.value
        known_words = cache.get("words", words[:0])
        ids = cache.get("ids", Ragged(np.zeros(0, ID_TYPE), np.zeros(1, int)))
        matches = pc.index_in(known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(known_words) + np.arange(len(misses))
            new_ids = _encode_words(tokenizer, token_sizes, words.take(misses))
            known_words = pa.concat_arrays([known_words, words.take(misses)])
            ids = Ragged(
                np.append(ids.values, new_ids.values),
                np.append(ids.bounds, new_ids.bounds[1:] + ids.bounds[-1]),
            )
            if known_words.nbytes + ids.values.nbytes <= _MAX_CACHE_BYTES:
                cache.update(words=known_words, ids=ids)
        return ids.take(cache_indices)


def compute_partition_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting token offset of each partition (`part`) and the number of partitions.

    `part_end` is the running token count within a partition, which is the output of one task. Only one total per task
    is collected to the driver, regardless of the number of documents.
    """
    totals = sorted(df.groupBy("part").agg(F.max("part_end")).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    offsets = [(part, start) for (part, _), start in zip(totals, starts)]
    return create_small_df(df.sparkSession, offsets, OFFSETS_SCHEMA), len(offsets)


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the byte-level pattern and its tokens always reproduce the text."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    for token in config["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            _safe_split_mask(token_bytes).any(),
        ]
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain
        and not any(unsupported)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _encode_words(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: pa.Array
) -> Ragged:
    """Encode words, concatenating them wherever the tokenizer is guaranteed to re-split them. This halves its work."""
    utf8 = Ragged.of_texts(words)
    is_run_boundary = ~_safe_split_mask(utf8.values)[utf8.bounds]
    is_run_boundary[::_WORDS_PER_RUN] = True
    runs = (
        Ragged(utf8.values, utf8.bounds[is_run_boundary])
        .as_binary()
        .cast(pa.string())
        .to_pylist()
    )
    encodings = tokenizer.encode_batch_fast(runs, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    return Ragged(
        ids, np.searchsorted(np.cumsum(token_sizes[ids]), utf8.bounds, side="right")
    )


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return (
            _VISIBLE
            if byte >= 0xC0 and byte not in _UNICODE_SPACE_LEAD_BYTES
            else _OTHER
        )
    if byte <= ord(" "):
        return _BLANK if byte == ord(" ") else _OTHER
    return (
        _LETTER if chr(byte).isalnum() else _STOP if chr(byte) in ".,;:!?" else _VISIBLE
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _safe_split_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pattern always splits, regardless of context.

    It splits before a space followed by a visible character, and between a letter or digit and a punctuation mark.
    """
    byte_classes = np.frombuffer(utf8.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_split = np.zeros(len(utf8) + 1, bool)
    is_split[:-2] = (byte_classes[:-1] == _BLANK) & (byte_classes[1:] > _BLANK)
    is_split[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    return is_split
