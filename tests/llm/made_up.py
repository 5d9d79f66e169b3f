"""Synthetic test documents, some of them deliberately malformed."""

import random
import string
import zlib

import numpy as np
from pyspark.sql import functions as F

from linernotes.operators.columns import create_small_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_hash cut digest doc doc_key dropped group ids key kept length line lines n_dropped n_lines n_words node number "
    "offset part rank removed score shard size slot spans start text_hash words"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count=80, line_words=40):
    """Generate `count` random words in ten-word sentences, with `line_words` words per line."""
    tokens = [
        word + "." * (i % 10 == 9 or i == count - 1)
        for i, word in enumerate(words(seed, count))
    ]
    return "\n".join(
        " ".join(tokens[start : start + line_words])
        for start in range(0, count, line_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n",
    "one",
    "One two  THREE four",
    "nul \x00 and bell \x07 inside",
    "ÉTÉ İstanbul straße 東京 😀 é a b c d 　 e\u0085f",
    "it's  \n\n  done <|endoftext|> we'll  see:  1,234.5!?\r\n",
    "again " * 300,
    generate_text("long", 30_000),
]
EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS, start=9000))


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows, with dummy columns to expose column name collisions."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def decode_token_ids(data):
    return np.frombuffer(bytes(data), "<u4").tolist()


def token_ids_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
