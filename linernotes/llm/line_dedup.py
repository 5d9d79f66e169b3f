"""Remove lines that many documents share, batch by batch against sorted runs of line hashes. All of it is SQL.

A line's key is the line without white space at its ends and with A to Z lower-cased, and is known by its 128-bit hash.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.corpus import ROW_KEY, join_results, row_key, unpack_documents
from linernotes.llm.expressions import let, split_lines
from linernotes.llm.sorted_runs import SortedRuns
from linernotes.operators.columns import union_all
from linernotes.operators.joins import skew_semi_join, lacking
from linernotes.scratch import checkpoint, scratch_folder, scratch_table

MIN_CHARS = 20


def remove_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = MIN_CHARS, batches: int = 4
) -> DataFrame:
    """Every row with all its columns, its `text` without the common lines, `n_lines` before that and `n_dropped`.

    A key of at least `min_chars` code points that `min_docs` or more documents have is common. All its lines go, except
    in the largest `doc_id` that has it. The documents are taken in `batches`, largest ids first, so the batch that
    finds a key missing from the runs holds its keeper. The result does not depend on their number.

    A null text stays null and, like an empty one, has one empty line. Time is linear in the length of a text. Rows that
    share an id count as one document, though each is cut by its own lines; a null id is the smallest. Columns named
    `n_lines` or `n_dropped` are replaced. No rows give no rows.
    """
    lines = _keyed_lines(docs, min_chars)
    runs = SortedRuns(docs.sparkSession, scratch_folder(docs.sparkSession, "line-runs"))
    keepers = union_all(
        _get_new_keys(runs, number, batch)
        for number, batch in enumerate(_iter_id_ranges_descending(lines, batches))
    )
    repeats = checkpoint(lacking(lines, keepers, "key", "doc_key"))
    others = repeats.groupBy("key").agg(F.count_distinct("doc_key").alias("others"))
    return _drop_lines(
        docs,
        skew_semi_join(repeats, others.where(F.col("others") + 1 >= min_docs), "key"),
    )


def remove_seen_lines(
    docs: DataFrame, runs: SortedRuns, batch: int, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The same for a corpus that arrives over time, where `docs` is the batch of this number and `runs` are kept.

    Earlier batches cannot be changed any more, so a key stays with the first batch that has it, in its largest id, and
    goes everywhere else. Repeating a batch gives the same result again.
    """
    lines = _keyed_lines(docs, min_chars)
    return _drop_lines(
        docs, lacking(lines, _get_new_keys(runs, batch, lines), "key", "doc_key")
    )


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(*row_key(), "text").select(
        *ROW_KEY, F.posexplode(split_lines(F.col("text"))).alias("line", "raw")
    )
    stripped = F.btrim("raw", F.lit(string.whitespace))
    key = F.unhex(
        F.md5(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
    )
    return scratch_table(
        lines.where(F.length(stripped) >= min_chars).select(
            *ROW_KEY, "line", key.alias("key")
        )
    )


def _iter_id_ranges_descending(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """The lines in ranges of ids that are about equally full."""
    shares = [(batch + 1) / batches for batch in range(batches)]
    ends = (
        lines.agg(F.percentile_approx("doc_key", shares, 100 * batches)).first()[0]
        or []
    )
    for high, low in pairwise([None, *sorted(set(ends[:-1]), reverse=True), None]):
        batch = lines if high is None else lines.where(F.col("doc_key") <= high)
        yield batch if low is None else batch.where(F.col("doc_key") > low)


def _get_new_keys(runs: SortedRuns, batch: int, lines: DataFrame) -> DataFrame:
    """The `key` and largest `doc_key` of the keys that no earlier batch had."""
    new = runs.add(batch, lines.groupBy("key").agg(F.max("doc_key").alias("keeper")))
    return new.withColumnRenamed("keeper", "doc_key")


def _drop_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    dropped = F.col("dropped")
    text = F.col("doc.text")

    def rest(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    return unpack_documents(
        join_results(
            docs,
            dropped_lines.groupBy(*ROW_KEY).agg(F.collect_set("line").alias("dropped")),
        ),
        text=F.when(dropped.isNull(), text).otherwise(let(split_lines(text), rest)),
        n_lines=F.size(split_lines(text)).cast("bigint"),
        n_dropped=F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
    )
