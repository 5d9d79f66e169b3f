"""Split large CSV files into records in parallel, even when cells contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is inside
quotes. That depends only on the parity of the preceding quotes, so the files are read as text lines, which Spark can
split, and a running quote count assigns lines to records. The count runs over small per-chunk summaries, so only the
text of multiline records has to be shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions import csv
from linernotes.functions.aggregates import row_count, total
from linernotes.operators.columns import evaluate_once
from linernotes.operators.joins import broadcast_if_small, skew_semi_join, skew_join
from linernotes.operators.ordering import SUM, OrderedGroups
from linernotes.scratch import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    scratch_table,
)

# Maximum number of lines covered by one chunk summary.
_LINES_PER_CHUNK = 512
# For size estimates: this many line numbers take about as much space as the rest of a summary row.
_QUOTE_TOGGLES_PER_ROW = 32


def scan_lines(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read files as lines, splitting on line feeds only. Spark strips a leading byte order mark from each file."""
    return spark.read.text(list(patterns), lineSep="\n")


def read_split_records(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a `well_quoted` flag per `file`, and the `cells` of well-quoted files by `record_no` (header is 0)."""
    lines = _add_line_numbers(raw_lines)
    starts_in_quotes = F.col("starts_inside")
    ends_in_quotes = F.col("ends_inside")
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "text", F.when(ends_in_quotes, '"')
    )
    is_well_quoted = F.bool_and(csv.is_well_quoted(balanced_line)) & (
        F.sum("quotes") % 2 == 0
    )
    files, count = checkpoint_with_count(
        lines.groupBy("file").agg(is_well_quoted.alias("well_quoted"))
    )

    # Validate line by line first, so an unmatched quote cannot merge the rest of its file into one record.
    valid_lines = skew_semi_join(
        lines, broadcast_if_small(files.where("well_quoted"), count), "file"
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    multiline_groups = valid_lines.where(starts_in_quotes | ends_in_quotes).groupBy(
        "file", "record_no"
    )
    multiline_records = multiline_groups.agg(
        F.array_join(sorted_lines["text"], "\n").alias("text")
    )
    records = (
        valid_lines.where(~starts_in_quotes & ~ends_in_quotes)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
    return files, evaluate_once(records, cells=csv.split_cells(F.col("text"))).drop(
        "text"
    )


def _add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    # Materialize first, since two scans may split a file at different offsets.
    lines = scratch_table(
        raw_lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
            csv.count_quotes(F.col("value")).alias("quotes"),
        ),
        compression="zstd",
    )
    lines = lines.withColumn("stretch", F.expr(f"line div {_LINES_PER_CHUNK}"))
    with_summaries = skew_join(
        lines, _summarize_chunks(lines), ["file", "block", "stretch"]
    )
    toggle_count = F.col("earlier_turns") + F.size(_quote_toggles_before(F.col("line")))
    numbered = evaluate_once(
        with_summaries,
        starts_inside=toggle_count % 2 == 1,
        record_no=F.col("earlier_records") + _count_records_before(F.col("line")),
    )
    ends_in_quotes = F.col("starts_inside") != (F.col("quotes") % 2 == 1)
    ends_in_crlf = ~ends_in_quotes & F.col("text").endswith("\r")
    text = F.when(ends_in_crlf, F.left("text", F.length("text") - 1)).otherwise(
        F.col("text")
    )
    return numbered.withColumns({"text": text, "ends_inside": ends_in_quotes})


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's `first` line, `turns`, and per-file running totals `earlier_turns` and `earlier_records`.

    `turns` lists the quote toggles: lines with an odd number of quotes, which open or close a quoted cell.
    """
    keys = ["file", "block", "stretch"]
    toggle_line = F.when(F.col("quotes") % 2 == 1, F.col("line")).alias("turn")
    # collect_list makes Spark sort its input, so pre-aggregate the non-toggle lines.
    preaggregated = lines.groupBy(*keys, toggle_line).agg(
        F.min("line").alias("first"), F.max("line").alias("last")
    )
    summaries = preaggregated.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    )
    summaries, metrics = checkpoint_with_metrics(
        summaries, rows=row_count(), turns=total(F.size("turns"))
    )
    running_totals = (
        OrderedGroups.presliced(summaries, ["file"], "block", ["stretch"])
        .before("earlier_turns", SUM, F.size("turns"))
        .before("earlier_records", SUM, _count_records_before(F.col("last") + 1))
    )
    return broadcast_if_small(
        scratch_table(running_totals.rows),
        metrics["rows"] + metrics["turns"] // _QUOTE_TOGGLES_PER_ROW,
    )


def _quote_toggles_before(line: Column) -> Column:
    return F.filter("turns", lambda toggle_line: toggle_line < line)


def _count_records_before(line: Column) -> Column:
    """Count the chunk's lines before `line` that end outside quotes and therefore terminate a record."""
    signed_spans = F.transform(
        _quote_toggles_before(line),
        lambda toggle_line, index: (line - toggle_line) * (1 - index % 2 * 2),
    )
    toggled_line_count = F.aggregate(
        signed_spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span
    )
    return F.when(F.col("earlier_turns") % 2 == 1, toggled_line_count).otherwise(
        line - F.col("first") - toggled_line_count
    )
