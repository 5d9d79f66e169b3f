"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much of their text.

Implemented as a single projection of built-in functions, so there is no shuffle and no data leaves the JVM.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.corpus import unpack_documents
from linernotes.llm.expressions import let, split_lines
from linernotes.operators.columns import evaluate_once

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Latin terminal punctuation at the end of a word, or a full stop, question mark or exclamation mark in another script.
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？।؟۔።]"""
_REPEATED_MARKS = r"[!?]{2,}"
_MENU_SEPARATOR = r"\s[|>•·›→/](?=\s)"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rules:
    """Quality rule thresholds. Shares are relative to a line's word count, except for the document-level thresholds."""

    # Navigation: a line with too many menu separators, or consisting only of one of these entries.
    max_separator_share: float = 0.15
    menu_entries: tuple[str, ...] = (
        "about us",
        "back to top",
        "contact us",
        "home",
        "log in",
        "menu",
        "next",
        "previous",
        "read more",
        "search",
        "share",
        "sign in",
        "sign up",
        "skip to content",
    )
    # Boilerplate: a short line containing one of these phrases.
    max_boilerplate_chars: int = 160
    boilerplate_phrases: tuple[str, ...] = (
        "accept cookies",
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "uses cookies",
    )
    # Punctuation: a line with no sentence terminator, or too many symbols or runs like "!!". One match is always allowed.
    max_symbol_share: float = 0.5
    max_repeated_marks_share: float = 0.3
    # Document level: word count, percentage of words in repeated n-grams, and fraction of the text removed.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def assess(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Remove lines that violate a rule from `text` and add quality metrics, preserving all rows and columns.

    Computed on the original text: `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` (words covered by repeated trigrams). `base_failed` flags
    too few words or too many repeated words. `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines`
    count the removed lines by the first rule they violate, and `lost_share` is the fraction of characters removed.
    `kept` is true if `base_failed` is false and `lost_share` is within its threshold.

    Blank lines are retained. A null text stays null and is scored as empty, so it fails the minimum word count. Runtime
    is O(n log n) in the text length. Rows are evaluated independently, so null ids and duplicate rows have no effect.
    Empty input produces empty output. Existing columns with the same name as a metric are overwritten.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    docs_with_stats = evaluate_once(
        docs.select(F.struct("*").alias("doc")),
        words=let(F.regexp_extract_all(text, F.lit(WORD), 0), _word_stats),
        lines=let(
            F.transform(split_lines(text), lambda line: _evaluate_line(line, rules)),
            _line_stats,
        ),
    )
    n_words = F.col("words.count").cast("bigint")
    n_repeat_words = F.col("words.repeated").cast("bigint")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = F.coalesce(
        1 - F.try_divide(F.length("lines.rest"), F.length(text)), F.lit(0.0)
    )
    return unpack_documents(
        docs_with_stats,
        text=F.when(F.col("doc.text").isNotNull(), F.col("lines.rest")),
        n_words=n_words,
        word_chars=F.col("words.chars").cast("bigint"),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("bigint"),
        n_dup_lines=F.col("lines.duplicates").cast("bigint"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
        lost_share=lost_share,
        **{
            f"n_{rule}_lines": F.col("lines")[rule].cast("bigint")
            for rule in LINE_RULES
        },
    )


def _evaluate_line(line: Column, rules: Rules) -> Column:
    """Return a struct of the line's `text`, `has_word` and `fault` (the first rule it violates, or null)."""

    def exceeds_density(pattern: str, max_share: float) -> Column:
        # Few lines have more than one match, so short-circuiting usually skips the word count.
        word_count = F.regexp_count(line, F.lit(WORD))
        return let(
            F.regexp_count(line, F.lit(pattern)),
            lambda count: (count > 1) & (count > max_share * word_count),
        )

    def matches_phrase(template: str, phrases: tuple[str, ...]) -> Column:
        pattern = template.format("|".join(map(re.escape, phrases)))
        return (
            F.lit(bool(phrases))
            & (F.length(line) <= rules.max_boilerplate_chars)
            & line.rlike(pattern)
        )

    violations = {
        "navigation": exceeds_density(_MENU_SEPARATOR, rules.max_separator_share)
        | matches_phrase(
            r"(?iu)^[\s\p{{Punct}}]*(?:{})[\s\p{{Punct}}]*$", rules.menu_entries
        ),
        "boilerplate": matches_phrase("(?iu){}", rules.boilerplate_phrases),
        "punctuation": ~line.rlike(_SENTENCE_END)
        | exceeds_density(SYMBOL, rules.max_symbol_share)
        | exceeds_density(_REPEATED_MARKS, rules.max_repeated_marks_share),
    }
    first_violation = F.when(
        line.rlike(WORD),
        F.coalesce(*[F.when(violations[rule], rule) for rule in LINE_RULES]),
    )
    return F.struct(
        line.alias("text"),
        line.rlike(WORD).alias("has_word"),
        first_violation.alias("fault"),
    )


def _line_stats(lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["fault"] == rule)).alias(rule)

    non_blank_lines = F.filter(lines, lambda line: line["has_word"])["text"]
    return F.struct(
        F.array_join(
            F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
        ).alias("rest"),
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))).alias(
            "duplicates"
        ),
        *map(count_violations, LINE_RULES),
    )


def _word_stats(words: Column) -> Column:
    repeated_count = F.when(
        F.size(words) > _WINDOW_WORDS,
        let(_repeated_windows(words), _count_covered_words),
    ).otherwise(0)
    char_count = F.length(F.concat_ws("", words))
    return F.struct(
        F.size(words).alias("count"),
        char_count.alias("chars"),
        repeated_count.alias("repeated"),
    )


def _repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def hash_window(position: Column) -> Column:
        digest = F.xxhash64(
            *[words[position + offset] for offset in range(_WINDOW_WORDS)]
        )
        return F.struct(digest.alias("digest"), position.alias("place"))

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_digest = F.get(sorted_windows, index - 1)["digest"]
            next_digest = F.get(sorted_windows, index + 1)["digest"]
            return (window["digest"] == prev_digest) | (window["digest"] == next_digest)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    return let(
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), hash_window
            )
        ),
        find_duplicate_positions,
    )


def _count_covered_words(places: Column) -> Column:
    new_word_counts = F.transform(
        places,
        lambda position, i: F.least(
            position - F.get(places, i - 1), F.lit(_WINDOW_WORDS)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
