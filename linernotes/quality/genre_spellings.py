"""Find variant spellings of a genre caused by malformed lists and inconsistent capitalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.operators.joins import skew_join
from linernotes.scratch import checkpoint

# Delimiters that a malformed list leaves at either end of an item: brackets, quotes, commas and spaces.
_STRIP_CHARS = "[]'\", "


def find_variant_spellings(genres: DataFrame) -> DataFrame:
    """Return each non-canonical genre spelling, its `preferred` form, and how many artists already use that form.

    `genres` holds distinct (ArtistId, GenreName) pairs. Spellings are grouped by their letters and digits, ignoring
    case. Those without leftover delimiters rank first, then the most frequent, then the lexicographically smallest.
    If every spelling has leftover delimiters, the top-ranked one is trimmed and used.
    """
    counts = genres.groupBy(F.col("GenreName").alias("genre")).agg(
        row_count().alias("artists")
    )
    normalized_key = F.regexp_replace(F.lower("genre"), r"[^\p{L}\p{M}\p{N}]", "")
    spellings = checkpoint(counts.withColumn("letters", normalized_key)).where(
        F.col("letters") != ""
    )
    trimmed = F.btrim("genre", F.lit(_STRIP_CHARS))
    is_clean = trimmed == F.col("genre")
    preferred_spellings = spellings.groupBy("letters").agg(
        F.min_by(trimmed, F.struct(~is_clean, -F.col("artists"), "genre")).alias(
            "preferred"
        ),
        F.max(F.when(is_clean, F.col("artists")).otherwise(0)).alias(
            "preferred_artists"
        ),
    )
    return (
        skew_join(spellings, preferred_spellings, "letters")
        .where("genre != preferred")
        .drop("letters")
    )
