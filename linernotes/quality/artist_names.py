"""Find artist names that are duplicated or at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.functions.text import plain_name
from linernotes.operators.joins import get_shuffle_partitions, tiled_join
from linernotes.operators.sieve import matching
from linernotes.scratch import checkpoint, checkpoint_with_count


def find_similar_names(current_artists: DataFrame) -> DataFrame:
    """Return normalized names shared by several artists (`distance` 0) and pairs one edit apart (`distance` 1)."""
    counts = current_artists.groupBy(plain_name(F.col("ArtistName")).alias("name")).agg(
        row_count().alias("artists")
    )
    names = checkpoint(counts).where(F.col("name") != "")
    row_struct = F.struct(*names.columns)
    exact_matches = names.where("artists > 1").select(
        row_struct.alias("a"), row_struct.alias("b")
    )
    return exact_matches.union(find_single_edit_pairs(names)).selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "int(a.name != b.name) AS distance",
        "a.artists AS artists_a",
        "b.artists AS artists_b",
    )


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return the row pairs whose distinct `name` values have Levenshtein distance 1, with `a.name` < `b.name`.

    Each name generates a pattern for every position where a wildcard can be substituted or inserted. Two names share
    a pattern only if they are one edit apart, so the self-join on patterns avoids comparing unrelated names.
    """
    name, position = F.col("name"), F.col("place")
    repartitioned = names.repartition(get_shuffle_partitions(names), "name")
    positions = repartitioned.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(name)))
    )
    insert_hash = F.xxhash64(position, name)
    replace_hash = F.xxhash64(
        position, F.concat(F.left(name, position), F.substr(name, position + 2))
    )
    pattern = F.explode(
        F.when(position < F.length(name), F.array(insert_hash, replace_hash)).otherwise(
            F.array(insert_hash)
        )
    )
    other_cols = [column for column in names.columns if column != "name"]
    patterns = positions.select(
        F.struct("name", *other_cols).alias("a"), pattern.alias("pattern")
    )

    # Most patterns are unique to one name, so count them first without shuffling the names.
    shared_patterns, count = checkpoint_with_count(
        patterns.groupBy("pattern").count().where("count > 1").select("pattern")
    )
    candidates = checkpoint(matching(patterns, shared_patterns, count, "pattern"))
    pairs = tiled_join(candidates, candidates.withColumnRenamed("a", "b"), "pattern")
    # Verify the edit distance to rule out hash collisions between patterns.
    return (
        pairs.where("a.name < b.name AND levenshtein(a.name, b.name, 1) = 1")
        .select("a", "b")
        .distinct()
    )
