"""Mine association rules between genres."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.columns import create_empty_df
from linernotes.operators.joins import skew_semi_join, get_shuffle_partitions
from linernotes.scratch import checkpoint, checkpoint_with_count

_RULE_SCHEMA = "antecedent string, consequent string, artists bigint, confidence double, lift double"


def association_rules(
    genres: DataFrame,
    min_artists: int = 3,
    support_divisor: int = 1000,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine rules in which a set of genres implies another genre, given distinct (ArtistId, GenreName) pairs.

    A rule's genres must be shared by at least `min_artists` artists and 1 / `support_divisor` of all tagged artists.
    """
    genres = checkpoint(genres)
    artist_count = genres.select("ArtistId").distinct().count()
    min_count = max(min_artists, -(-artist_count // support_divisor))
    # Infrequent genres appear in no rule. Dropping them caps a basket at `support_divisor` times the average size.
    frequent = genres.groupBy("GenreName").count().where(F.col("count") >= min_count)
    items = F.collect_list("GenreName").alias("items")
    baskets, basket_count = checkpoint_with_count(
        skew_semi_join(genres, frequent, "GenreName").groupBy("ArtistId").agg(items)
    )
    if basket_count == 0:
        return create_empty_df(genres.sparkSession, _RULE_SCHEMA)

    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        minConfidence=min_confidence,
        numPartitions=get_shuffle_partitions(genres),
    )
    return fp_growth.fit(baskets).associationRules.select(
        F.array_join(F.sort_array("antecedent"), "|").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * basket_count).cast("bigint").alias("artists"),
        "confidence",
        (F.col("lift") * artist_count / basket_count).alias("lift"),
    )
