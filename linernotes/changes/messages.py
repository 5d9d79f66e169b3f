"""Change feed message semantics.

A message either deletes an id or carries its full new record. Messages can be late, duplicated or out of order, so
the latest is determined by `changed_at` and then `message_id`, never by arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import get_latest_per_key
from linernotes.operators.sieve import matching
from linernotes.plans import staging
from linernotes.schemas import ID_LENGTH

VERSION_COLUMNS = ("changed_at", "message_id")


def is_upsert() -> Column:
    """Return whether a staged message carries a record to insert or update in its table."""
    return ~F.col("is_deleted") & staging.is_stored()


def is_applicable() -> Column:
    """Return whether a staged message applies. Filtered-out records apply as deletes; rejected ones are ignored."""
    return F.col("is_deleted") | (F.col("outcome") != staging.REJECTED)


def credited_artist_ids() -> Column:
    """Return the distinct artist ids of a staged track, excluding ids that are empty or too long to store."""
    return F.array_distinct(
        F.filter("items", lambda item: F.length(item).between(1, ID_LENGTH))
    )


def get_latest_messages(staged: DataFrame, key: str) -> DataFrame:
    """Return the latest applicable staged message for each key."""
    return get_latest_per_key(staged.where(is_applicable()), key, VERSION_COLUMNS)


def get_unapplied_messages(
    staged: DataFrame, count: int, applied: DataFrame, key: str
) -> DataFrame:
    """Return each key's latest applicable message, if it is newer than every message already applied to that key.

    `count` is the row count of `staged`. `applied` is scanned and filtered by the batch's keys to avoid shuffling it.
    """
    version = F.struct(*VERSION_COLUMNS)
    keys = staged.select(key).distinct()
    latest_applied = (
        matching(applied, keys, count, key)
        .groupBy(key)
        .agg(F.max(version).alias("applied"))
    )
    joined = skew_join(get_latest_messages(staged, key), latest_applied, key, "left")
    return joined.where(F.col("applied").isNull() | (version > F.col("applied"))).drop(
        "applied"
    )
