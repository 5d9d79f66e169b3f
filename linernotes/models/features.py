"""Model features, clipped to plausible ranges so that a single outlier cannot distort a fit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.numbers import clip
from linernotes.schemas import FEATURE_RANGES


def plausible_features() -> list[Column]:
    """Return the eight audio features clipped to their ranges, keeping their column names."""
    return [
        clip(F.col(name), low, high).alias(name)
        for name, (low, high) in FEATURE_RANGES.items()
    ]
