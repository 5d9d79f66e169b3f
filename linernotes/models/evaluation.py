"""Evaluate models on held-out ids against a baseline that ignores the input features."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.columns import create_small_df
from linernotes.sinks.store import TableStore, Update

log = logging.getLogger(__name__)

SCORES_TABLE = "ModelScores"
_SCORE_SCHEMA = (
    "model string, metric string, cases bigint, value double, baseline double"
)


def is_held_out(id_column: str) -> Column:
    """Return whether an id is held out. The split is deterministic: ids starting with a digit, about a sixth of all."""
    return F.left(id_column, F.lit(1)).between("0", "9")


@dataclass(frozen=True)
class Score:
    """Model and baseline metric values on the held-out set. Both are None if that set is empty."""

    model: str
    metric: str
    cases: int
    value: float | None
    baseline: float | None


@dataclass(frozen=True)
class Predictions:
    rows: DataFrame
    score: Score

    def reported(self, store: TableStore) -> DataFrame:
        """Log the score, append it to the scores table and return the prediction rows."""
        log.info("%s", self.score)
        store.apply(
            Update(
                append={
                    SCORES_TABLE: create_small_df(
                        store.spark, [astuple(self.score)], _SCORE_SCHEMA
                    )
                }
            )
        )
        return self.rows


def read_scores(store: TableStore) -> DataFrame:
    return store.read(SCORES_TABLE, _SCORE_SCHEMA)
