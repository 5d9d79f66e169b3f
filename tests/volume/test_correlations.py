import numpy as np
import pandas as pd
import pytest

from linernotes.operators import joins
from linernotes.reports.correlations import MEASURES, compute_correlations
from linernotes.schemas import TRACKS
from tests.cluster import count_shuffled_rows


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_correlations_match_pandas_without_shuffling_track_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    pdf = pd.DataFrame(
        np.random.default_rng(1).integers(0, 20, (500, len(MEASURES))), columns=MEASURES
    )
    cast_exprs = [f"CAST({name} AS {TRACKS[name].type}) AS {name}" for name in MEASURES]
    result = compute_correlations(
        spark.createDataFrame(pdf.reset_index()).selectExpr(
            "string(index) AS TrackId", *cast_exprs
        )
    )
    rows = result.collect()
    assert len(rows) == 36
    for method in ("pearson", "spearman"):
        expected = pdf.corr(method)
        assert [row[method] for row in rows] == pytest.approx(
            [expected[row.measure_a][row.measure_b] for row in rows]
        )
    assert count_shuffled_rows(result, "TrackId") == 0
