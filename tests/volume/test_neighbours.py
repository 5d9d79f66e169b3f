from linernotes.models import neighbours
from linernotes.schemas import FEATURES
from tests.cluster import count_shuffled_rows, stored_steps
from tests.compare import to_sorted_tuples


def test_feature_vectors_shuffle_once_per_curve_and_results_are_independent_of_partitioning(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(neighbours, "_REACH", 1)
    feature_exprs = [f"rand({seed}) AS {name}" for seed, name in enumerate(FEATURES)]
    tracks = spark.range(0, 3000, 1, 1).selectExpr(
        "string(id) AS TrackId", *feature_exprs
    )
    single_partition_result = to_sorted_tuples(
        neighbours.similar_tracks(tracks, recall=0.01)
    )
    configure(
        **{
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )
    with stored_steps(spark) as steps:
        assert (
            to_sorted_tuples(neighbours.similar_tracks(tracks, recall=0.01))
            == single_partition_result
        )
    assert len(single_partition_result) == 5 * 3000
    assert sum(count_shuffled_rows(step, "sound") for step in steps) < 5 * 3000
