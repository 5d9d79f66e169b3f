from linernotes.network.graph import Network
from linernotes.network.influence import compute_pagerank
from linernotes.operators import joins
from linernotes.operators.columns import create_small_df
from tests.cluster import count_shuffled_rows, stored_steps
from tests.compare import assert_close, to_sorted_tuples


def test_pagerank_on_large_graph_does_not_shuffle_edges_every_iteration(
    spark, monkeypatch
):
    lineups = [
        *[("star", f"a{i}") for i in range(12)],
        ("a1", "a2"),
        ("a3", "b", "c", "d"),
        ("solo",),
    ]
    credits = [
        (f"t{i}", artist_id) for i, lineup in enumerate(lineups) for artist_id in lineup
    ]
    network = Network.of(
        create_small_df(spark, credits, "TrackId string, ArtistId string"),
        largest_listed_cast=3,
    )
    expected = to_sorted_tuples(compute_pagerank(network, damping=0.3))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    with stored_steps(spark) as steps:
        assert_close(to_sorted_tuples(compute_pagerank(network, damping=0.3)), expected)
    assert (
        sum(count_shuffled_rows(step, "weight") for step in steps)
        <= network.links.count()
    )
