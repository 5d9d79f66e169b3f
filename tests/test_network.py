"""Check graph algorithms against brute force, with large cliques both expanded into edges and kept as hyperedges."""

import random
from collections import defaultdict

import pytest

from linernotes.network import cohesion, groups, influence, queries, spreading
from linernotes.network.graph import Network
from linernotes.operators.columns import create_small_df
from linernotes.plans.export import read_credits
from tests import brute_network as brute
from tests.compare import get_reference_rows, to_sorted_tuples


def generate_track_artists():
    """Generate per-track artist lists for five communities of overlapping cliques of varying size.

    Also include duplicate and nested cliques, a path, a disconnected pair and an isolated node.
    """
    rng = random.Random(5)
    communities = [[f"{prefix}{i:02d}" for i in range(18)] for prefix in "abcde"]
    track_artists = [
        rng.sample(community, size)
        for community in communities
        for size in (2, 2, 2, 2, 2, 3, 3, 3, 4, 5, 7)
    ]
    path = ["a00", "b00", "c00", "d00", "x1", "x2", "é"]
    return [
        *track_artists,
        track_artists[10],
        track_artists[10][:5],
        track_artists[10][:2],
        *zip(path, path[1:]),
        ["p", "q"],
        ["p", "q"],
        ["Loner"],
    ]


def build_network(spark, track_artists, **options):
    credits = [
        (f"t{i}", artist)
        for i, artists in enumerate(track_artists)
        for artist in artists
    ]
    return Network.of(
        create_small_df(spark, credits, "TrackId string, ArtistId string"), **options
    )


def load_reference_graph(data_dir):
    artists_by_track = defaultdict(list)
    for credit in get_reference_rows(data_dir, "credits"):
        artists_by_track[credit["TrackId"]].append(credit["ArtistId"])
    return brute.build_graph(artists_by_track.values())


@pytest.fixture(scope="module", params=["pairs", "crowds"])
def case(request, spark, awkward_dir):
    if request.param == "pairs":
        return Network.of(read_credits(spark, awkward_dir)), load_reference_graph(
            awkward_dir
        )
    return build_network(
        spark, generate_track_artists(), largest_listed_cast=3
    ), brute.build_graph(generate_track_artists())


def index_by_artist(df):
    rows = to_sorted_tuples(df)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def test_connected_components(case):
    network, graph = case
    assert index_by_artist(groups.connected_components(network)) == brute.components(
        graph
    )


def test_hop_distances(case):
    network, graph = case
    assert index_by_artist(spreading.compute_hop_distances(network)) == brute.distances(
        graph
    )


@pytest.mark.parametrize("narrow_above", [10**9, 0], ids=["all nodes", "exposed nodes"])
def test_core_numbers(case, narrow_above):
    network, graph = case
    assert index_by_artist(cohesion.core_numbers(network, narrow_above)) == brute.cores(
        graph
    )


def test_triangle_counts(case):
    network, graph = case
    assert index_by_artist(cohesion.triangles(network)) == brute.triangles(graph)


def test_pagerank_is_within_one_percent_of_reference(case):
    network, graph = case
    scores = brute.page_rank(graph)
    expected = {
        artist: (pytest.approx(scores[artist], rel=0.01), len(graph[artist]))
        for artist in graph
    }
    assert index_by_artist(influence.compute_pagerank(network)) == expected


def test_communities_are_connected_with_high_modularity(case):
    network, graph = case
    communities = defaultdict(set)
    for artist, community in index_by_artist(
        groups.detect_communities(network)
    ).items():
        communities[community].add(artist)

    assert set().union(*communities.values()) == set(graph)
    for (community_id, size), members in communities.items():
        assert (community_id, size) == (min(members), len(members))
        assert (
            brute.bfs_distances(graph, community_id, within=members).keys() == members
        )
    assert brute.modularity(graph, communities.values()) >= 0.6


def test_large_cliques_sharing_one_artist_form_separate_communities(spark):
    track_artists = [
        ["0 shared", *(f"{track_no}-{artist_no}" for artist_no in range(70))]
        for track_no in range(1, 9)
    ]
    network = build_network(spark, track_artists)
    communities = defaultdict(set)
    for artist, community in index_by_artist(
        groups.detect_communities(network)
    ).items():
        communities[community].add(artist)
    assert network.links.count() == 0 and sorted(map(len, communities.values())) == [
        70
    ] * 7 + [71]
    assert (
        brute.modularity(brute.build_graph(track_artists), communities.values()) >= 0.85
    )


def test_genre_labels_propagate_through_hyperedges(spark):
    seed_labels = {
        "a01": "pop",
        "a02": "Pop",
        "a03": "folk",
        "a04": "folk",
        "c05": "jazz",
        "not credited": "pop",
    }
    network = build_network(spark, generate_track_artists(), largest_listed_cast=3)
    seeds_df = create_small_df(
        spark, list(seed_labels.items()), "artist_id string, genre string"
    )
    result_df = spreading.propagate_genre_labels(network, seeds_df)
    assert index_by_artist(result_df) == brute.propagate_labels(
        brute.build_graph(generate_track_artists()), seed_labels
    )


def test_label_propagation_is_seeded_with_first_stored_genre(spark, awkward_dir):
    stored_genres = sorted(
        get_reference_rows(awkward_dir, "stored_artist_genres"),
        key=lambda row: -row["ArtistGenreRelId"],
    )
    expected = brute.propagate_labels(
        load_reference_graph(awkward_dir),
        {row["ArtistId"]: row["GenreName"] for row in stored_genres},
    )
    assert index_by_artist(queries.propagate_genres(spark, awkward_dir)) == expected


def test_hop_distances_reach_end_of_long_path(spark):
    track_artists = [(f"{i:02d}", f"{i + 1:02d}") for i in range(36)]
    assert index_by_artist(
        spreading.compute_hop_distances(build_network(spark, track_artists))
    ) == brute.distances(brute.build_graph(track_artists))


def test_large_clique_is_not_expanded_into_pairwise_edges(spark):
    clique_df = spark.range(50_000).selectExpr(
        "explode(array('t1', 't2')) AS TrackId", "string(id) AS ArtistId"
    )
    network = Network.of(
        clique_df.union(spark.sql("VALUES ('t3', '0'), ('t3', '1'), ('t3', 'guest')"))
    )

    assert network.partners().links.count() == 4
    triangles_per_member = 49_999 * 49_998 // 2
    expected = [(1, 1), (triangles_per_member, 49_998), (triangles_per_member + 1, 2)]
    assert (
        to_sorted_tuples(cohesion.triangles(network).groupBy("triangles").count())
        == expected
    )
