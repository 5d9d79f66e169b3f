"""Model tests covering brute-force comparisons, holdout evaluation and minimal training data."""

import math
from collections import Counter, defaultdict
from dataclasses import astuple, replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from linernotes.models import (
    artist_genres,
    clusters,
    collaborators,
    danceability,
    neighbours,
    popularity,
    queries,
    sound,
)
from linernotes.models.evaluation import is_held_out, read_scores
from linernotes.network.collaborations import dated_credits
from linernotes.network.graph import Network
from linernotes.operators.columns import create_small_df
from linernotes.plans.export import read_catalogue
from linernotes.schemas import FEATURES
from linernotes.sinks.store import TableStore
from linernotes.sources.datasets import read_dataset
from tests.compare import assert_close, get_reference_rows, to_sorted_tuples
from tests.records import artist, track, write_datasets


@pytest.fixture(scope="module")
def catalogue(spark, sample_dir):
    return read_catalogue(spark, sample_dir, *popularity.TRACK_COLUMNS)


@pytest.fixture(scope="module")
def space(sample_dir):
    """Return the sample's sorted track IDs and their standardized feature matrix."""
    tracks = sorted(
        get_reference_rows(sample_dir, "latest_tracks"), key=lambda row: row["TrackId"]
    )
    features = np.array([[row[name] for name in FEATURES] for row in tracks])
    return [row["TrackId"] for row in tracks], (
        features - features.mean(axis=0)
    ) / features.std(axis=0)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def create_tracks_with_energies(spark, energies):
    rows = [
        (f"t{i:05d}", float(energy), *[0.5] * 7) for i, energy in enumerate(energies)
    ]
    return create_small_df(
        spark,
        rows,
        f"TrackId string, {', '.join(f'{name} double' for name in FEATURES)}",
    )


def group_ranked_rows_by_key(df):
    """Group (key, rank, *values) rows into lists of values by key, asserting that ranks are consecutive from 1."""
    rows_by_key = defaultdict(list)
    for key, rank, *values in to_sorted_tuples(df):
        rows_by_key[key].append(values)
        assert rank == len(rows_by_key[key])
    return rows_by_key


def test_similar_tracks_has_high_recall_against_exact_neighbours(catalogue, space):
    ids, points = space
    index_by_id = {track_id: i for i, track_id in enumerate(ids)}
    neighbours_by_track = group_ranked_rows_by_key(
        neighbours.similar_tracks(catalogue.current_tracks)
    )
    hits = 0
    for i, track_id in enumerate(ids):
        neighbour_ids, distances = zip(*neighbours_by_track[track_id])
        exact_distances = np.linalg.norm(points - points[i], axis=1)
        assert len(set(neighbour_ids) - {track_id}) == len(neighbour_ids) == 5
        assert list(distances) == sorted(distances) and np.allclose(
            distances,
            exact_distances[
                [index_by_id[neighbour_id] for neighbour_id in neighbour_ids]
            ],
        )
        hits += sum(np.array(distances) <= np.partition(exact_distances, 5)[5] + 1e-9)
    assert hits >= 0.9 * 5 * len(ids)


@pytest.mark.parametrize(
    ("energies", "each"), [([1], 0), ([1, 2, 2], 2), ([1] * 15_000 + [2], 5)]
)
def test_similar_tracks_handles_few_tracks_or_identical_features(spark, energies, each):
    similar_df = neighbours.similar_tracks(
        create_tracks_with_energies(spark, energies)
    ).where("track_id != similar_id")
    assert similar_df.select("track_id", "similar_id").distinct().count() == each * len(
        energies
    )


def test_similar_tracks_reaches_target_recall_regardless_of_partitioning(
    spark, configure
):
    points = np.random.default_rng(3).normal(size=(30_000, 8))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    schema = f"TrackId string, {', '.join(f'{name} double' for name in FEATURES)}"
    tracks_df = create_small_df(
        spark, [(str(i), *point) for i, point in enumerate(points.tolist())], schema
    )
    configure(
        **{
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

    actual = to_sorted_tuples(
        neighbours.similar_tracks(tracks_df)
        .where("int(track_id) < 400")
        .select("track_id", "distance")
    )
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
        for point in points[:400]
    ]
    assert (
        np.mean(
            [
                distance <= kth_distances[int(track_id)] + 1e-9
                for track_id, distance in actual
            ]
        )
        >= 0.9
    )


def test_clusters_are_compact_and_converged(catalogue, space, store):
    ids, points = space
    rows = to_sorted_tuples(clusters.sound_clusters(catalogue.current_tracks, store))
    track_ids, cluster_ids, distances = map(np.array, zip(*rows))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert list(track_ids) == ids and set(cluster_ids) == set(range(8))
    assert np.allclose(distances, centroid_distances[np.arange(len(ids)), cluster_ids])
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (distances**2).sum() <= 0.55 * (points**2).sum()
    assert np.allclose(
        np.array(
            to_sorted_tuples(
                store.spark.read.parquet(*store.folders(clusters.CENTROIDS_TABLE))
            )
        )[:, 1:],
        centroids,
    )


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_each_distinct_feature_vector_gets_own_cluster_up_to_k(spark, store, distinct):
    energies = [0] * 200 + [10.0**-power for power in range(distinct - 1)]
    rows = to_sorted_tuples(
        clusters.sound_clusters(create_tracks_with_energies(spark, energies), store)
    )
    assert len({cluster_id for _, cluster_id, _ in rows}) == distinct
    assert max(distance for _, _, distance in rows) < 1e-9


def test_principal_components(catalogue, space, store):
    ids, points = space
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis if axis.max() > -axis.min() else -axis for axis in axes[:2]])

    rows = to_sorted_tuples(sound.principal_components(catalogue.current_tracks, store))
    assert [row[0] for row in rows] == ids and np.allclose(
        [row[1:] for row in rows], points @ axes.T
    )
    stored_axes = np.array(
        to_sorted_tuples(store.spark.read.parquet(*store.folders(sound.AXES_TABLE)))
    )
    assert np.allclose(stored_axes[:, 2:], axes) and np.allclose(
        stored_axes[:, 1], singular_values[:2] ** 2 / (singular_values**2).sum()
    )


def test_popularity_beats_mean_baseline_without_label_leakage(catalogue, space, store):
    predictions = popularity.train_and_predict(catalogue, store)
    pdf = predictions.reported(store).toPandas()
    holdout = pdf[pdf.held_out]
    rmse = math.dist(holdout.popularity, holdout.predicted) / math.sqrt(len(holdout))
    baseline = math.sqrt(
        ((holdout.popularity - pdf[~pdf.held_out].popularity.mean()) ** 2).mean()
    )

    assert sorted(pdf.track_id) == space[0] and pdf.predicted.between(0, 100).all()
    assert (pdf.held_out == pdf.track_id.str.match("[0-9]")).all()
    assert rmse <= 0.85 * baseline
    assert_close(
        to_sorted_tuples(read_scores(store).select("cases", "value", "baseline")),
        [(len(holdout), rmse, baseline)],
    )

    expected = to_sorted_tuples(predictions.rows.select("track_id", "predicted"))
    rescored_df = popularity.predict(
        popularity.load_model(store), popularity.build_examples(catalogue)
    )
    assert_close(
        to_sorted_tuples(rescored_df.select("track_id", "predicted")), expected
    )
    masked_label = F.when(is_held_out("TrackId"), 0).otherwise(F.col("Popularity"))
    masked_df = catalogue.tracks.withColumn("Popularity", masked_label)
    masked_predictions = popularity.train_and_predict(
        replace(catalogue, tracks=masked_df), store
    )
    assert_close(
        to_sorted_tuples(masked_predictions.rows.select("track_id", "predicted")),
        expected,
    )


def test_danceability_beats_majority_class_baseline_without_label_leakage(
    spark, sample_dir
):
    raw_df = read_dataset(spark, sample_dir, "raw_tracks")
    predictions = danceability.impute(raw_df)
    pdf = predictions.rows.toPandas()
    holdout = pdf[pdf.role == "held_out"]
    accuracy = (holdout.label == holdout.predicted).mean()
    baseline = (holdout.label == pdf[pdf.role == "train"].label.mode()[0]).mean()

    assert set(pdf.predicted) <= {"Low", "Medium", "High"}
    assert (
        pdf.label.isna() == (pdf.role == "missing")
    ).all() and pdf.label.isna().any()
    assert accuracy >= baseline + 0.1
    assert (predictions.score.value, predictions.score.baseline) == pytest.approx(
        (accuracy, baseline)
    )

    masked_df = raw_df.withColumn(
        "danceability", F.when(is_held_out("id"), "1").otherwise(F.col("danceability"))
    )
    masked_predictions_df = danceability.impute(masked_df).rows
    assert to_sorted_tuples(
        masked_predictions_df.select("track_id", "predicted")
    ) == to_sorted_tuples(predictions.rows.select("track_id", "predicted"))


def test_classifier_trains_to_convergence(spark):
    # The label depends on small differences between nearly collinear features, so convergence takes many iterations.
    noise_exprs = [f"randn({seed}) AS noise{seed}" for seed in range(1, 7)]
    features = F.array(
        *[F.col("common") + F.col(f"noise{seed}") / 2**seed for seed in range(1, 7)]
    )
    random_df = spark.range(0, 3000, 1, 1).selectExpr(
        "randn(0) AS common", *noise_exprs
    )
    label = F.expr("int(noise3 > 0) + int(noise4 > 1) AS class")
    train_df = random_df.select(array_to_vector(features).alias("features"), label)
    losses = danceability.fit(train_df).summary.objectiveHistory
    assert len(losses) > 16 and losses[-2] - losses[-1] < 1e-6


def test_genre_predictions_beat_most_frequent_baseline_without_label_leakage(
    catalogue, sample_dir
):
    genres_by_artist = defaultdict(set)
    for row in get_reference_rows(sample_dir, "genre_tags"):
        genres_by_artist[row["ArtistId"]].add(row["GenreName"])
    predictions = artist_genres.predict_genres(catalogue)
    predicted_by_artist = group_ranked_rows_by_key(predictions.rows)
    train_counts = Counter(
        genre
        for artist_id, rows in predicted_by_artist.items()
        if rows[0][0] == "train"
        for genre in genres_by_artist[artist_id]
    )
    top_genres = set(
        sorted(train_counts, key=lambda genre: (-train_counts[genre], genre))[:3]
    )
    holdout_ids = [
        artist_id
        for artist_id in predicted_by_artist
        if artist_id[0].isdigit() and genres_by_artist[artist_id]
    ]
    hit_rate = np.mean(
        [
            any(
                genre in genres_by_artist[artist_id]
                for _, genre in predicted_by_artist[artist_id]
            )
            for artist_id in holdout_ids
        ]
    )
    baseline = np.mean(
        [bool(top_genres & genres_by_artist[artist_id]) for artist_id in holdout_ids]
    )

    assert predicted_by_artist.keys() == {
        row["ArtistId"] for row in get_reference_rows(sample_dir, "credits")
    }
    assert all(
        len({genre for _, genre in rows} & train_counts.keys()) == len(rows) == 3
        for rows in predicted_by_artist.values()
    )
    assert hit_rate >= baseline + 0.05
    assert astuple(predictions.score)[2:] == pytest.approx(
        (len(holdout_ids), hit_rate, baseline)
    )

    masked_label = F.when(is_held_out("ArtistId"), "hidden").otherwise(
        F.col("GenreName")
    )
    masked_catalogue = replace(
        catalogue,
        artist_genres=catalogue.artist_genres.withColumn("GenreName", masked_label),
    )
    assert to_sorted_tuples(
        artist_genres.predict_genres(masked_catalogue, genres_per_block=200).rows
    ) == to_sorted_tuples(predictions.rows)


def test_association_rules(spark, sample_dir):
    baskets = defaultdict(set)
    for row in get_reference_rows(sample_dir, "genre_tags"):
        baskets[row["ArtistId"]].add(row["GenreName"])
    itemset_counts = Counter(
        frozenset(itemset)
        for basket in baskets.values()
        for size in range(len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    support = {
        min(itemset): count / len(baskets)
        for itemset, count in itemset_counts.items()
        if len(itemset) == 1
    }
    expected = [
        (
            "|".join(sorted(itemset - {consequent})),
            consequent,
            count,
            confidence,
            confidence / support[consequent],
        )
        for itemset, count in itemset_counts.items()
        if len(itemset) > 1 and count >= max(3, len(baskets) / 1000)
        for consequent in itemset
        if (confidence := count / itemset_counts[itemset - {consequent}]) >= 0.3
    ]
    assert_close(
        to_sorted_tuples(queries.genre_association_rules(spark, sample_dir)),
        sorted(expected),
    )


@pytest.mark.parametrize("largest_listed_cast", [64, 3], ids=["pairs", "crowds"])
def test_collaborator_recommendations_match_brute_force(
    catalogue, sample_dir, largest_listed_cast
):
    pairs = get_reference_rows(sample_dir, "artist_collaborations")
    train_graph = defaultdict(set)
    for pair in pairs:
        if pair["first_year"] < 2020:
            train_graph[pair["artist_a"]].add(pair["artist_b"])
            train_graph[pair["artist_b"]].add(pair["artist_a"])

    def recommend_top_ten(artist_id, neighbour_ids):
        min_shared_degree = dict.fromkeys(train_graph, len(train_graph))
        for neighbour_id in neighbour_ids:
            min_shared_degree |= {
                node: min(min_shared_degree[node], len(train_graph[neighbour_id]))
                for node in train_graph[neighbour_id]
            }
        candidates = min_shared_degree.keys() - train_graph[artist_id] - {artist_id}
        return sorted(
            candidates,
            key=lambda node: (-len(train_graph[node]) / min_shared_degree[node], node),
        )[:10]

    def compute_recall(recommendations):
        holdout_edges = [
            (pair["artist_a"], pair["artist_b"])
            for pair in pairs
            if pair["first_year"] >= 2020
        ]
        return np.mean(
            [
                a in recommendations[b] or b in recommendations[a]
                for a, b in holdout_edges
                if a in train_graph and b in train_graph
            ]
        )

    expected = {
        artist_id: recommend_top_ten(artist_id, train_graph[artist_id])
        for artist_id in train_graph
    }
    baseline = {
        artist_id: recommend_top_ten(artist_id, []) for artist_id in train_graph
    }
    predictions = collaborators.recommend(
        dated_credits(catalogue), largest_listed_cast=largest_listed_cast
    )
    assert {
        artist_id: sum(rows, [])
        for artist_id, rows in group_ranked_rows_by_key(predictions.rows).items()
    } == expected
    assert predictions.score.value == pytest.approx(compute_recall(expected))
    assert predictions.score.baseline == pytest.approx(compute_recall(baseline))
    assert predictions.score.value >= 1.2 * predictions.score.baseline


def test_candidate_count_for_large_clique_stays_near_pair_count(spark):
    clique_df = spark.range(2000).selectExpr(
        "'choir' AS TrackId", "string(id) AS ArtistId"
    )
    duets_df = spark.range(200).selectExpr(
        "string(id) AS TrackId", "explode(array(string(id), 'guest ' || id))"
    )
    adjacency = Network.of(clique_df.union(duets_df)).partners()
    candidates_df = collaborators.generate_candidates(
        adjacency, adjacency.counts().toDF("node", "degree"), 2200, 10
    )
    assert candidates_df.count() < 1.05 * 2000 * 1999


def test_candidate_count_for_overlapping_cliques_is_not_cubic(spark):
    clique_dfs = [
        spark.range(start, start + 400).selectExpr(
            f"'{start}' TrackId", "string(id) ArtistId"
        )
        for start in (0, 200)
    ]
    adjacency = Network.of(clique_dfs[0].union(clique_dfs[1])).partners()
    assert (
        collaborators.generate_candidates(
            adjacency, adjacency.counts().toDF("node", "degree"), 600, 10
        ).count()
        < 2 * 600**2
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.predict_track_popularity, 2),
        (queries.impute_danceability, 2),
        (queries.predict_artist_genre, 2),
        (queries.recommend_collaborators, 0),
        (queries.genre_association_rules, 0),
        (queries.audio_principal_components, 2),
    ],
)
def test_models_handle_minimal_training_data(spark, tmp_path, query, rows):
    data_dir = write_datasets(
        tmp_path,
        raw_tracks=[track("t", "a", "b"), track("1")],
        raw_artists=[artist("a", "pop")],
    )
    assert len(query(spark, data_dir).collect()) == rows
