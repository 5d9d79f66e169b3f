"""Tests for the data quality checks that have no plain SQL reference query."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow.parquet as pq

from linernotes.operators.columns import create_small_df
from linernotes.plans.export import read_catalogue
from linernotes.plans.staging import stage_valid_tracks
from linernotes.quality import (
    artist_names,
    drift,
    duplicate_artists,
    genre_spellings,
    queries,
    repairs,
)
from linernotes.schemas import ARTIST
from tests.compare import assert_close, get_reference_rows, to_sorted_tuples
from tests.records import artist, at, file, create_dataset_df, track, write_datasets


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_finds_all_pairs_at_edit_distance_one(spark):
    short_names = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("aя\N{GUITAR}", repeat=length)
    ]
    names = sorted([*short_names, "x" * 500, "x" * 499, "x" * 499 + "y"])
    pairs_df = artist_names.find_single_edit_pairs(
        create_small_df(spark, [(name,) for name in names], "name string")
    )
    expected = [pair for pair in combinations(names, 2) if edit_distance(*pair) == 1]
    assert (
        to_sorted_tuples(pairs_df.selectExpr("a.name AS a", "b.name AS b")) == expected
    )


def test_artist_ids_merge_only_with_matching_name_and_supporting_evidence(
    spark, tmp_path
):
    choir_ids = [f"singer{i}" for i in range(12)]
    cases = [
        (artist("big", "folk", name="The Larks", followers="900"), "2001", []),
        (artist("same-scene", "folk", name=" the LARKS"), "2009", ["friend"]),
        (artist("typo", name="The Lark"), "1950", ["friend"]),
        (artist("other-genre", "jazz", name="The Larks"), "2001", choir_ids),
        (artist("same-choir", name="The Larks"), "1930", choir_ids),
        (artist("other-decade", "folk", name="The Larks"), "1970", choir_ids[1:]),
        (artist("other-name", "folk", name="The Wrens"), "2001", ["friend"]),
        (artist("short-1", "folk", name="Ana"), "2001", []),
        (artist("short-2", "folk", name="Ava"), "2001", []),
        (artist("nobody-1", "folk", name="N/A"), "2001", []),
        (artist("nobody-2", "folk", name="N/A"), "2001", []),
    ]
    tracks = [
        track(f"by {record['id']}", record["id"], *collaborators, release_date=year)
        for record, year, collaborators in cases
    ]
    data_dir = write_datasets(
        tmp_path, raw_tracks=tracks, raw_artists=[record for record, _, _ in cases]
    )

    resolved = {
        row[0]: row[2:]
        for row in to_sorted_tuples(queries.resolve_duplicate_artists(spark, data_dir))
    }
    singletons = {
        record["id"]: (record["id"], record["name"], 1) for record, _, _ in cases
    }
    folk_cluster = dict.fromkeys(["big", "same-scene", "typo"], ("big", "The Larks", 3))
    jazz_cluster = dict.fromkeys(
        ["other-genre", "same-choir"], ("other-genre", "The Larks", 2)
    )
    assert resolved == singletons | folk_cluster | jazz_cluster


def test_match_odds_fall_smoothly_with_artists_per_track_and_rise_with_name_length(
    spark, tmp_path
):
    tracks, names = [], []
    for side in "ab":
        for size in range(8, 14):
            names.append((f"cast{size:02d}{side}", f"{size} and {size}"))
            filler_ids = [f"extra{size}{side}{i}" for i in range(size - 2)]
            tracks.append(
                track(names[-1][0], names[-1][0], f"colleague{size}", *filler_ids)
            )
        for length in range(3, 9):
            names.append((f"typo{length}{side}", str(length) * (length - 1) + side))
            tracks.append(track(names[-1][0], names[-1][0], f"friend{length}"))
    catalogue = read_catalogue(
        spark, write_datasets(tmp_path, raw_tracks=tracks), "ReleaseYear"
    )
    pairs_df = duplicate_artists.compute_match_odds(
        create_small_df(spark, names, "ArtistId string, name string"), catalogue
    )

    odds = [row[2] for row in to_sorted_tuples(pairs_df)]
    assert len(odds) == 12
    assert all(
        0.7 < current / previous < 1 for previous, current in zip(odds[:5], odds[1:6])
    )
    assert all(
        1 < current / previous < 3 for previous, current in zip(odds[6:], odds[7:])
    )


def resolve_acts_by_genres(spark, directory, artists_by_id):
    """Run entity resolution on an {ID: (name, genres)} mapping and return the clusters of artist IDs.

    Each artist is given one solo track, all released in the same year.
    """
    artists = [
        artist(artist_id, *genres, name=name)
        for artist_id, (name, genres) in artists_by_id.items()
    ]
    data_dir = write_datasets(
        directory,
        raw_tracks=[track(f"by {artist_id}", artist_id) for artist_id in artists_by_id],
        raw_artists=artists,
    )
    clusters = defaultdict(set)
    for row in to_sorted_tuples(queries.resolve_duplicate_artists(spark, data_dir)):
        clusters[row[2]].add(row[0])
    return set(map(frozenset, clusters.values()))


def test_match_evidence_accumulates_even_when_namesakes_score_higher_per_genre(
    spark, tmp_path
):
    # Each shared genre contributes 12.5 to the odds for (a, b), but 18.8 for a or b paired with the
    # same-name artist (c or d) for which that genre has a higher weight.
    artists_by_id = {
        "a": ("The Larks", ["folk", "jazz", "ska"]),
        "b": ("The Larks", ["folk", "jazz", "dub"]),
        "c": ("The Larks", ["folk", "soul"]),
        "d": ("The Larks", ["jazz", "funk"]),
    }
    assert resolve_acts_by_genres(spark, tmp_path, artists_by_id) == {
        frozenset("ab"),
        frozenset("c"),
        frozenset("d"),
    }


def test_large_duplicate_clusters_match_brute_force_pairwise_scoring(spark, tmp_path):
    # Synthetic duplicates: each artist has 15 IDs with a few of its genres each, and a third have a misspelt name.
    rng, artists_by_id = random.Random(3), {}
    for entity, i in product("abcdefghijkl", range(15)):
        genres = rng.sample(
            [f"{entity}{genre}" for genre in range(14)], rng.randint(1, 4)
        )
        artists_by_id[f"{entity}{i}"] = (entity * 12 + "x" * (i % 3 == 0), genres)
    artists_by_id["bystander"] = (
        "Bystander",
        [f"other{genre}" for genre in range(2500)],
    )
    genre_counts = Counter(
        genre for _, genres in artists_by_id.values() for genre in genres
    )
    name_counts = Counter(name for name, _ in artists_by_id.values())

    clusters = {artist_id: frozenset([artist_id]) for artist_id in artists_by_id}
    for (id_a, (name_a, genres_a)), (id_b, (name_b, genres_b)) in combinations(
        artists_by_id.items(), 2
    ):
        rarity = sum(
            (genre_counts.total() + 1000) / genre_counts[genre]
            for genre in set(genres_a) & set(genres_b)
        )
        if rarity and edit_distance(name_a, name_b) <= 1:
            name_weight = 1 if name_a == name_b else 1 / (1 + (6 / 13) ** 4)
            candidate_count = (
                sum(name_counts[spelling] for spelling in {name_a, name_b}) - 1
            )
            if (
                name_weight / candidate_count * rarity / len(genres_a) / len(genres_b)
                >= duplicate_artists.MIN_ODDS
            ):
                clusters |= dict.fromkeys(
                    merged := clusters[id_a] | clusters[id_b], merged
                )
    assert max(map(len, clusters.values())) >= 10
    assert resolve_acts_by_genres(spark, tmp_path, artists_by_id) == set(
        clusters.values()
    )


def test_merges_injected_duplicates_but_not_name_collisions(
    spark, sample_dir, tmp_path
):
    tracks, artists = (
        pq.read_table(f"{sample_dir}/raw_{name}.parquet").to_pylist()
        for name in ("tracks", "artists")
    )
    track_counts = Counter(
        row["ArtistId"] for row in get_reference_rows(sample_dir, "credits")
    )
    rng = random.Random(6)
    eligible = {
        row["id"]: row
        for row in artists
        if 4 <= track_counts[row["id"]] < 100 and 5 < len(row["name"] or "") < 50
    }
    sampled_ids = rng.sample(sorted(eligible), 180)
    # Inject errors: move every second track of 60 artists to a duplicate ID, and give 60 others
    # the name of an unrelated artist.
    for i, artist_id in enumerate(sampled_ids[:60]):
        name, genres = eligible[artist_id]["name"][i % 2 :], (
            eligible[artist_id]["genres"] if i % 3 else "[]"
        )
        artists.append(
            eligible[artist_id]
            | {"record_no": -i - 1, "id": f"twin{i}", "name": name, "genres": genres}
        )
        for row in [row for row in tracks if artist_id in (row["id_artists"] or "")][
            ::2
        ]:
            row["id_artists"] = row["id_artists"].replace(artist_id, f"twin{i}")
    for artist_id, unrelated_id in zip(sampled_ids[60:120], sampled_ids[120:]):
        eligible[artist_id]["name"] = eligible[unrelated_id]["name"]

    data_dir = write_datasets(tmp_path, raw_tracks=tracks, raw_artists=artists)
    clusters = defaultdict(list)
    for row in to_sorted_tuples(queries.resolve_duplicate_artists(spark, data_dir)):
        clusters[row[2]].append(row[0])
    merged_pairs = {
        frozenset(pair) for ids in clusters.values() for pair in combinations(ids, 2)
    }
    true_positives = len(
        merged_pairs
        & {
            frozenset((artist_id, f"twin{i}"))
            for i, artist_id in enumerate(sampled_ids[:60])
        }
    )
    assert true_positives >= 0.9 * len(merged_pairs) and true_positives >= 0.6 * 60


def test_spelling_with_list_parsing_artifacts_is_never_canonical(spark):
    genre_counts = {
        "'neo-pop',": 3,
        "neo-pop": 1,
        "Neo Pop": 2,
        "['dub": 1,
        "jazz": 1,
        "Jazz": 1,
        "rock'n'roll": 1,
        "?": 1,
    }
    rows = [
        (str(i), genre)
        for genre, artist_count in genre_counts.items()
        for i in range(artist_count)
    ]
    assert to_sorted_tuples(
        genre_spellings.find_variant_spellings(
            create_small_df(spark, rows, "ArtistId string, GenreName string")
        )
    ) == [
        ("'neo-pop',", 3, "Neo Pop", 2),
        ("['dub", 1, "dub", 0),
        ("jazz", 1, "Jazz", 1),
        ("neo-pop", 1, "Neo Pop", 2),
    ]


def test_flags_outliers_beyond_three_interquartile_ranges(spark, tmp_path):
    tracks = [
        track(f"t{i}", tempo=str(tempo))
        for i, tempo in enumerate([70, 100, 101, 102, 103, 110, 140, 140.1])
    ]
    outliers_df = queries.audio_feature_outliers(
        spark, write_datasets(tmp_path, raw_tracks=tracks)
    )
    assert to_sorted_tuples(outliers_df) == [("t7", "Tempo", 2000, 140.1, 100.0, 110.0)]


def test_drift_compares_smoothed_bin_proportions(spark):
    def stage_tracks_with_energies(*energies):
        return stage_valid_tracks(
            create_dataset_df(
                spark, "raw_tracks", [track("t", energy=energy) for energy in energies]
            )
        )

    drift_df = drift.compute_feature_drift(
        stage_tracks_with_energies("0.05", "0.05", "0.95"),
        stage_tracks_with_energies("0.95"),
    )
    # The smoothed proportions of the two bins change from (2.5/4, 1.5/4) to (0.5/2, 1.5/2).
    expected = [
        ("Energy", 0.35, 0.95, 0.375 * math.log(5)),
        ("Tempo", 120.5, 120.5, 0.0),
    ]
    assert_close(
        to_sorted_tuples(drift_df.where("feature IN ('Energy', 'Tempo')")), expected
    )


def test_repairs_only_unambiguous_values(spark):
    raw_df = create_dataset_df(
        spark,
        "raw_tracks",
        [
            track("t1", release_date="1987/06/05", explicit="True", key="Cb"),
            track("t2", release_date="19870605", key="F#"),
            track("t3", release_date="1987-06-05T00:00:00Z", tempo=""),
            track("t4", release_date="1987-"),
            track("t5", release_date="05/06/1987", explicit="maybe"),
            track("t6"),
        ],
    )
    assert to_sorted_tuples(
        repairs.repair_tracks(raw_df).select("id", "release_date", "explicit", "key")
    ) == [
        ("t1", "1987-06-05", "1", "11"),
        ("t2", "1987-06-05", "0", "6"),
        ("t3", "1987-06-05", "0", "1"),
        ("t4", "1987", "0", "1"),
        ("t5", "05/06/1987", "maybe", "1"),
        ("t6", "2001-03-04", "0", "1"),
    ]
    assert to_sorted_tuples(repairs.find_recoverable_tracks(raw_df)) == [
        (1, "t1", "explicit,release_date,key", True),
        (2, "t2", "release_date,key", True),
        (3, "t3", "release_date", False),
        (4, "t4", "release_date", True),
        (5, "t5", "", False),
    ]


def test_header_layouts(spark):
    standard_header = "id,followers,genres,name,popularity"
    drifted_header = '"name",id,"record\nlabel",followers,genres'
    contents = (
        standard_header,
        standard_header + "\r\n1",
        drifted_header + "\n",
        "",
        None,
    )
    files_df = create_dataset_df(
        spark,
        "artist_files",
        [
            file(content) | {"arrived_at": at(-age)}
            for age, content in enumerate(contents)
        ],
    )
    assert to_sorted_tuples(drift.summarize_header_layouts(files_df, ARTIST)) == [
        (
            "artists",
            drifted_header,
            1,
            at(-2),
            at(-2),
            "popularity",
            "record\nlabel",
            True,
        ),
        ("artists", standard_header, 2, at(-1), at(0), "", "", False),
    ]
