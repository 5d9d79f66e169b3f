from linernotes.models.collaborators import generate_candidates
from linernotes.network.collaborations import multi_artist_credits
from linernotes.network.graph import Partners
from linernotes.operators.graphs import symmetrize_edges
from linernotes.plans.export import Export
from tests.cluster import count_shuffled_rows
from tests.compare import to_sorted_tuples
from tests.records import create_dataset_df, track


def test_credits_exclude_solo_tracks_but_include_duet_split_across_records(spark):
    tracks = [
        track("duet", "a"),
        track("duet", "b", release_date="2021"),
        *[track(str(i), "a") for i in range(50)],
    ]
    export = Export(
        create_dataset_df(spark, "raw_tracks", tracks),
        create_dataset_df(spark, "raw_artists", []),
    )
    credits = multi_artist_credits(export.catalogue("ReleaseYear", all_artists=True))
    assert to_sorted_tuples(credits) == [("duet", "a", 2021), ("duet", "b", 2021)]


def test_candidate_generation_does_not_shuffle_one_row_per_candidate(spark):
    partners = Partners(
        symmetrize_edges(spark.range(1, 201).selectExpr("0L AS node", "id AS partner")),
        None,
    )
    candidates = generate_candidates(
        partners, partners.counts().toDF("node", "degree"), 201, 30
    )
    rows = candidates.collect()
    candidates_via_hub = [
        row.partner for row in rows if row.node == 200 and row.worth == 1 / 200
    ]
    assert sorted(candidates_via_hub) == list(range(1, 33))
    assert count_shuffled_rows(candidates, "divisor") < len(rows) / 4
