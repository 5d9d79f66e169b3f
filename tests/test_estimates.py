"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linernotes.reports import estimates, queries
from linernotes.schemas import FEATURES
from tests.compare import get_reference_rows, to_sorted_tuples


def test_artists_per_period_are_within_five_percent(spark, sample_dir):
    year_by_track = {
        row["TrackId"]: row["ReleaseYear"]
        for row in get_reference_rows(sample_dir, "latest_tracks")
    }
    artists_by_period = defaultdict(list)
    for credit in get_reference_rows(sample_dir, "credits"):
        year = year_by_track[credit["TrackId"]]
        for period in (("year", year), ("decade", year // 10 * 10), ("all", 0)):
            artists_by_period[period].append(credit["ArtistId"])

    rows = to_sorted_tuples(queries.approx_artists_per_period(spark, sample_dir))
    assert [row[:2] for row in rows] == sorted(artists_by_period)
    for level, period, approx_count, credit_count in rows:
        exact_count = len(set(artists_by_period[level, period]))
        assert credit_count == len(artists_by_period[level, period]) and abs(
            approx_count - exact_count
        ) <= max(2, 0.05 * exact_count)


def test_quantiles_are_within_one_percentile(spark, sample_dir):
    tracks_by_decade = defaultdict(list)
    for row in get_reference_rows(sample_dir, "latest_tracks"):
        tracks_by_decade[row["ReleaseYear"] // 10 * 10].append(row)

    rows = to_sorted_tuples(queries.approx_feature_quantiles(spark, sample_dir))
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == len(tracks_by_decade) * len(FEATURES) * 5
    )
    for decade, feature, percentile, value, track_count in rows:
        values = sorted(row[feature] for row in tracks_by_decade[decade])
        low, high = (
            values[(track_count * bound - 1) // 100]
            for bound in (percentile - 1, percentile + 1)
        )
        assert track_count == len(values) and low <= value <= high


def assert_finds_heavy_hitters(result, counts):
    total = counts.total()
    reported = {row[0]: row[1:] for row in to_sorted_tuples(result)}
    assert {
        artist for artist, count in counts.items() if count >= total / 1000
    } <= reported.keys()
    for artist, (estimate, reported_total) in reported.items():
        assert (
            reported_total == total
            and counts[artist] >= total / 2000
            and abs(estimate - counts[artist]) <= total / 2000
        )


def test_most_credited_artists(spark, sample_dir):
    counts = Counter(
        row["ArtistId"]
        for row in get_reference_rows(sample_dir, "stored_track_artists")
        if row["ArtistId"]
    )
    assert_finds_heavy_hitters(
        queries.approx_most_credited_artists(spark, sample_dir), counts
    )


def test_most_credited_artists_when_cardinality_exceeds_sketch_capacity(spark):
    artist_id_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('rare', id) ELSE string(int(sqrt(id) / 1.5)) END"
    credits = spark.range(900_000).select(F.expr(artist_id_expr).alias("ArtistId"))
    counts = Counter(credits.toArrow()["ArtistId"].to_pylist())
    assert_finds_heavy_hitters(estimates.most_credited_artists(credits), counts)
