"""Materialized followers view with incremental refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.columns import create_empty_df, union_all
from linernotes.operators.joins import skew_semi_join
from linernotes.operators.sieve import matching, bloom_prefilter
from linernotes.plans.views import TRACK_FOLLOWERS
from linernotes.schemas import TRACK_ARTISTS
from linernotes.scratch import checkpoint, checkpoint_with_count
from linernotes.sinks.store import Update
from linernotes.sinks.warehouse import Warehouse


def rebuild(warehouse: Warehouse) -> None:
    """Recompute and store the full view."""
    overwrite = warehouse.track_followers.replacing_all(
        TRACK_FOLLOWERS.of(warehouse.catalogue())
    )
    warehouse.apply(overwrite | Update(marks=_source_revisions(warehouse)))


def read(warehouse: Warehouse) -> DataFrame:
    """Read the view as of the last refresh."""
    return warehouse.track_followers.rows()


def refresh(warehouse: Warehouse) -> DataFrame:
    """Recompute the tracks that changed since the last refresh, directly or through an artist.

    Falls back to a full rebuild after a load, or when a source table's change history is no longer available. Returns
    the diff: the changed view rows, each with an `action` of removed or added.
    """
    revisions = _source_revisions(warehouse)
    before = read(warehouse)
    last_synced = [warehouse.mark(name, default=-1) for name in revisions]
    if last_synced == list(revisions.values()):
        return create_empty_df(
            warehouse.spark, f"action string, {warehouse.track_followers.schema}"
        )

    changed = [
        warehouse.keyed(table).changed_since(since)
        for table, since in zip(TRACK_FOLLOWERS.tables, last_synced)
    ]
    if any(keys is None for keys in changed):
        rebuild(warehouse)
        return _diff_rows(before, read(warehouse))

    *changed_tracks, changed_artists = changed
    artist_tracks = skew_semi_join(
        warehouse.rows(TRACK_ARTISTS), changed_artists.distinct(), "ArtistId"
    ).select("TrackId")
    affected_ids, count = checkpoint_with_count(
        union_all([*changed_tracks, artist_tracks]).distinct()
    )
    catalogue = warehouse.catalogue()
    tracks, stale = (
        matching(df, affected_ids, count, "TrackId")
        for df in (catalogue.tracks, before)
    )
    # The view ignores links of other tracks, so no shuffle is needed to remove Bloom filter false positives.
    links = bloom_prefilter(catalogue.track_artists, affected_ids, count, "TrackId")
    recomputed = checkpoint(TRACK_FOLLOWERS.over(tracks, links, catalogue.artists))
    warehouse.apply(
        warehouse.track_followers.replacing(affected_ids, recomputed)
        | Update(marks=revisions)
    )
    return _diff_rows(stale, recomputed)


def _source_revisions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current revision of each source table, keyed by the name of the view's high-water mark for it."""
    view_name = warehouse.track_followers.name
    return {
        f"{view_name}/{table.name}": warehouse.keyed(table).revision
        for table in TRACK_FOLLOWERS.tables
    }


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    signed = after.withColumn("sign", F.lit(1)).union(
        before.withColumn("sign", F.lit(-1))
    )
    diff = (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
    return diff.select(
        F.when(F.col("sign") > 0, "added").otherwise("removed").alias("action"),
        *before.columns,
    )
