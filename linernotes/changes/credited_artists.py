"""Keep the artist tables in sync with track credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import merge
from linernotes.concurrency import run_concurrently
from linernotes.operators.columns import union_all
from linernotes.operators.joins import broadcast_if_small, skew_semi_join
from linernotes.plans import staging
from linernotes.plans.catalogue import FILE_ORDER
from linernotes.schemas import ARTIST, ARTIST_GENRES, ARTISTS, TRACK_ARTISTS
from linernotes.scratch import checkpoint, checkpoint_with_count
from linernotes.sinks.store import Update
from linernotes.sinks.warehouse import CREDITED_AT_LOAD, Warehouse

_SYNCED_LINKS = "CreditedArtists/links"
_SYNCED_RECORDS = "CreditedArtists/records"


def merge_feeds(
    warehouse: Warehouse, track_feed: DataFrame, artist_feed: DataFrame
) -> None:
    """Merge raw messages from both feeds, leaving exactly the credited artists in the artist tables.

    The result does not depend on how messages are batched, and it is safe to retry after a partial failure.
    """
    _require_artist_records(warehouse)
    track_update, artist_update = run_concurrently(
        warehouse.spark,
        lambda: merge.build_track_update(warehouse, track_feed),
        lambda: merge.build_artist_update(warehouse, artist_feed),
    )
    warehouse.apply(track_update | artist_update)
    sync_artists(warehouse)


def sync_artists(warehouse: Warehouse) -> DataFrame:
    """Delete stored artists that no track credits, and insert newly credited ones from the artist records.

    Returns one row per changed id, with the `action` and the number of artist and genre rows affected.
    """
    _require_artist_records(warehouse)
    links = warehouse.keyed(TRACK_ARTISTS)
    records = warehouse.artist_records
    credited = links.rows().select("ArtistId", F.lit(True).alias("needed"))
    artist_refs = union_all(
        [
            credited,
            warehouse.rows(ARTISTS).select("ArtistId", F.lit(True).alias("stored")),
        ]
    )
    if (affected_ids := _changed_artist_ids(warehouse)) is not None:
        artist_refs = skew_semi_join(artist_refs, affected_ids, "ArtistId")
    flags = artist_refs.groupBy("ArtistId").agg(
        F.max("needed").alias("needed"), F.max("stored").alias("stored")
    )
    out_of_sync, count = checkpoint_with_count(
        flags.where("needed IS NULL OR stored IS NULL")
    )
    missing_ids, orphaned_ids = (
        broadcast_if_small(out_of_sync.where(flag), count)
        for flag in ("needed", "stored")
    )
    added = checkpoint(skew_semi_join(records.rows(), missing_ids, "ArtistId"))

    def count_rows(action: str, artists: DataFrame, genres: DataFrame) -> DataFrame:
        rows = union_all(
            [
                artists.select("ArtistId", "ArtistName"),
                genres.select("ArtistId", "GenreName"),
            ]
        )
        return rows.groupBy(
            F.col("ArtistId").alias("artist_id"), F.lit(action).alias("action")
        ).agg(
            F.count("ArtistName").alias("artist_rows"),
            F.count("GenreName").alias("genre_rows"),
        )

    removed = [
        skew_semi_join(warehouse.rows(table), orphaned_ids, "ArtistId")
        for table in (ARTISTS, ARTIST_GENRES)
    ]
    report = count_rows("remove", *removed).unionByName(
        count_rows("add", added, staging.link_rows(added, ARTIST_GENRES))
    )
    update = Update(
        marks={_SYNCED_LINKS: links.revision, _SYNCED_RECORDS: records.revision}
    )
    changed_ids, changed_count = checkpoint_with_count(
        out_of_sync.where("stored")
        .select("ArtistId")
        .union(added.select("ArtistId"))
        .distinct()
    )
    if changed_count:
        update |= merge.build_replace_update(
            warehouse, ARTIST, changed_ids, added, ["message_id", *FILE_ORDER]
        )
    warehouse.apply(update)
    return report


def _require_artist_records(warehouse: Warehouse) -> None:
    if warehouse.folders(ARTISTS.name) and not warehouse.folders(CREDITED_AT_LOAD):
        raise ValueError(
            "the artist records are missing; only a load of all four tables stores them"
        )


def _changed_artist_ids(warehouse: Warehouse) -> DataFrame | None:
    """Return artist ids whose record or credits may have changed since the last sync, or None if unknown."""
    links = warehouse.keyed(TRACK_ARTISTS)
    track_ids = links.changed_since(warehouse.mark(_SYNCED_LINKS, default=-1))
    artist_ids = warehouse.artist_records.changed_since(
        warehouse.mark(_SYNCED_RECORDS, default=-1)
    )
    if track_ids is None or artist_ids is None:
        return None
    old_and_new_credits = skew_semi_join(
        links.stored_rows(), track_ids.distinct(), "TrackId"
    ).select("ArtistId")
    return broadcast_if_small(
        *checkpoint_with_count(old_and_new_credits.union(artist_ids).distinct())
    )
