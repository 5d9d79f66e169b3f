"""Merge feed messages into the stored tables without reloading the export or rewriting unchanged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.functions.aggregates import row_count
from linernotes.operators.columns import union_all
from linernotes.operators.joins import broadcast_if_small, skew_semi_join, lacking
from linernotes.operators.ordering import add_row_numbers
from linernotes.plans import staging
from linernotes.schemas import ARTIST, ARTISTS, TABLES, TRACK, Entity, Table
from linernotes.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from linernotes.sinks.store import Update
from linernotes.sinks.warehouse import QUARANTINE, Warehouse, applied_messages_table


def build_track_update(
    warehouse: Warehouse, feed: DataFrame, tables: Sequence[Table] = TABLES
) -> Update:
    """Build the update that merges raw track messages into Tracks and TrackArtists, limited to those in `tables`.

    The latest applicable message for an id deletes all of its rows and inserts the new record, if any. Invalid
    messages are quarantined. The warehouse tracks applied messages, so duplicate and stale messages are no-ops. Pass
    the result to `warehouse.apply`.
    """
    unapplied, log_update = _prepare_unapplied_messages(
        warehouse, TRACK, staging.stage_tracks(feed)
    )
    if unapplied is None:
        return log_update
    return log_update | build_replace_update(
        warehouse,
        TRACK,
        unapplied,
        unapplied.where(messages.is_upsert()),
        ["message_id"],
        tables,
    )


def build_artist_update(
    warehouse: Warehouse,
    feed: DataFrame,
    credited_ids: DataFrame | None = None,
    tables: Sequence[Table] = TABLES,
) -> Update:
    """Build the update that merges raw artist messages into Artists and ArtistGenres, like `build_track_update`.

    These tables change only for `credited_ids`, which defaults to the ids credited at the last load or currently in
    Artists. All messages are still merged into the warehouse's artist records, so `credited_artists` can add an artist
    once a track credits it, whether the record or the credit arrives first.
    """
    unapplied, log_update = _prepare_unapplied_messages(
        warehouse, ARTIST, staging.stage_artists(feed)
    )
    if unapplied is None:
        return log_update
    if credited_ids is None:
        known_ids = union_all(
            [warehouse.credited_at_load(), warehouse.rows(ARTISTS).select("ArtistId")]
        )
        credited_ids = skew_semi_join(
            known_ids, broadcast_if_small(unapplied, unapplied.count()), "ArtistId"
        ).distinct()
    records = unapplied.where(messages.is_upsert()).select(
        "message_id", *ARTISTS.names, "items"
    )
    credited = checkpoint(skew_semi_join(unapplied, credited_ids, "ArtistId"))
    table_update = build_replace_update(
        warehouse,
        ARTIST,
        credited,
        credited.where(messages.is_upsert()),
        ["message_id"],
        tables,
    )
    return (
        log_update
        | warehouse.artist_records.replacing(unapplied, records)
        | table_update
    )


def build_replace_update(
    warehouse: Warehouse,
    entity: Entity,
    removed_keys: DataFrame,
    new_records: DataFrame,
    order_by: Sequence[str],
    tables: Sequence[Table] = TABLES,
) -> Update:
    """Build an update that deletes `removed_keys` and inserts staged records, identified and ordered by `order_by`.

    Remaining links keep their ids. New link ids continue from the highest ever assigned, so ids are never reused.
    """
    table, links = entity.table, entity.links
    update = Update()
    if table in tables:
        update |= warehouse.keyed(table).replacing(
            removed_keys, new_records.select(*order_by, *table.names)
        )
    if links in tables:
        items = staging.link_rows(new_records, links, *order_by)
        numbered, last_id = add_row_numbers(
            items,
            [*order_by, "item_no"],
            links.row_id,
            after=warehouse.mark(links.row_id),
        )
        update |= warehouse.keyed(links).replacing(removed_keys, numbered) | Update(
            marks={links.row_id: last_id}
        )
    return update


def _prepare_unapplied_messages(
    warehouse: Warehouse, entity: Entity, staged: DataFrame
) -> tuple[DataFrame | None, Update]:
    """Return the latest unapplied messages (or None), and an update that logs them and quarantines invalid ones."""
    is_invalid = F.col("flawed") & ~F.col("is_deleted")
    staged, metrics = checkpoint_with_metrics(
        staged, messages=row_count(), faulty=F.count_if(is_invalid)
    )
    incoming = staged.drop("flawed", "record")
    applied = warehouse.applied_messages(entity)
    unapplied, count = checkpoint_with_count(
        messages.get_unapplied_messages(
            incoming, metrics["messages"], applied, entity.key
        )
    )
    quarantine_update = _build_quarantine_update(
        warehouse, entity, staged.where(is_invalid), metrics["faulty"]
    )
    if count == 0:
        return None, quarantine_update
    return unapplied, quarantine_update | Update(
        append={
            applied_messages_table(entity): unapplied.select(
                entity.key, *messages.VERSION_COLUMNS
            )
        }
    )


def _build_quarantine_update(
    warehouse: Warehouse, entity: Entity, invalid: DataFrame, count: int
) -> Update:
    """Build an update that appends invalid messages not yet quarantined. `count` is the row count of `invalid`."""
    if count == 0:
        return Update()
    existing = warehouse.quarantine().where(F.col("message_id").isNotNull())
    existing = skew_semi_join(
        existing,
        broadcast_if_small(invalid.select("message_id").distinct(), count),
        "message_id",
    )
    error_rows = staging.quarantine_rows(invalid, entity, ["message_id"]).distinct()
    return Update(
        append={QUARANTINE: lacking(error_rows, existing, "target", "message_id")}
    )
