"""Streaming jobs that clean incoming messages or files and append each to a table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.changes import messages
from linernotes.functions.aggregates import total
from linernotes.operators.joins import broadcast_if_small, skew_semi_join, skew_join
from linernotes.plans import staging
from linernotes.plans.catalogue import FILE_ORDER
from linernotes.plans.views import FOLLOWER_VIEW_COLUMNS
from linernotes.schemas import TRACK, TRACK_ARTISTS, TRACKS
from linernotes.scratch import checkpoint, scratch_table
from linernotes.sinks.store import TableStore, Update
from linernotes.sinks.warehouse import BROKEN_FILES, QUARANTINE
from linernotes.sources.deliveries import Delivery, content_digest
from linernotes.streaming.runner import StreamJob, first_seen

TRACK_VERSIONS = "TrackVersions"
DELIVERED_TRACKS = "DeliveredTracks"
ENRICHED_TRACKS = "EnrichedTracks"

_OUTPUT_COLUMNS = ("TrackId", *FOLLOWER_VIEW_COLUMNS)


def track_versions_job(feed: DataFrame, store: TableStore) -> StreamJob:
    """Create a job that appends every valid version of each track and quarantines invalid messages."""

    def build_update(batch: DataFrame) -> Update:
        new_messages, seen_update = first_seen(batch, store, f"{TRACK_VERSIONS}Seen")
        versions = new_messages.where(staging.is_stored()).select(
            *messages.VERSION_COLUMNS, *TRACKS.names
        )
        quarantined = staging.quarantine_rows(
            new_messages, TRACK, ["message_id"]
        ).where(F.col("target") == TRACKS.name)
        return seen_update | Update(
            append={TRACK_VERSIONS: versions, QUARANTINE: quarantined}
        )

    return StreamJob(
        "track_versions",
        staging.stage_tracks(feed.where(~F.col("is_deleted"))),
        store,
        build_update,
    )


def track_versions(store: TableStore) -> DataFrame:
    return store.read(
        TRACK_VERSIONS, f"message_id bigint, changed_at timestamp, {TRACKS.ddl}"
    )


def deliveries_job(files: DataFrame, store: TableStore) -> StreamJob:
    """Create a job that appends valid tracks from a stream of `file` and `csv_text`, deduplicating files by content."""

    def build_update(batch: DataFrame) -> Update:
        # Deduplicate by digest so that file contents can be parsed without being shuffled.
        new_files, seen_update = first_seen(
            batch.select("file", "digest"), store, f"{DELIVERED_TRACKS}Seen", "digest"
        )
        texts = checkpoint(
            skew_semi_join(
                batch,
                broadcast_if_small(new_files, new_files.count()),
                "file",
                "digest",
            ).drop("digest")
        )
        return seen_update | build_append_update(
            Delivery.from_texts(texts, TRACK.fields)
        )

    hashed_files = files.select("file", "csv_text", content_digest().alias("digest"))
    return StreamJob("deliveries", hashed_files, store, build_update)


def build_append_update(delivery: Delivery) -> Update:
    """Build the update that appends a delivery's valid tracks, quarantined rows and invalid files."""
    staged = checkpoint(staging.stage_tracks(delivery.records))
    rows_by_table = {
        DELIVERED_TRACKS: staged.where(staging.is_stored()).select(
            *FILE_ORDER, *TRACKS.names
        ),
        QUARANTINE: staging.quarantine_rows(staged, TRACK, FILE_ORDER).where(
            F.col("target") == TRACKS.name
        ),
        BROKEN_FILES: delivery.broken_files(TRACK.dataset),
    }
    return Update(append=rows_by_table)


def read_delivered_tracks(store: TableStore) -> DataFrame:
    return store.read(DELIVERED_TRACKS, TRACKS.ddl)


def enriched_tracks_job(
    feed: DataFrame, artists: DataFrame, store: TableStore
) -> StreamJob:
    """Create a job that appends each valid track message with its artists' total followers and unknown credit count.

    `artists` is read once, when the job is created.
    """
    artist_totals = scratch_table(
        artists.groupBy("ArtistId").agg(F.sum("Followers").alias("Followers"))
    )

    def build_update(batch: DataFrame) -> Update:
        new_messages, seen_update = first_seen(batch, store, f"{ENRICHED_TRACKS}Seen")
        credits = skew_join(
            staging.link_rows(new_messages, TRACK_ARTISTS, "message_id"),
            artist_totals,
            "ArtistId",
            "left",
        )
        message_totals = credits.groupBy("message_id").agg(
            total("Followers").alias("Followers"),
            F.count_if(F.isnull("Followers")).alias("unknown_credits"),
        )
        enriched = (
            new_messages.drop("items")
            .join(message_totals, "message_id", "left")
            .fillna(0, ["Followers", "unknown_credits"])
        )
        return seen_update | Update(append={ENRICHED_TRACKS: enriched})

    tracks = (
        staging.stage_tracks(feed)
        .where(messages.is_upsert())
        .select("message_id", *_OUTPUT_COLUMNS, "items")
    )
    return StreamJob("enriched_tracks", tracks, store, build_update)


def enriched_tracks(store: TableStore) -> DataFrame:
    return store.read(
        ENRICHED_TRACKS,
        f"message_id bigint, {TRACKS.ddl_of(_OUTPUT_COLUMNS)}, Followers bigint, unknown_credits bigint",
    )
