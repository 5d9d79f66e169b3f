"""End-to-end ingestion job that loads CSV files into four tables and three views."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linernotes.concurrency import run_concurrently
from linernotes.plans import strict
from linernotes.plans.catalogue import EXPORT_ORDER, FILE_ORDER
from linernotes.plans.export import Export
from linernotes.plans.load import LoadRun, validate_run_id
from linernotes.plans.staging import GENRE_READERS, MIN_DURATION_MS
from linernotes.schemas import ARTIST, TRACK
from linernotes.sinks.warehouse import Warehouse
from linernotes.sources.csv_exports import read_csv_export
from linernotes.sources.deliveries import Delivery

log = logging.getLogger(__name__)

ERROR_POLICIES = ("quarantine", "stop", "fail")


class BadRecordError(ValueError):
    """Raised when a record fails validation and `on_error` is `fail`."""


@dataclass(frozen=True)
class Options:
    """Options for an ingestion run.

    `on_error` controls how an invalid record is handled: `quarantine` quarantines it, `stop` loads only the rows before
    it in its dataset, and `fail` aborts with the warehouse unchanged. Setting `run_id` makes the run resumable.
    """

    min_duration_ms: int = MIN_DURATION_MS
    genres: str = "list"
    on_error: str = "quarantine"
    run_id: str | None = None

    def __post_init__(self) -> None:
        validate_run_id(self.run_id)
        if self.on_error not in ERROR_POLICIES:
            raise ValueError(f"on_error must be one of {ERROR_POLICIES}")
        if self.genres not in GENRE_READERS:
            raise ValueError(f"genres must be one of {tuple(GENRE_READERS)}")


@dataclass(frozen=True)
class IngestReport:
    """Record counts before validation, and any failures that stopped a strict run."""

    tracks: int
    distinct_artist_ids: int
    artists: int
    failures: list[strict.Failure]


def ingest_exports(
    tracks_path: str,
    artists_path: str,
    warehouse: Warehouse,
    options: Options = Options(),
) -> IngestReport:
    """Load track and artist exports, each a CSV file or a folder of part files. A corrupt file fails the job."""
    tracks, artists = run_concurrently(
        warehouse.spark,
        lambda: read_csv_export(warehouse.spark, tracks_path, TRACK.fields),
        lambda: read_csv_export(warehouse.spark, artists_path, ARTIST.fields),
    )
    return ingest(tracks, artists, warehouse, options)


def ingest_folders(
    tracks_dir: str,
    artists_dir: str,
    warehouse: Warehouse,
    options: Options = Options(),
) -> IngestReport:
    """Load two folders of delivered CSV files. Column order may vary by file, and corrupt files are quarantined."""
    tracks = Delivery.from_folder(warehouse.spark, tracks_dir, TRACK.fields)
    artists = Delivery.from_folder(warehouse.spark, artists_dir, ARTIST.fields)
    return ingest_deliveries(tracks, artists, warehouse, options)


def ingest_deliveries(
    tracks: Delivery,
    artists: Delivery,
    warehouse: Warehouse,
    options: Options = Options(),
) -> IngestReport:
    """Load records from the valid files and store a list of the corrupt ones."""
    return ingest(
        tracks.records,
        artists.records,
        warehouse,
        options,
        get_broken_files(tracks, artists),
    )


def get_broken_files(tracks: Delivery, artists: Delivery) -> DataFrame:
    return tracks.broken_files(TRACK.dataset).unionByName(
        artists.broken_files(ARTIST.dataset)
    )


def ingest(
    tracks: DataFrame,
    artists: DataFrame,
    warehouse: Warehouse,
    options: Options = Options(),
    broken_files: DataFrame | None = None,
) -> IngestReport:
    """Prepare the warehouse and run a full reload from the given raw records."""
    return reload(tracks, artists, warehouse.prepare(), options, broken_files)


def reload(
    tracks: DataFrame,
    artists: DataFrame,
    warehouse: Warehouse,
    options: Options = Options(),
    broken_files: DataFrame | None = None,
) -> IngestReport:
    """Overwrite the four tables from raw records, which must have a `record_no` column and may have a `file` column."""
    order_by = FILE_ORDER if "file" in tracks.columns else EXPORT_ORDER
    tracks = tracks.select(*order_by, *TRACK.fields)
    artists = artists.select(*order_by, *ARTIST.fields)
    # Stage tracks in place unless a strict load may truncate them or a previous attempt may have already written them.
    stage_in_place = options.on_error == "quarantine" and options.run_id is None
    export = Export(tracks, artists, order_by, options.min_duration_ms, options.genres)
    staged = export.stage(
        tracks_folder=warehouse.new_folder(TRACK.table.name) if stage_in_place else None
    )
    counts = staged.counts().first()
    log.info(
        "%d tracks pass the filters; they credit %d artist ids, which %d artist records have",
        *counts,
    )

    failures = (
        [] if options.on_error == "quarantine" else strict.find_first_failures(staged)
    )
    if failures and options.on_error == "fail":
        raise BadRecordError("; ".join(map(str, failures)))
    LoadRun(
        strict.truncate_at_failures(staged, failures),
        warehouse,
        run_id=options.run_id,
        broken_files=broken_files,
    ).finish()
    return IngestReport(*counts, failures)
