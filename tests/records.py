"""Test data builders for raw records, messages and files. All names and IDs in the tests are synthetic."""

import csv
import io
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linernotes.sources.datasets import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def track(track_id, *artist_ids, **cells):
    """Build a raw track record with valid defaults, applying any field overrides in `cells`."""
    return {
        "id": track_id,
        "name": f"Song {track_id}",
        "popularity": "50",
        "duration_ms": "200000",
        "explicit": "0",
        "artists": str([f"Act {artist_id}" for artist_id in artist_ids]),
        "id_artists": str(list(artist_ids)),
        "release_date": "2001-03-04",
        "danceability": "0.55",
        "energy": "0.5",
        "key": "1",
        "loudness": "-5.5",
        "mode": "1",
        "speechiness": "0.1",
        "acousticness": "0.2",
        "instrumentalness": "0",
        "liveness": "0.3",
        "valence": "0.4",
        "tempo": "120.5",
        "time_signature": "4",
    } | cells


def artist(artist_id, *genres, **cells):
    defaults = {
        "followers": "100.0",
        "genres": str(list(genres)),
        "name": f"Act {artist_id}",
        "popularity": "10",
    }
    return {"id": artist_id} | defaults | cells


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_feed_message(message_id, minutes, record, deleted=False, lag=1):
    """Build a feed message with an event time `minutes` after START_TIME and an arrival time `lag` minutes later."""
    envelope = {
        "message_id": message_id,
        "changed_at": at(minutes),
        "arrived_at": at(minutes + lag),
    }
    return envelope | {"is_deleted": deleted} | record


def csv_text(records, fields=None, line_terminator="\n"):
    fields = fields or list(records[0])
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, fields, lineterminator=line_terminator, extrasaction="ignore"
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def file(text, name="part.csv"):
    return {"file_name": name, "arrived_at": START_TIME, "csv_text": text}


def create_arrow_table(name, rows, first_number=1):
    """Build an Arrow table for the named dataset, filling in missing record or file numbers by row position."""
    columns = [column.replace("`", "").split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    numbered_rows = [
        {schema.names[0]: number} | row for number, row in enumerate(rows, first_number)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def create_dataset_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_datasets(output_dir, on_top_of=None, **datasets):
    """Write each dataset as Parquet and return `output_dir`. Include the rows from directory `on_top_of`, if given."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = create_arrow_table(
            name, datasets.get(name, []), first_number=10**12 if on_top_of else 1
        )
        if on_top_of:
            table = pa.concat_tables(
                [table, pq.read_table(f"{on_top_of}/{name}.parquet").cast(table.schema)]
            )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
