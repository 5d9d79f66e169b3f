"""Schemas of the raw inputs and the four stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass

# Header names of the two exports, in their usual order.
TRACK_FIELDS = (
    "id",
    "name",
    "popularity",
    "duration_ms",
    "explicit",
    "artists",
    "id_artists",
    "release_date",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
)
ARTIST_FIELDS = ("id", "followers", "genres", "name", "popularity")

ID_LENGTH = 22
FEATURE_TYPE = "decimal(18,10)"


@dataclass(frozen=True)
class StoredColumn:
    """A column of a stored table and its raw source field."""

    name: str
    type: str
    field: str | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A stored table's schema. The `key` column identifies a row's track or artist and is not unique."""

    name: str
    key: str
    columns: tuple[StoredColumn, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return self.ddl_of(self.names)

    def ddl_of(self, names: Sequence[str]) -> str:
        return ", ".join(f"`{name}` {self[name].type}" for name in names)

    def columns_of_type(self, *types: str) -> list[StoredColumn]:
        return [column for column in self.columns if column.type in types]

    def __getitem__(self, name: str) -> StoredColumn:
        return self.columns[self.names.index(name)]


class LinkTable(Table):
    """A bridge table with one row per list item: a surrogate key, the parent key and the item."""

    @property
    def row_id(self) -> str:
        return self.columns[0].name

    @property
    def item(self) -> StoredColumn:
        return self.columns[-1]


@dataclass(frozen=True)
class Entity:
    """A record type with its raw fields, main table and link table."""

    dataset: str
    fields: tuple[str, ...]
    table: Table
    links: LinkTable

    @property
    def key(self) -> str:
        return self.table.key


# Column names, types and length limits of the stored tables.
TRACKS = Table(
    "Tracks",
    key="TrackId",
    columns=(
        StoredColumn("TrackId", "string", "id", ID_LENGTH),
        StoredColumn("TrackName", "string", "name", 2000),
        StoredColumn("Popularity", "int", "popularity"),
        StoredColumn("DurationMS", "bigint", "duration_ms"),
        StoredColumn("Explicit", "int", "explicit"),
        StoredColumn("ReleaseYear", "smallint", "release_date"),
        StoredColumn("ReleaseMonth", "smallint", "release_date"),
        StoredColumn("ReleaseDay", "smallint", "release_date"),
        StoredColumn("Danceability", "string", "danceability", 50),
        StoredColumn("Energy", FEATURE_TYPE, "energy"),
        StoredColumn("Key", "int", "key"),
        StoredColumn("Loudness", FEATURE_TYPE, "loudness"),
        StoredColumn("Mode", "int", "mode"),
        StoredColumn("Speechiness", FEATURE_TYPE, "speechiness"),
        StoredColumn("Acousticness", FEATURE_TYPE, "acousticness"),
        StoredColumn("Instrumentalness", FEATURE_TYPE, "instrumentalness"),
        StoredColumn("Liveness", FEATURE_TYPE, "liveness"),
        StoredColumn("Valence", FEATURE_TYPE, "valence"),
        StoredColumn("Tempo", FEATURE_TYPE, "tempo"),
        StoredColumn("TimeSignature", "int", "time_signature"),
    ),
)
TRACK_ARTISTS = LinkTable(
    "TrackArtists",
    key="TrackId",
    columns=(
        StoredColumn("TrackArtistRelId", "bigint"),
        StoredColumn("TrackId", "string", "id", ID_LENGTH),
        StoredColumn("ArtistId", "string", "id_artists", ID_LENGTH),
    ),
)
ARTISTS = Table(
    "Artists",
    key="ArtistId",
    columns=(
        StoredColumn("ArtistId", "string", "id", ID_LENGTH),
        StoredColumn("ArtistName", "string", "name", 500),
        StoredColumn("Followers", "int", "followers"),
        StoredColumn("Popularity", "int", "popularity"),
    ),
)
ARTIST_GENRES = LinkTable(
    "ArtistGenres",
    key="ArtistId",
    columns=(
        StoredColumn("ArtistGenreRelId", "bigint"),
        StoredColumn("ArtistId", "string", "id", ID_LENGTH),
        StoredColumn("GenreName", "string", "genres", 255),
    ),
)
TABLES = (ARTISTS, ARTIST_GENRES, TRACKS, TRACK_ARTISTS)

TRACK = Entity("tracks", TRACK_FIELDS, TRACKS, TRACK_ARTISTS)
ARTIST = Entity("artists", ARTIST_FIELDS, ARTISTS, ARTIST_GENRES)
ENTITIES = (TRACK, ARTIST)

FEATURES = tuple(column.name for column in TRACKS.columns_of_type(FEATURE_TYPE))
FEATURE_FIELDS = tuple(column.field for column in TRACKS.columns_of_type(FEATURE_TYPE))
# Typical range of each feature: loudness in decibels, tempo in beats per minute, the others from 0 to 1.
FEATURE_RANGES = {name: (0, 1) for name in FEATURES} | {
    "Loudness": (-60, 10),
    "Tempo": (0, 300),
}
TRACK_INTEGER_FIELDS = tuple(
    column.field for column in TRACKS.columns_of_type("int", "bigint")
)
ARTIST_INTEGER_FIELDS = tuple(column.field for column in ARTISTS.columns_of_type("int"))
DATE_PARTS = ("ReleaseYear", "ReleaseMonth", "ReleaseDay")
# The only columns that are nullable in a relational database.
NULLABLE_COLUMNS = ("Popularity", "DurationMS", "Explicit", *DATE_PARTS, "Followers")


def string_schema_ddl(fields: tuple[str, ...]) -> str:
    """Return a DDL schema that declares all `fields` as strings."""
    return ", ".join(f"`{field}` string" for field in fields)
