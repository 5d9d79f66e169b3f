"""The four catalogue tables and the deduplicated DataFrames derived from them for analysis."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import get_latest_per_key
from linernotes.schemas import ARTIST_GENRES, ARTISTS, TRACK_ARTISTS, TRACKS, Table

# Columns that identify and order records in an export and in delivered files, respectively.
EXPORT_ORDER = ("record_no",)
FILE_ORDER = ("file", "record_no")


@dataclass(frozen=True)
class Catalogue:
    """The four catalogue tables, including duplicates. Each row also has the `order` columns of its source record."""

    tracks: DataFrame
    track_artists: DataFrame
    artists: DataFrame
    artist_genres: DataFrame
    order: tuple[str, ...] = EXPORT_ORDER

    def __getitem__(self, table: Table) -> DataFrame:
        return {
            TRACKS: self.tracks,
            TRACK_ARTISTS: self.track_artists,
            ARTISTS: self.artists,
            ARTIST_GENRES: self.artist_genres,
        }[table]

    @cached_property
    def current_tracks(self) -> DataFrame:
        """The latest record for each TrackId."""
        return get_latest_per_key(self.tracks, "TrackId", self.order)

    @cached_property
    def current_artists(self) -> DataFrame:
        """The latest record for each ArtistId."""
        return get_latest_per_key(self.artists, "ArtistId", self.order)

    @cached_property
    def credits(self) -> DataFrame:
        return distinct_credits(self.track_artists)

    @cached_property
    def genres(self) -> DataFrame:
        """The distinct (ArtistId, GenreName) pairs."""
        return self.artist_genres.select("ArtistId", "GenreName").distinct()

    def credited_tracks(self, *columns: str) -> DataFrame:
        """Join each credit to the given columns of its latest track record."""
        return skew_join(
            self.credits, self.current_tracks.select("TrackId", *columns), "TrackId"
        )


def distinct_credits(track_artists: DataFrame) -> DataFrame:
    """Return distinct (TrackId, ArtistId) pairs where both ids are non-empty. The artist need not exist in Artists."""
    non_empty = track_artists.where(
        (F.col("TrackId") != "") & (F.col("ArtistId") != "")
    )
    return non_empty.select("TrackId", "ArtistId").distinct()
