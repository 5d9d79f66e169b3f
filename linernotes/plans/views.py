"""The three analytical views. Each is a single SQL query, used both as a catalog view and directly on DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.joins import skew_join_condition, tiled_join
from linernotes.plans.catalogue import Catalogue
from linernotes.schemas import ARTISTS, TRACK_ARTISTS, TRACKS, Table


@dataclass(frozen=True)
class View:
    """A named SQL query. Placeholders such as `{Tracks}` refer to its source `tables`."""

    name: str
    key: str
    tables: tuple[Table, ...]
    query: str

    def over(self, *dfs: DataFrame) -> DataFrame:
        """Run the query on the given DataFrames, one per source table in `tables` order."""
        dfs_by_table = {
            table.name: df for table, df in zip(self.tables, dfs, strict=True)
        }
        return dfs[0].sparkSession.sql(self.query, **dfs_by_table)

    def of(self, catalogue: Catalogue) -> DataFrame:
        return self.over(*[catalogue[table] for table in self.tables])

    def in_database(self, database: str) -> str:
        return self.query.format(
            **{table.name: f"{database}.{table.name}" for table in self.tables}
        )


# The Tracks columns, besides the id, selected by the followers view and the denormalized table.
FOLLOWER_VIEW_COLUMNS = ("TrackName", "Popularity", "Energy", "Danceability")
DETAIL_COLUMNS = ("TrackName", "Popularity", "ReleaseYear")

# Every track with the total followers of its artists. Duplicate tracks, credits and artists all add to the total.
# Pre-aggregating each table and multiplying gives that total without a many-to-many join on the duplicates.
TRACK_FOLLOWERS = View(
    "vw_TakeTrack",
    key="TrackId",
    tables=(TRACKS, TRACK_ARTISTS, ARTISTS),
    query=f"""
        WITH artist_totals AS (
            SELECT ArtistId, sum(Followers) AS Followers FROM {{Artists}} GROUP BY ArtistId
        ),
        track_totals AS (
            SELECT link.TrackId, sum(artist.Followers) AS Followers
            FROM {{TrackArtists}} link JOIN artist_totals artist ON {skew_join_condition("link", "artist", "ArtistId")}
            GROUP BY link.TrackId
        ),
        variants AS (
            SELECT TrackId, {", ".join(FOLLOWER_VIEW_COLUMNS)}, count(*) AS copies FROM {{Tracks}} GROUP BY ALL
        )
        SELECT track.TrackId, {", ".join(FOLLOWER_VIEW_COLUMNS)}, copies * coalesce(summed.Followers, 0) AS Followers
        FROM variants track LEFT JOIN track_totals summed ON {skew_join_condition("track", "summed", "TrackId")}
    """,
)

# The distinct tracks that credit at least one artist with followers.
FOLLOWED_TRACKS = View(
    "vw_FollowedTrack",
    key="TrackId",
    tables=(TRACKS, TRACK_ARTISTS, ARTISTS),
    query=f"""
        WITH followed_artists AS (
            SELECT DISTINCT ArtistId FROM {{Artists}} WHERE Followers > 0
        ),
        followed_ids AS (
            SELECT DISTINCT TrackId
            FROM {{TrackArtists}} link
            LEFT SEMI JOIN followed_artists artist ON {skew_join_condition("link", "artist", "ArtistId")}
        )
        SELECT DISTINCT {", ".join(f"`{name}`" for name in TRACKS.names)}
        FROM {{Tracks}} track LEFT SEMI JOIN followed_ids followed ON {skew_join_condition("track", "followed", "TrackId")}
    """,
)

# The highest-energy track per release year, newest year first. Ties are broken by the smallest id, then name.
ANNUAL_ENERGISING_TRACK = View(
    "vw_AnnualEnergisingTrack",
    key="ReleaseYear",
    tables=(TRACKS,),
    query="""
        SELECT min(struct(-Energy AS calm, TrackId, TrackName)).TrackName AS TrackName,
               ReleaseYear,
               max(Energy) AS Energy
        FROM {Tracks}
        GROUP BY ReleaseYear
        ORDER BY ReleaseYear DESC NULLS FIRST
    """,
)

VIEWS = (TRACK_FOLLOWERS, FOLLOWED_TRACKS, ANNUAL_ENERGISING_TRACK)


def track_artist_details(catalogue: Catalogue, how: str = "left") -> DataFrame:
    """Join tracks, links and artists into the denormalized table behind the views. Duplicate keys fan out.

    Unknown artists are always kept. Tracks without links are kept by a `left` join and dropped by an `inner` join.
    """

    def select_with_lineage(
        df: DataFrame, lineage_col: str, *columns: str
    ) -> DataFrame:
        return df.select(*columns, F.struct(*catalogue.order).alias(lineage_col))

    tracks = select_with_lineage(
        catalogue.tracks, "track_origin", "TrackId", *DETAIL_COLUMNS
    )
    links = select_with_lineage(
        catalogue.track_artists, "link_origin", "TrackId", "ArtistId", "item_no"
    )
    artists = select_with_lineage(
        catalogue.artists, "artist_origin", "ArtistId", "ArtistName", "Followers"
    )
    details = tiled_join(
        tracks, tiled_join(links, artists, "ArtistId", "left"), "TrackId", how
    )
    has_followers = F.coalesce(F.col("Followers") > 0, F.lit(False)).alias("followed")
    return details.select(
        "TrackId", *DETAIL_COLUMNS, "ArtistId", "ArtistName", "Followers", has_followers
    )
