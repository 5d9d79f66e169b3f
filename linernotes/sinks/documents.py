"""Export the catalogue as one nested JSON document per track, partitioned by release year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.columns import create_empty_df
from linernotes.operators.joins import skew_join
from linernotes.plans.catalogue import Catalogue
from linernotes.schemas import TRACKS
from linernotes.sinks.store import TableStore

DOCUMENTS = "TrackDocuments"
DOCUMENT_SCHEMA = f"{TRACKS.ddl}, artists array<struct<id string, name string, followers int, genres array<string>>>"


def build_track_documents(catalogue: Catalogue) -> DataFrame:
    """Build one document per current track, with its credited artists sorted by id. Unknown artists have only an id.

    Inputs are deduplicated before aggregation, so collected arrays are no larger than the document requires.
    """
    genres = catalogue.genres.groupBy("ArtistId").agg(
        F.sort_array(F.collect_list("GenreName")).alias("genres")
    )
    artists = catalogue.current_artists.join(genres, "ArtistId", "left").select(
        "ArtistId",
        F.col("ArtistName").alias("name"),
        F.col("Followers").alias("followers"),
        F.coalesce("genres", F.array()).alias("genres"),
    )
    artist = F.struct(F.col("ArtistId").alias("id"), "name", "followers", "genres")
    credited_artists = skew_join(catalogue.credits, artists, "ArtistId", "left")
    artists_by_track = credited_artists.groupBy("TrackId").agg(
        F.sort_array(F.collect_list(artist)).alias("artists")
    )
    documents = catalogue.current_tracks.join(artists_by_track, "TrackId", "left")
    return documents.select(
        *TRACKS.names, F.coalesce("artists", F.array()).alias("artists")
    )


def export_documents(documents: DataFrame, store: TableStore) -> str:
    """Write JSON Lines to a new folder, publish it in place of the previous export and return its path.

    Documents are much larger than their source rows, so they are written without another shuffle.
    Each task writes one file for every release year in its partition.
    """
    folder = store.new_folder(DOCUMENTS)
    documents.withColumn("release_year", F.col("ReleaseYear")).write.partitionBy(
        "release_year"
    ).json(folder)
    store.publish({DOCUMENTS: [folder]})
    return folder


def read_documents(store: TableStore) -> DataFrame:
    """Read the store's latest export. Filters on `release_year` use partition pruning."""
    schema = f"{DOCUMENT_SCHEMA}, release_year int"
    folders = store.folders(DOCUMENTS)
    return (
        store.spark.read.schema(schema).json(folders, mode="FAILFAST")
        if folders
        else create_empty_df(store.spark, schema)
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Flatten each document into one row with its artist ids, distinct genres and total followers."""
    genre_lists = F.array_compact("artists.genres")
    followers = F.aggregate(
        F.array_compact("artists.followers"),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return documents.select(
        F.col("TrackId").alias("track_id"),
        F.col("TrackName").alias("track_name"),
        "release_year",
        F.array_join("artists.id", "|").alias("artist_ids"),
        F.array_join(F.sort_array(F.array_distinct(F.flatten(genre_lists))), "|").alias(
            "genres"
        ),
        followers.alias("followers"),
    )
