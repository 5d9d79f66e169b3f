"""Parse and explode raw fields without filtering or validation, for exploring an export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.dates import extract_date_part
from linernotes.functions.lists import credit_items
from linernotes.functions.numbers import (
    danceability_label,
    finite_or_null,
    leading_integer,
    leading_number,
)
from linernotes.functions.text import cell
from linernotes.operators.columns import evaluate_once
from linernotes.plans.staging import GENRE_READERS, credited_artist_ids
from linernotes.schemas import (
    ARTIST_INTEGER_FIELDS,
    FEATURE_FIELDS,
    TRACK_INTEGER_FIELDS,
)


def parse_track_records(records: DataFrame) -> DataFrame:
    """Parse each track's integers and features (null if invalid or non-finite), danceability label and date part strings."""
    parsed = evaluate_once(
        records,
        integers=F.transform(
            F.array(*TRACK_INTEGER_FIELDS), lambda text: leading_integer(text)
        ),
        numbers=F.transform(F.array(*FEATURE_FIELDS, "danceability"), leading_number),
    )
    date_columns = ("release_year", "release_month", "release_day")
    return parsed.select(
        "record_no",
        *[
            F.col("integers")[index].alias(field)
            for index, field in enumerate(TRACK_INTEGER_FIELDS)
        ],
        *[
            finite_or_null(F.col("numbers")[index]).alias(field)
            for index, field in enumerate(FEATURE_FIELDS)
        ],
        danceability_label(F.element_at("numbers", -1)).alias("danceability"),
        *[
            extract_date_part(cell("release_date"), index).alias(name)
            for index, name in enumerate(date_columns)
        ],
    )


def parse_artist_records(records: DataFrame) -> DataFrame:
    """Parse each artist's id, name and two integer fields (0 if unparsable, null on bigint overflow)."""

    def parse_integer(text: Column) -> Column:
        return F.when(leading_integer(text, "double").isNull(), 0).otherwise(
            leading_integer(text)
        )

    integers = [
        parse_integer(F.col(field)).alias(field) for field in ARTIST_INTEGER_FIELDS
    ]
    return records.select(
        "record_no", cell("id").alias("id"), cell("name").alias("name"), *integers
    )


def explode_credits(records: DataFrame) -> DataFrame:
    """Explode each track's artist names and ids by position. `aligned` is true if both lists have the same length."""
    credit_lists = evaluate_once(
        records,
        artist_name=credit_items(cell("artists")),
        artist_id=credited_artist_ids(),
    )
    is_aligned = (F.size("artist_name") == F.size("artist_id")).alias("aligned")
    zipped = credit_lists.select(
        "record_no",
        is_aligned,
        F.arrays_zip("artist_name", "artist_id").alias("credits"),
    )
    exploded = zipped.select(
        "record_no",
        "aligned",
        F.posexplode_outer("credits").alias("position", "credit"),
    )
    return exploded.select(
        "record_no", (F.col("position") + 1).alias("item_no"), "credit.*", "aligned"
    )


def explode_genres(records: DataFrame, genre_reader: str, output_col: str) -> DataFrame:
    """Parse each artist's genres with the named reader and explode them into `output_col`, one row per position."""
    genre_items = F.posexplode_outer(GENRE_READERS[genre_reader](cell("genres"))).alias(
        "position", output_col
    )
    exploded = records.select(
        "record_no", cell("id").alias("artist_id"), genre_items
    ).where("position IS NOT NULL")
    return exploded.select(
        "record_no", (F.col("position") + 1).alias("item_no"), "artist_id", output_col
    )


def count_artist_mentions(credit_lists: DataFrame) -> DataFrame:
    """Count each artist id's total mentions and the number of credit lists that contain it."""
    # Explode each list together with a deduplicated copy to avoid a shuffle by record.
    combined = credit_lists.select(
        F.size("items").alias("length"),
        F.concat("items", F.array_distinct("items")).alias("items"),
    )
    is_mention = F.col("position") < F.col("length")
    return (
        combined.select(
            "length", F.posexplode_outer("items").alias("position", "artist_id")
        )
        .groupBy("artist_id")
        .agg(
            F.count_if(is_mention).alias("mentions"),
            F.count_if(~is_mention).alias("records"),
        )
    )
