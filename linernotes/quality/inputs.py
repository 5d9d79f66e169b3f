"""Data quality checks to run on raw input before a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count, total
from linernotes.functions.numbers import finite_or_null, leading_integer, leading_number
from linernotes.functions.text import cell
from linernotes.operators.columns import evaluate_once, create_small_df, union_all
from linernotes.operators.joins import skew_join
from linernotes.plans import staging
from linernotes.plans.export import Export
from linernotes.schemas import ARTIST, FEATURE_FIELDS, TRACK, Entity
from linernotes.scratch import checkpoint
from linernotes.sources.deliveries import EMPTY, Delivery, content_digest

UNCREDITED = "uncredited"
ONLY_DROPPED_TRACKS = "only_dropped_tracks"


def audit_files(files: DataFrame, entity: Entity) -> DataFrame:
    """Return each CSV file's parse status, record count and, for duplicates, the first file with the same content."""
    texts = files.select("file_id", content_digest().alias("digest"), "csv_text")
    statuses = checkpoint(Delivery.from_texts(texts, entity.fields).files)
    first_ids = (
        statuses.where(F.col("status") != EMPTY)
        .groupBy("digest")
        .agg(F.min("file_id").alias("first_id"))
    )
    return skew_join(statuses, first_ids, "digest", "left").select(
        F.lit(entity.dataset).alias("dataset"),
        "file_id",
        "status",
        "records",
        F.when(F.col("first_id") < F.col("file_id"), F.col("first_id")).alias(
            "copy_of"
        ),
    )


def profile_fields(records: DataFrame, entity: Entity) -> DataFrame:
    """Return each field's empty count, distinct count and max length, plus parse failures and range if numeric.

    Cells are grouped by value first, so each distinct value is parsed only once.
    """
    field_names = F.lit(list(entity.fields))
    cells = records.select(
        F.posexplode(F.array(*map(cell, entity.fields))).alias("position", "value")
    )
    value_counts = cells.groupBy("position", "value").agg(row_count().alias("cells"))
    placeholder_rows = records.sparkSession.range(
        len(entity.fields), numPartitions=1
    ).select(
        F.col("id").cast("int").alias("position"),
        F.lit("").alias("value"),
        F.lit(0).alias("cells"),
    )

    field = F.col("field")
    value = F.col("value")
    number = F.col("number")
    is_integer = field.isin(
        [column.field for column in entity.table.columns_of_type("int", "bigint")]
    )
    is_decimal = field.isin("danceability", *FEATURE_FIELDS)
    labelled = value_counts.unionByName(placeholder_rows).withColumn(
        "field", field_names[F.col("position")]
    )
    parsed = evaluate_once(
        labelled,
        number=F.when(is_integer, leading_integer(value, "double")).when(
            is_decimal, leading_number(value)
        ),
    )

    def count_cells_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("cells")))

    profile = parsed.groupBy("field").agg(
        count_cells_where(value == "").alias("empty_cells"),
        F.count_if(value != "").alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.when(
            is_integer | is_decimal, count_cells_where((value != "") & number.isNull())
        ).alias("unparsable"),
        F.min(finite_or_null(number)).alias("min_value"),
        F.max(finite_or_null(number)).alias("max_value"),
    )
    return profile.select(F.lit(entity.dataset).alias("dataset"), "*")


def reconcile(export: Export) -> DataFrame:
    """Count records and distinct ids by dataset and load outcome, covering every record in the export."""
    raw_id = cell("id").alias("raw_id")
    tracks = staging.stage_tracks(
        export.tracks.select("*", raw_id), export.min_duration_ms
    )

    credit_lists = export.tracks.select(
        staging.passes_filters(export.min_duration_ms).alias("kept"), "id_artists"
    )
    credits = credit_lists.select(
        "kept", F.explode_outer(staging.credited_artist_ids()).alias("raw_id")
    )
    credited_ids = credits.groupBy("raw_id").agg(F.bool_or("kept").alias("kept"))
    is_kept = F.col("kept")
    outcome = (
        F.when(is_kept.isNull(), UNCREDITED)
        .when(~is_kept, ONLY_DROPPED_TRACKS)
        .otherwise(F.col("outcome"))
    )
    artists = skew_join(
        staging.stage_artists(export.artists.select("*", raw_id)),
        credited_ids,
        "raw_id",
        "left",
    )

    artist_outcomes = (
        UNCREDITED,
        ONLY_DROPPED_TRACKS,
        staging.REJECTED,
        staging.STORED,
    )
    return _count_outcomes(tracks, TRACK, staging.OUTCOMES).unionByName(
        _count_outcomes(artists.withColumn("outcome", outcome), ARTIST, artist_outcomes)
    )


def _count_outcomes(
    records: DataFrame, entity: Entity, outcomes: tuple[str, ...]
) -> DataFrame:
    all_outcomes = create_small_df(
        records.sparkSession, [(outcome,) for outcome in outcomes], "outcome string"
    )
    return (
        union_all([records.select("outcome", "raw_id"), all_outcomes])
        .groupBy(F.lit(entity.dataset).alias("dataset"), "outcome")
        .agg(
            F.count("raw_id").alias("records"),
            F.count_distinct("raw_id").alias("distinct_ids"),
        )
    )
