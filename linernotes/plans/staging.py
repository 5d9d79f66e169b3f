"""Parse, filter and validate raw records from exports, delivered files and feed messages.

A staged row keeps the input columns that are not raw fields, and adds:

- the columns of Tracks or Artists;
- `outcome`: unnamed, too_short, rejected or stored;
- `items`: its credited artist ids or its genres;
- `flawed`: whether the record passes the filters, but it or one of its items fails validation;
- `record`: the raw field values, set only when `flawed` is true.

Staging never shuffles, and Spark prunes the table columns that the caller does not use.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.lists import credit_items, genre_items, genre_tokens
from linernotes.functions.numbers import (
    danceability_label,
    leading_integer,
    leading_number,
)
from linernotes.functions.text import cell
from linernotes.operators import validation
from linernotes.operators.columns import evaluate_once
from linernotes.operators.validation import ColumnRule, exceeds_length
from linernotes.schemas import (
    ARTIST,
    ARTISTS,
    DATE_PARTS,
    FEATURES,
    TRACK,
    TRACKS,
    Entity,
    LinkTable,
)

MIN_DURATION_MS = 60_000

UNNAMED = "unnamed"
TOO_SHORT = "too_short"
REJECTED = "rejected"
STORED = "stored"
OUTCOMES = (UNNAMED, TOO_SHORT, REJECTED, STORED)

# Parsing modes for the genres field: as a quoted list where possible, or always as space-separated tokens.
GENRE_READERS = {"list": genre_items, "tokens": genre_tokens}


def is_named() -> Column:
    """Check that a raw track has a non-empty name. Whitespace-only names pass."""
    return F.col("name").isNotNull() & (F.col("name") != "")


def is_long_enough(min_duration_ms: int = MIN_DURATION_MS) -> Column:
    """Check that a raw track meets the minimum duration. Unparsable durations pass and are left to validation."""
    return F.coalesce(
        leading_integer(F.col("duration_ms"), "double") >= min_duration_ms, F.lit(True)
    )


def passes_filters(min_duration_ms: int = MIN_DURATION_MS) -> Column:
    """Check that a raw track passes the name and duration filters, regardless of whether it is valid."""
    return is_named() & is_long_enough(min_duration_ms)


def is_stored() -> Column:
    """Check that a staged row passed both the filters and validation."""
    return F.col("outcome") == STORED


def track_id() -> Column:
    """Return a raw track's id as it is stored, with trailing spaces trimmed."""
    return F.rtrim(cell("id"))


def credited_artist_ids() -> Column:
    """Return the artist ids credited on a raw track, including empty and overlong ones."""
    return credit_items(cell("id_artists"))


def stage_tracks(
    raw_df: DataFrame, min_duration_ms: int = MIN_DURATION_MS
) -> DataFrame:
    """Return one staged row per raw track record."""
    return _track_staging(min_duration_ms).apply(raw_df)


def stage_artists(raw_df: DataFrame, genres: str = "list") -> DataFrame:
    """Return one staged row per raw artist record, credited or not."""
    return _artist_staging(genres).apply(raw_df)


def stage_valid_tracks(raw_df: DataFrame) -> DataFrame:
    """Stage raw track records and keep those that pass the filters and validation."""
    return stage_tracks(raw_df.where(is_named())).where(is_stored())


def link_rows(
    parent_df: DataFrame, table: LinkTable, *passthrough_cols: str
) -> DataFrame:
    """Return one link table row per valid list item, with a 1-based `item_no` and the `passthrough_cols`."""
    item = table.item
    # Unlike `posexplode`, `posexplode_outer` does not make Spark re-evaluate the array to check whether it is empty.
    exploded = parent_df.select(
        *passthrough_cols,
        table.key,
        F.posexplode_outer("items").alias("item_no", item.name),
    )
    return exploded.where(
        ~exceeds_length(F.col(item.name), item.max_length)
    ).withColumn("item_no", F.col("item_no") + 1)


def quarantine_rows(
    staged_df: DataFrame, entity: Entity, lineage_cols: Sequence[str]
) -> DataFrame:
    """Return one row per validation error, with the `lineage_cols` identifying its record and the record as JSON."""
    invalid_df = staged_df.where("flawed").select(
        *lineage_cols, "outcome", "items", "record", "record.*"
    )
    errors_df = evaluate_once(invalid_df, lenient=_lenient_values(entity)).withColumn(
        "faults", _validation_errors(entity)
    )
    return errors_df.select(
        *lineage_cols, F.inline_outer("faults"), F.to_json("record").alias("record")
    )


@dataclass(frozen=True, eq=False)
class _StagingExpressions:
    """Column expressions for staging one entity. They are cached because building them takes hundreds of JVM calls."""

    entity: Entity
    items: Column
    dropped_as: Column

    def apply(self, raw_df: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in raw_df.columns if name not in self.entity.fields
        ]
        parsed_df = evaluate_once(
            raw_df,
            lenient=_lenient_values(self.entity),
            items=self.items,
            dropped_as=self.dropped_as,
        )
        return parsed_df.select(*passthrough_cols, *self._columns)

    @cached_property
    def _columns(self) -> list[Column]:
        rules = _entity_rules(self.entity)
        is_valid = validation.all_rules_pass(rules)
        has_overlong_item = F.exists(
            "items",
            lambda item: exceeds_length(item, self.entity.links.item.max_length),
        )
        has_errors = F.col("dropped_as").isNull() & (~is_valid | has_overlong_item)
        return [
            *[rule.value.alias(rule.column.name) for rule in rules],
            F.coalesce(
                "dropped_as", F.when(is_valid, STORED).otherwise(REJECTED)
            ).alias("outcome"),
            F.col("items"),
            has_errors.alias("flawed"),
            F.when(
                has_errors,
                F.struct(*[cell(field).alias(field) for field in self.entity.fields]),
            ).alias("record"),
        ]


@cache
def _track_staging(min_duration_ms: int) -> _StagingExpressions:
    drop_reason = F.when(~is_named(), UNNAMED).when(
        ~is_long_enough(min_duration_ms), TOO_SHORT
    )
    return _StagingExpressions(TRACK, credited_artist_ids(), drop_reason)


@cache
def _artist_staging(genres: str) -> _StagingExpressions:
    return _StagingExpressions(
        ARTIST, GENRE_READERS[genres](cell("genres")), F.lit(None).cast("string")
    )


@cache
def _entity_rules(entity: Entity) -> list[ColumnRule]:
    rules = _track_rules() if entity == TRACK else _artist_rules()
    return sorted(rules, key=lambda rule: entity.table.columns.index(rule.column))


@cache
def _lenient_values(entity: Entity) -> Column:
    return validation.parse_leniently(_entity_rules(entity))


def _track_rules() -> list[ColumnRule]:
    return [
        validation.text_rule(TRACKS["TrackId"], track_id()),
        validation.text_rule(TRACKS["TrackName"]),
        validation.label_rule(
            TRACKS["Danceability"],
            danceability_label(leading_number(F.col("danceability"))),
        ),
        *validation.integer_rules(TRACKS, "int"),
        *validation.integer_rules(TRACKS, "bigint"),
        *validation.feature_rules([TRACKS[name] for name in FEATURES]),
        *validation.date_rules([TRACKS[name] for name in DATE_PARTS]),
    ]


def _artist_rules() -> list[ColumnRule]:
    return [
        *[validation.text_rule(column) for column in ARTISTS.columns_of_type("string")],
        *validation.integer_rules(ARTISTS, "int", default=0),
    ]


@cache
def _validation_errors(entity: Entity) -> Column:
    """Return the errors of a `flawed` row: record-level errors if it is rejected, otherwise item-level errors."""
    item_errors = validation.item_errors(
        entity.links.name, entity.links.item, F.col("items")
    )
    return F.when(is_stored(), item_errors).otherwise(
        validation.record_errors(entity.table.name, _entity_rules(entity))
    )
