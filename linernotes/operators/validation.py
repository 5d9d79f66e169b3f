"""Parse raw fields into table columns and report validation errors.

Parquet tables enforce neither NOT NULL nor length constraints, so every constraint is checked here.

Nearly all records use standard number formats. A single regex over a record's numeric fields detects this fast path,
where the values are guaranteed to be valid and a job simply casts the ones it needs. Only the remaining records are
parsed field by field, into the `lenient` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.dates import ONLY_DIGITS, date_numbers, extract_date_part
from linernotes.functions.numbers import (
    LEADING_INTEGER,
    LEADING_NUMBER,
    leading_integer,
    leading_number,
)
from linernotes.functions.text import cell
from linernotes.schemas import FEATURE_TYPE, StoredColumn, Table

TOO_LONG = "too_long"
UNPARSABLE = "unparsable"
OUT_OF_RANGE = "out_of_range"

# Standard formats. Fractional digits are limited so that parsing as a double or as a decimal gives the same value.
_STANDARD_INTEGER_PATTERN = r"-?[0-9]{1,9}+(?:\.0)?+"
_STANDARD_DECIMAL_PATTERN = r"-?[0-9]{1,5}+(?:\.[0-9]{1,10}+)?+(?:e-[0-9]{1,2}+)?+"
_STANDARD_DATE_PATTERN = r"[0-9]{4}(?:-[0-9]{2}){0,2}+"


@dataclass(frozen=True, eq=False)
class FieldParser:
    """Parser for a group of fields: their standard-format regex and leniently parsed values (null where invalid)."""

    name: str
    fields: Sequence[str]
    ordinary: str
    lenient: Column

    @property
    def values(self) -> Column:
        return F.col("lenient")[self.name]


@dataclass(frozen=True, eq=False)
class ColumnRule:
    """Parsing and validation rule for one column. `value` applies only where `fits` is true, and `reason` otherwise."""

    column: StoredColumn
    value: Column
    fits: Column
    reason: Column
    reading: FieldParser | None = None


def text_rule(column: StoredColumn, text: Column | None = None) -> ColumnRule:
    """Build a rule that enforces the column's maximum length on `text`, which defaults to the raw field."""
    text = cell(column.field) if text is None else text
    return ColumnRule(
        column, text, ~exceeds_length(text, column.max_length), F.lit(TOO_LONG)
    )


def label_rule(column: StoredColumn, label: Column) -> ColumnRule:
    """Build a rule for a derived value that is always valid."""
    return ColumnRule(column, label, F.lit(True), F.lit(None).cast("string"))


def integer_rules(
    table: Table, data_type: str, default: int | None = None
) -> list[ColumnRule]:
    """Build rules that parse the leading integer for each `data_type` column. `default` applies only if there is none."""
    columns = table.columns_of_type(data_type)
    fields = [column.field for column in columns]

    def parse_integer(text: Column) -> Column:
        number = leading_integer(text, data_type)
        return (
            number
            if default is None
            else F.when(text.rlike(LEADING_INTEGER), number).otherwise(default)
        )

    parser = FieldParser(
        f"{data_type}s",
        fields,
        _STANDARD_INTEGER_PATTERN,
        F.transform(F.array(*fields), parse_integer),
    )
    return [
        _number_rule(
            column,
            parser,
            index,
            F.substring_index(text, ".", 1),
            text.rlike(LEADING_INTEGER),
        )
        for index, (column, text) in enumerate(zip(columns, map(cell, fields)))
    ]


def feature_rules(columns: Sequence[StoredColumn]) -> list[ColumnRule]:
    """Build rules that parse each leading number as a decimal, rounding half away from zero and rejecting overflow."""
    fields = [column.field for column in columns]
    decimals = F.transform(
        F.array(*fields), lambda text: leading_number(text).try_cast(FEATURE_TYPE)
    )
    parser = FieldParser("features", fields, _STANDARD_DECIMAL_PATTERN, decimals)
    return [
        _number_rule(column, parser, index, text, text.rlike(LEADING_NUMBER))
        for index, (column, text) in enumerate(zip(columns, map(cell, fields)))
    ]


def date_rules(columns: Sequence[StoredColumn]) -> list[ColumnRule]:
    """Build rules for the leading parts of a date field. Each part is optional but must be numeric if present."""
    date = cell(columns[0].field)
    parser = FieldParser(
        "date",
        [columns[0].field],
        _STANDARD_DATE_PATTERN,
        F.slice(date_numbers(date), 1, len(columns)),
    )
    date_parts = [extract_date_part(date, index) for index in range(len(columns))]
    return [
        _number_rule(column, parser, index, part, part.rlike(ONLY_DIGITS))
        for index, (column, part) in enumerate(zip(columns, date_parts))
    ]


def _number_rule(
    column: StoredColumn,
    parser: FieldParser,
    index: int,
    numeric_text: Column,
    is_parsable: Column,
) -> ColumnRule:
    is_standard = F.col("lenient").isNull()
    lenient_value = F.get(parser.values, index)
    value = F.when(is_standard, numeric_text.cast(column.type)).otherwise(lenient_value)
    is_valid = (
        is_standard | lenient_value.isNotNull() | (F.size(parser.values) <= index)
    )
    return ColumnRule(
        column,
        value,
        is_valid,
        F.when(is_parsable, OUT_OF_RANGE).otherwise(UNPARSABLE),
        parser,
    )


def _distinct_parsers(rules: Sequence[ColumnRule]) -> list[FieldParser]:
    return list(dict.fromkeys(rule.reading for rule in rules if rule.reading))


def parse_leniently(rules: Sequence[ColumnRule]) -> Column:
    """Build the `lenient` column that the rules depend on. It is null if all numbers in a record use standard formats."""
    patterns = {
        field: parser.ordinary
        for parser in _distinct_parsers(rules)
        for field in parser.fields
    }
    is_standard = F.concat_ws(",", *map(cell, patterns)).rlike(
        rf"\A{','.join(patterns.values())}\z"
    )
    return F.when(
        ~is_standard,
        F.struct(
            *[parser.lenient.alias(parser.name) for parser in _distinct_parsers(rules)]
        ),
    )


def all_rules_pass(rules: Sequence[ColumnRule]) -> Column:
    """Return whether a record passes every rule.

    Numbers are validated one array at a time. Validating them rule by rule generates a method too large for the JVM
    to JIT-compile, which doubles the scan time.
    """
    numbers_valid = reduce(
        and_,
        [F.forall(parser.values, F.isnotnull) for parser in _distinct_parsers(rules)],
    )
    return reduce(
        and_,
        [rule.fits for rule in rules if not rule.reading],
        F.col("lenient").isNull() | numbers_valid,
    )


def exceeds_length(text: Column, max_length: int) -> Column:
    """Return whether `text` exceeds `max_length` characters. Checks byte length first to avoid counting characters."""
    return (F.octet_length(text) > max_length) & (F.length(text) > max_length)


def fault(
    target_table: str,
    item_no: Column,
    column_name: str,
    reason: Column,
    raw_value: Column,
) -> Column:
    """Build an error struct for a record (`item_no` 0) or list item (1-based) rejected from `target_table`."""
    return F.struct(
        F.lit(target_table).alias("target"),
        item_no.alias("item_no"),
        F.lit(column_name).alias("column_name"),
        reason.alias("reason"),
        raw_value.alias("raw_value"),
    )


def record_errors(target_table: str, rules: Sequence[ColumnRule]) -> Column:
    """Return an array with one validation error for each rule the record fails."""
    errors = [
        F.when(
            ~rule.fits,
            fault(
                target_table,
                F.lit(0),
                rule.column.name,
                rule.reason,
                cell(rule.column.field),
            ),
        )
        for rule in rules
    ]
    return F.array_compact(F.array(*errors))


def item_errors(target_table: str, column: StoredColumn, items: Column) -> Column:
    """Return an array with one validation error for each list item that exceeds the column's maximum length."""

    def validate_item(item: Column, index: Column) -> Column:
        return F.when(
            exceeds_length(item, column.max_length),
            fault(target_table, index + 1, column.name, F.lit(TOO_LONG), item),
        )

    return F.array_compact(F.transform(items, validate_item))
