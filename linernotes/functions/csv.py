"""Strict CSV parsing for string columns.

The dialect uses comma delimiters and LF or CRLF line endings. Double quotes enclose a whole cell and are escaped by
doubling. Spark's built-in CSV functions silently repair malformed quoting, so they cannot detect corrupt files.
All regex repetition is possessive, which keeps matching linear and avoids stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+"'
_CELL = rf'(?>(?:{_QUOTED})++|[^",\r\n]*+)'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED})*+'


def is_well_quoted(text: Column) -> Column:
    return text.rlike(rf"\A{_CELL}(?:(?:,|\r?\n){_CELL})*+\z")


def count_quotes(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def first_record(text: Column) -> Column:
    """Return the text up to the first unquoted line ending or unclosed quote."""
    return F.regexp_extract(text, rf"\A{_RECORD}", 0)


def split_records(text: Column) -> Column:
    """Split correctly quoted CSV text into records, dropping line endings. A blank line counts as a record."""
    return F.regexp_extract_all(text, F.lit(rf"(?!\z)({_RECORD})(?:\r?\n|\z)"), 1)


def split_cells(record: Column) -> Column:
    """Split a correctly quoted record into cells, preserving their quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_CELL}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
