"""String helpers for whitespace trimming, null handling and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: U+0009 to U+000D, every Unicode separator, and the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
WHITE_SPACE_PATTERN = r"[\t-\r\p{Z}\x{FEFF}]"


def cell(field: str) -> Column:
    """Return a raw column with nulls replaced by empty strings."""
    return F.coalesce(F.col(field), F.lit(""))


def trim_white_space(text: Column) -> Column:
    """Trim all kinds of whitespace from both ends. Spark's built-in `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def plain_name(text: Column) -> Column:
    """Normalize a name or title for comparison by trimming and lowercasing it."""
    return F.lower(trim_white_space(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null. Null is cheaper to cast than the '' that `regexp_extract` returns."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
