"""Parsing for the two kinds of list-valued cells: track credits and artist genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.text import trim_white_space

# The brackets and quotes that enclose a credit list and its items.
LIST_SYNTAX_CHARS = "[]'"

_QUOTED_ITEM = r"""(?:'[^']*+'|"[^"]*+")"""
# Possessive quantifiers avoid a stack overflow on long lists.
_QUOTED_LIST = rf"\A\[ *+(?:{_QUOTED_ITEM} *+(?:, *+{_QUOTED_ITEM} *+)*+)?\]\z"


def trim_items(items: Column) -> Column:
    return F.transform(items, trim_white_space)


def strip_list_syntax(text: Column) -> Column:
    for char in LIST_SYNTAX_CHARS:
        text = F.replace(text, F.lit(char))
    return text


def credit_items(text: Column) -> Column:
    """Parse a list like ['a', 'b'] into trimmed items. Splits on every comma, and [] yields one empty item."""
    return trim_items(F.split(strip_list_syntax(text), ","))


def genre_tokens(text: Column) -> Column:
    """Remove the first [ and first ], then split on spaces and trim each token. Empty tokens are kept."""
    without_open_bracket = F.regexp_replace(text, r"\A([^\[]*+)\[", "$1")
    return trim_items(
        F.split(F.regexp_replace(without_open_bracket, r"\A([^\]]*+)\]", "$1"), " ")
    )


def genre_items(text: Column) -> Column:
    """Return the non-empty genres from a well-formed quoted list, falling back to `genre_tokens` for other input."""
    quoted = F.regexp_extract_all(text, F.lit(_QUOTED_ITEM), 0)
    unquoted = F.transform(
        quoted, lambda item: trim_white_space(item.substr(F.lit(2), F.length(item) - 2))
    )
    return F.array_remove(
        F.when(text.rlike(_QUOTED_LIST), unquoted).otherwise(genre_tokens(text)), ""
    )
