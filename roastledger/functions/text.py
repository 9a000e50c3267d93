"""Column expressions for cleaning and parsing manually entered text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that exports use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def strip_whitespace(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def first_word(text: Column | str) -> Column:
    """Return the text before the first ASCII space, or an empty string if it starts with one."""
    return F.substring_index(text, " ", 1)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and null markers with null, leaving other values unchanged."""
    return F.when(~F.array_contains(F.lit(list(NULL_MARKERS)), text), text)


def is_number(text: Column) -> Column:
    """Check for a number in decimal or scientific notation, ignoring surrounding spaces."""
    return text.rlike(_NUMBER)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for anything else.

    A plain cast would also accept literals such as `Infinity` and suffixes such as `5d`.
    """
    return F.when(is_number(text), text.cast("double"))


def parse_dollars(text: Column | str) -> Column:
    """Parse an amount such as `$2.85` as a double, returning null if it is malformed."""
    return parse_number(F.replace(text, F.lit("$")))


def look_up(key: Column, mapping: Mapping[str, str | float]) -> Column:
    """Look up `key` in a small literal map, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)
