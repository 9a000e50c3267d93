"""Expressions for parsing a single CSV record (RFC 4180) in a string column.

`from_csv` silently repairs malformed quoting and maps fields by position, but incoming files
need strict validation and each has its own column order. All regex quantifiers are possessive,
so matching takes linear time and constant stack space regardless of record length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required for Spark's CSV writer to follow RFC 4180 and preserve leading and trailing whitespace.
WRITER_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>{_OPEN_QUOTE}"|[^",\r\n]*+)'


def is_valid_record(text: Column) -> Column:
    """Check whether the text is a single well-formed record."""
    return text.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf"^(?:{_FIELD},)*+{_OPEN_QUOTE}\z")


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes; return null if the quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(
        is_valid_record(record),
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(record: Column | str) -> Column:
    """Parse column names from a header record, stripping any leading byte-order mark (BOM)."""
    return F.transform(split_record(F.regexp_replace(record, "^\ufeff", "")), unquote)
