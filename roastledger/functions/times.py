"""Wall-clock timestamp parsing and calendar month helpers, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastledger.settings import DateWindow

_WALL_TIME = "timestamp_ntz"

# 2016-03-05, then optionally 14:07:09 with a fraction. A time zone may follow but is not captured.
_ISO_TIME = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?=(?:Z|[+-]\d\d:\d\d)?\z))"
)
# 3/5/2016, then optionally 14:07.
_US_TIME = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})( \d\d?:\d\d)?\z"

MONTH_NAMES = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
# Maps each format token to its timestamp part and the regex that matches it.
_FORMAT_TOKENS = {
    "YYYY": ("year", r"(?!0000)\d{4}"),
    "YY": ("year", r"\d\d"),
    "MMMM": ("month", f"(?i:{'|'.join(MONTH_NAMES)})"),
    "MMM": ("month", f"(?i:{'|'.join(name[:3] for name in MONTH_NAMES)})"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "DD": ("day", r"\d\d"),
    "D": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "SS": ("second", r"\d\d"),
    "S": ("second", r"\d\d?"),
    "AM": ("half", "(?i:AM|PM)"),
}
_OPTIONAL_GROUP_TOKENS = {"[": "(?:", "]": ")?"}
_TIME_PARTS = ("year", "month", "day", "hour", "minute", "second", "half")
# Two-digit years at or above this value map to the 1900s.
_PIVOT_YEAR = 69


def parse_wall_time(text: Column, further_forms: Sequence[str] = ()) -> Column:
    """Parse an ISO or US-style timestamp as `timestamp_ntz`, ignoring any time zone suffix.

    Falls back to the first matching format in `further_forms`. Unrecognized text and invalid
    dates return null. The format is validated before casting because the cast alone would also
    accept partial dates such as `2016` or `2016-3`.
    """
    trimmed = F.trim(text)
    iso_text = F.coalesce(
        F.when(trimmed.rlike(_ISO_TIME), F.regexp_extract(trimmed, _ISO_TIME, 0)),
        F.when(
            trimmed.rlike(_US_TIME), F.regexp_replace(trimmed, _US_TIME, "$3-$1-$2$4")
        ),
    )
    fallbacks = (parse_with_format(text, fmt) for fmt in further_forms)
    return F.coalesce(
        _parse_iso_fast_path(text), iso_text.try_cast(_WALL_TIME), *fallbacks
    )


def parse_with_format(text: Column, fmt: str) -> Column:
    """Parse the trimmed text with `fmt`; return null unless it fully matches and is valid."""
    return F.transform(
        F.array(extract_time_parts(text, fmt)), lambda parts: time_from_parts(parts)
    )[0]


def extract_time_parts(text: Column, fmt: str) -> Column:
    """Extract the seven time parts as strings (empty if absent); null if `fmt` does not match."""
    pattern, replacement = compile_time_format(fmt)
    trimmed = F.trim(text)
    delimited = F.when(
        trimmed.rlike(pattern), F.regexp_replace(trimmed, pattern, replacement)
    )
    return F.split(delimited, ",")


def time_from_parts(parts: Column, swapped: bool = False) -> Column:
    """Build a timestamp from the output of `extract_time_parts`, or null if it is invalid.

    If `swapped` is true, the month and day are exchanged.
    """
    year, month, day, *hms, am_pm = (F.get(parts, i) for i in range(len(_TIME_PARTS)))
    month, day = (day, month) if swapped else (month, day)
    hour, minute, second = (F.concat(F.lit("0"), part).cast("int") for part in hms)
    century = (
        F.when(F.length(year) > 2, 0)
        .when(year >= str(_PIVOT_YEAR), 1900)
        .otherwise(2000)
    )
    month_abbrs = F.lit([name[:3].lower() for name in MONTH_NAMES])
    month_from_name = F.array_position(
        month_abbrs, F.lower(F.left(month, F.lit(3)))
    ).cast("int")
    month = F.when(F.length(month) > 2, month_from_name).otherwise(month.cast("int"))
    hour_24 = hour % 12 + F.when(F.upper(am_pm) == "PM", 12).otherwise(0)
    hour = F.when(am_pm == "", hour).when(hour.between(1, 12), hour_24)
    fields = (year.cast("int") + century, month, day.cast("int"), hour, minute, second)
    return F.when((month <= 12) & (second < 60), F.try_make_timestamp_ntz(*fields))


def compile_time_format(fmt: str) -> tuple[str, str]:
    """Compile a format such as `D.M.YYYY HH:MM` to a regex and a replacement listing its parts.

    Single-letter tokens match one or two digits. `M` is the minute if it follows the hour, and
    otherwise the month. `MMM` and `MMMM` are English month names, `YY` is a year from 1969 to
    2068, and `AM` is AM or PM. Sections in square brackets are optional, and all other
    characters are matched literally.
    """
    pattern, parts = "", []
    for token in re.findall(f"{'|'.join(_FORMAT_TOKENS)}|.", fmt, re.DOTALL):
        if token not in _FORMAT_TOKENS:
            pattern += _OPTIONAL_GROUP_TOKENS.get(token) or re.escape(token)
            continue
        part, regex = _FORMAT_TOKENS[token]
        parts.append(
            "minute" if token in ("M", "MM") and parts[-1:] == ["hour"] else part
        )
        pattern += f"({regex})"
    required = fmt
    while (stripped := re.sub(r"\[[^][]*\]", "", required)) != required:
        required = stripped
    if set(required) & set(_OPTIONAL_GROUP_TOKENS):
        raise ValueError(f"The brackets of the time form {fmt!r} do not match")
    if required != fmt:
        compile_time_format(required)
    if len(set(parts)) < len(parts) or not {"year", "month", "day"} <= set(parts):
        raise ValueError(
            f"The time form {fmt!r} needs YYYY, a month and a day, and no part twice"
        )
    group_refs = {part: f"${index}" for index, part in enumerate(parts, 1)}
    return rf"^{pattern}\z", ",".join(group_refs.get(part, "") for part in _TIME_PARTS)


def _parse_iso_fast_path(text: Column) -> Column:
    """Read `2016-03-05 14:07:09` without a regular expression, which would triple a scan's cost.

    With a fraction appended, only text that ends in seconds still casts. If that text starts
    with a four-digit year and has 19 characters, all its other parts must have two digits.
    """
    is_candidate = (
        (F.octet_length(text) == 19) & (text >= "1") & (F.instr(text, "-") == 5)
    )
    return F.when(is_candidate, F.concat(text, F.lit(".0")).try_cast(_WALL_TIME))


def in_window(timestamp: Column, window: DateWindow) -> Column:
    """Check whether a timestamp is within the window (end exclusive); null for a null input."""
    start, end = (
        F.lit(str(day)).cast(_WALL_TIME) for day in (window.start, window.end)
    )
    return (timestamp >= start) & (timestamp < end)


def month_end(timestamp: Column | str = "created_at") -> Column:
    """Return the last day of the month as `month_end`, the key of every monthly table."""
    return F.last_day(timestamp).alias("month_end")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_index(timestamp: Column | str, window: DateWindow) -> Column:
    """Return the 1-based month number relative to the window's origin month."""
    return calendar_months_between(F.lit(window.origin_month), timestamp) + 1


def month_position(timestamp: Column | str, window: DateWindow) -> Column:
    """Return the 1-based month number relative to the window's first month."""
    return calendar_months_between(F.lit(window.start), timestamp) + 1


def forecast_calendar(year: int, window: DateWindow) -> Column:
    """Generate one row per month of `year`, with `month_index` and `month` (Jan to Dec)."""
    month_offset = window.month_index(year, 1) - 1
    return F.inline(
        F.transform(
            F.sequence(F.lit(1), F.lit(12)),
            lambda month: F.struct(
                (month + month_offset).alias("month_index"),
                F.monthname(F.make_date(F.lit(year), month, F.lit(1))).alias("month"),
            ),
        )
    )
