"""Analysis settings, with the seller's business rules as defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

# Package weight in pounds, keyed by SKU unit code.
UNIT_LBS = {
    "01": 0.15625,
    "05": 5.0,
    "08": 0.5,
    "10": 0.625,
    "12": 0.75,
    "50": 0.3125,
    "70": 0.4375,
    "HB": 0.75,
    "WB": 0.75,
}

# Maps the first word of an item name to its origin.
ORIGIN_KEYWORDS = {
    "Brazil": "Brazil",
    "Burundi": "Burundi",
    "Colombia": "Colombia",
    "Congo": "Congo",
    "Costa": "Costa Rica",
    "Ecuador": "Ecuador",
    "Ethiopia": "Ethiopia",
    "Ethiopian": "Ethiopia",
    "Guatemala": "Guatemala",
    "Haiti": "Haiti",
    "Kenya": "Kenya",
    "Madagascar": "Madagascar",
    "Mexican": "Mexico",
    "Mexico": "Mexico",
    "Nepal": "Nepal",
    "Nicaragua": "Nicaragua",
    "Nyampinga": "Rwanda",
    "Panama": "Panama",
    "Rwanda": "Rwanda",
    "Tanzania": "Tanzania",
    "Thailand": "Thailand",
    "Uganda": "Uganda",
}

# Market prices of green coffee, in dollars per pound, for origins without any recorded cost.
# The blend is spelled as in the catalog sheet, trailing space included.
FALLBACK_COSTS = {"Guatemala, Brazil ": 2.545, "Yemen": 6.81, "Zambia": 2.58}


@dataclass(frozen=True)
class DateWindow:
    """The date range of the analysis, from `start` (inclusive) to `end` (exclusive).

    Trends and forecasts index months from `origin_month`, regardless of the window start.
    `time_forms` lists additional input timestamp formats, such as `YYYY-MM-DD HH:MM`, which are
    tried in order after the standard ones.
    """

    start: date = date(2015, 1, 1)
    end: date = date(2017, 9, 1)
    origin_month: date = date(2015, 1, 1)
    time_forms: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"The window must start before it ends: {self.start} to {self.end}"
            )

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def months(self) -> int:
        """Number of calendar months that overlap the window."""
        return self.month_position(self.last_day.year, self.last_day.month)

    def differences(self, other: DateWindow) -> list[DateWindow]:
        """Return the symmetric difference: the date ranges in exactly one of the two windows."""
        bounds = sorted([self.start, self.end, other.start, other.end])
        return [
            replace(self, start=a, end=b) for a, b in (bounds[:2], bounds[2:]) if a < b
        ]

    def month_index(self, year: int, month: int) -> int:
        """Return the 1-based index of a calendar month relative to `origin_month`."""
        return (
            (year - self.origin_month.year) * 12 + month - self.origin_month.month + 1
        )

    def month_position(self, year: int, month: int) -> int:
        """Return the 1-based index of a calendar month relative to the window's first month."""
        return (year - self.start.year) * 12 + month - self.start.month + 1


@dataclass(frozen=True)
class ProductRules:
    """Rules for parsing SKUs and item names.

    `key_length` is the length of a standard product key; variants have longer keys. With
    `strict_units`, an unknown unit code fails the job instead of leaving the SKU's weight null.
    """

    key_length: int = 5
    unit_lbs: Mapping[str, float] = field(default_factory=UNIT_LBS.copy)
    origin_keywords: Mapping[str, str] = field(default_factory=ORIGIN_KEYWORDS.copy)
    fallback_costs: Mapping[str, float] = field(default_factory=FALLBACK_COSTS.copy)
    strict_units: bool = False


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    `input_paths` overrides the default input file or folder per feed; a path is read as Parquet
    if it ends in `.parquet`, and as CSV otherwise. If a `quarantine` folder is set, malformed CSV
    records are written there instead of failing the job.

    `infer_times` infers each export's timestamp format from its values. `infer_types` infers the
    types of undeclared CSV columns. If an `archive` folder is set, transaction lines are read from
    it, skipping files outside the window. If a `zone_map` folder is set, they are read directly
    from the Parquet input with the same file pruning.
    """

    window: DateWindow = field(default_factory=DateWindow)
    rules: ProductRules = field(default_factory=ProductRules)
    forecast_year: int = 2018
    input_paths: Mapping[str, str] = field(default_factory=dict)
    quarantine: str | None = None
    infer_times: bool = False
    infer_types: bool = False
    archive: str | None = None
    zone_map: str | None = None


DEFAULTS = Settings()
