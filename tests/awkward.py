"""Synthetic inputs filled with deliberately dirty data.

Keys have low cardinality, so they collide and contain one another; a third of the lines share one
SKU and one customer; row IDs have gaps; and rows are shuffled across several files.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from pathlib import Path

from roastledger.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    SKU_DETAIL,
    SKU_HEADER,
    SKU_LIST,
    TRANSACTIONS,
    Feed,
)
from tests.support import write_parquet_file

SUBCLASSES = [
    prefix + suffix
    for prefix in ("BRA", "007", "É☕𝒳", "KEN", "ZZ", "A.B")
    for suffix in ("", "", "P", "P4", "P44", " ", "\xa0")
] + [None, ""]
ORIGINS = [
    "Brazil",
    "Brazil ",
    "Kenya",
    "Yemen",
    "Guatemala, Brazil ",
    "NA",
    "Unknown",
    None,
]
COSTS = [
    "$2.50",
    " 3 ",
    "$$.5",
    "-1e1",
    "4.",
    "$2,45",
    "5d",
    "NaN",
    "\t2",
    "$",
    None,
    None,
]
UNITS = ["12", "05", "2.5", "25", "01", "HB", "99", "wb", ""]
NAMES = [
    "Kenya 2.5lb",
    "Costa 2.5oz",
    " Kenya",
    "Kenya\xa0AA lb",
    'a "b",\nc',
    "LB",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    *(
        "2016",
        "2016-3-5",
        "2016-02-30",
        "2016-03-05 24:00:00",
        "2016-03-05 14:07",
        "13/1/2016",
    ),
    *(
        "2016-03-05Z",
        "2016-3-5 14:07:09.1",
        "2016-03-05 14:07:09\n",
        "1970-01-01",
        "",
        None,
    ),
]
TIMESTAMP_FORMATS = [
    *("%Y-%m-%d 02:30:00", " %Y-%m-%dT23:59:59.999999-07:00 ", "%Y-%m-%d"),
    *("%m/%d/%Y 7:05", "%m/%d/%Y", "%Y-%m-%dT00:00:00Z"),
]


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.skus = [
            "CSBRA12WB",
            *(self._new_sku() for _ in range(120)),
            "AB",
            "",
            None,
        ]

    def _new_sku(self) -> str:
        prefix = (
            self.pick(["CS", "CB", "XX", "cs"]) + (self.pick(SUBCLASSES) or "").strip()
        )
        return prefix + self.pick(UNITS) + self.pick(["WB", "GR", ".WB", "WB "])

    def _day(self) -> date:
        return date(2014, 11, 1) + timedelta(days=self.random.randrange(1080))

    def _time(self, day: date) -> str | None:
        is_invalid = self.random.random() < 0.1
        return (
            self.pick(INVALID_TIMESTAMPS)
            if is_invalid
            else day.strftime(self.pick(TIMESTAMP_FORMATS))
        )

    def _customer(self) -> str | None:
        return self.pick(
            ["0001", f"{self.random.randrange(90):04}", self.pick(["1", "", None])]
        )

    def row(self, feed: Feed) -> tuple:
        pick, day = self.pick, self._day()
        if feed is SKU_HEADER:
            category = pick(["C", "C", "\tC\u3000", "", None])
            return category, pick("SB"), pick(SUBCLASSES), pick(NAMES)
        if feed is SKU_DETAIL:
            coffee_type = pick(["Evergreen", "Geisha", "Microlot", "geisha", None])
            roast = pick(["Dark", "LIGHT ", "Médium", None])
            return (
                pick(SUBCLASSES),
                pick(ORIGINS),
                roast,
                coffee_type,
                pick(["Blend", None]),
                pick(COSTS),
            )
        if feed is SKU_LIST:
            return pick([pick(self.skus), pick(self.skus), self._new_sku()]), pick(
                NAMES
            )
        if feed is CUSTOMERS:
            return self._customer(), self._time(day)
        return (
            self._time(day),
            pick(
                [
                    self.skus[0],
                    pick(self.skus),
                    pick([pick(self.skus), self._new_sku()]),
                ]
            ),
            pick([1.0, 1.0, 2.0, 2.5, 40.0, -1.0, 0.0, -0.0, math.nan, None]),
            pick([9.0, 12.5, 15.0, 1500.0, 0.0, -3.0, math.nan, None]),
            pick([18.0, 7.25, 0.0, math.nan, None]),
            pick(["DTC", "Retail", "Wholesale", "Wholesale", "dtc", None]),
            pick(["Internal", "internal", "Cafe", None]),
            self._customer(),
            pick(NAMES),
            pick([day + timedelta(days=delay) for delay in (-2, 1, 7, 8, 90)] + [None]),
        )

    def rows(self, feed: Feed, count: int) -> list[tuple]:
        rows = [self.row(feed) for _ in range(count)]
        rows += self.random.sample(rows, count // 10)
        if feed is TRANSACTIONS:
            rows += [
                (*row[:-1], self.pick([self._day(), None]))
                for row in rows[: count // 10]
            ]
        return rows

    def file(self, feed: Feed) -> list[str | None]:
        col_order = list(range(len(feed.required)))
        self.random.shuffle(col_order)
        names = [feed.fields[i].header for i in col_order]
        names += self.pick([[], ["extra"], names[:1]])
        header = self.pick(["", "\ufeff"]) + self._record(
            names[self.pick([0, 0, 0, 0, 1]) :]
        )
        rows = [self.row(feed) for _ in range(self.pick([0, 5, 20]))]
        return [
            header,
            *(self._damage(self._record([row[i] for i in col_order])) for row in rows),
        ]

    def _record(self, values: list) -> str:
        fields = [
            self.pick(["", "NA", "null"]) if v is None else str(v) for v in values
        ]
        quote_all = self.random.random() < 0.3
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set('",\n')
                else field
            )
            for field in fields
        )

    def _damage(self, record: str) -> str | None:
        malformed = [
            record + ',"cut',
            record + ",,,",
            record[:7],
            f'a"{record}',
            f'""x{record}',
        ]
        return (
            self.pick([*malformed, "", None]) if self.random.random() < 0.25 else record
        )


def write_inputs(folder: Path, seed: int = 0) -> None:
    generator = _DirtyDataGenerator(seed)
    row_counts = {
        SKU_HEADER: 70,
        SKU_DETAIL: 50,
        SKU_LIST: 220,
        CUSTOMERS: 200,
        TRANSACTIONS: 5000,
    }
    tables = {feed: generator.rows(feed, count) for feed, count in row_counts.items()}
    tables[SKU_LIST] += [(generator.skus[0], "Brazil 12oz")] * 2
    tables[DELIVERIES] = [
        (feed.name, f"file-{file_index}.csv", record)
        for feed in row_counts
        for file_index in range(5)
        for record in generator.file(feed)
    ] + [("invoices", "other.csv", "a,b"), ("customers", "headless.csv", None)] * 2

    for feed, rows in tables.items():
        rows_with_ids = [(2**40 + 7 * i, *row) for i, row in enumerate(rows)]
        generator.random.shuffle(rows_with_ids)
        for part in range(3):
            write_parquet_file(
                folder / f"{feed.table}.parquet" / f"{part}.parquet",
                feed,
                rows_with_ids[part::3],
            )
