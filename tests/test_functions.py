"""Tests for column expressions against pure Python reference implementations."""

import csv
import io
import itertools
import random
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastledger.functions.csv_text import split_record, unquote
from roastledger.functions.products import unit_code
from roastledger.functions.text import parse_dollars, strip_whitespace
from roastledger.functions.times import parse_wall_time
from roastledger.session import session_conf
from tests.support import create_df, add_row_ids


def evaluate(spark, expression, texts):
    df = create_df(
        spark, "n int, text string", add_row_ids((text,) for text in texts)
    ).repartition(2)
    return [
        row[1] for row in sorted(df.select("n", expression(F.col("text"))).collect())
    ]


def parse_timestamp_strict(text):
    text = text.strip(" ")
    time_pattern = r"(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|[+-]\d\d:\d\d)?)?"
    if iso := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)" + time_pattern, text, re.ASCII):
        parts = [*iso.groups("0")[:6], (iso[7] or "").ljust(6, "0")]
    elif us := re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d))?", text, re.ASCII
    ):
        parts = [us[3], us[1], us[2], *us.groups("0")[3:]]
    else:
        return None
    try:
        return datetime(*map(int, parts))
    except ValueError:
        return None


def test_parse_wall_time_matches_strict_parser_on_fuzzed_input(spark):
    # Synthetic data: valid timestamps corrupted by up to three random edits.
    valid = [
        "2016-03-05 14:07:09",
        "2016-02-29T23:59:59.25-07:00",
        "2016-03-05",
        "3/15/2016 4:07",
    ]
    rng, texts = random.Random(1), []
    for _ in range(30_000):
        text = rng.choice(valid)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "", "", "", *"0129 -:.TZ+/\t\n٣"])
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        texts.append(text)
    assert evaluate(spark, parse_wall_time, texts) == [
        parse_timestamp_strict(text) for text in texts
    ]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_parse_wall_time_ignores_time_zones_and_dst(spark, zone):
    texts = ["2016-03-13 02:30:00", "2016-03-13T02:30:00+14:00", "3/13/2016 2:30"]
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(spark, parse_wall_time, texts)
            == [datetime(2016, 3, 13, 2, 30)] * 3
        )


def test_parse_dollars_accepts_only_plain_numbers(spark):
    valid = {"$2.85": 2.85, " $ 3 ": 3.0, "12.": 12.0, "$.5$": 0.5, "-1e2": -100.0}
    invalid = [
        "TBD",
        "$2,45",
        "$",
        ".",
        "5d",
        "NaN",
        "Infinity",
        "0x1p3",
        "2\n",
        "\t2",
        None,
    ]
    parsed = evaluate(spark, parse_dollars, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_strip_whitespace_matches_unicode_whitespace_regex(spark):
    texts = [f"{chr(code)}a b{chr(code)}" for code in range(1, 0x3100)]
    expected = evaluate(
        spark, lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+\z", ""), texts
    )
    assert evaluate(spark, strip_whitespace, texts) == expected


def test_unit_code_handles_short_and_dotted_skus(spark):
    skus = [
        "".join(sku) for n in range(7) for sku in itertools.product("1☕.", repeat=n)
    ]
    assert evaluate(spark, unit_code, skus) == [
        sku.replace(".", "")[-4:-2] for sku in skus
    ]


def fields(record):
    return F.transform(split_record(record), unquote)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.text('a ,"\n\r\\☕'), min_size=1), min_size=10))
def test_csv_records_round_trip(spark, records):
    def to_csv(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, fields, map(to_csv, records)) == records


def test_malformed_quoting_returns_null(spark):
    # Synthetic malformed records.
    malformed = ['a,"open', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a""', "a\nb"]
    assert evaluate(spark, fields, malformed) == [None] * len(malformed)


def test_very_long_records_do_not_overflow_the_stack(spark):
    record = '"' + '""x' * 100_000 + '"' + ',"y"' * 50_000
    assert evaluate(spark, lambda text: F.size(fields(text)), [record]) == [50_001]
