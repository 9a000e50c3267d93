"""Tests for splitting raw CSV files into records. All data, including corruption, is synthetic."""

import csv
import io
import random
import re

import pytest

from roastledger import InputError
from roastledger.session import session_conf
from roastledger.sources import deliveries
from roastledger.sources.csv_files import read_csv_exports, read_csv_feed
from roastledger.sources.csv_records import read_records
from roastledger.sources.deliveries import read_files, recover
from roastledger.sources.feeds import CUSTOMERS, TRANSACTIONS
from roastledger.sources.tables import BatchTable
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
RECORD_PATTERN = re.compile(
    rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*)\r?\n|([^\n]*?)\r?\n"
)
HEADER = b"sku,quantity,price,line_item_net_sales,source,unit_type,note,created_at"


def reference_records(text: str) -> list[tuple]:
    """Parse records sequentially, falling back to a single line when a record is malformed."""
    records, line_no = [], 1
    for record_no, match in enumerate(
        RECORD_PATTERN.finditer(text.removeprefix("\N{BYTE ORDER MARK}")), 1
    ):
        records.append((record_no, line_no, match[match.lastindex]))
        line_no += match[0].count("\n")
    return records


def sale(number: int, price: bytes = b"9", note: bytes = b"") -> bytes:
    return b"K%d,1,%s,9,DTC,,%s,2016-03-05" % (number, price, note)


def override_split_size(spark, split_bytes: int):
    split_conf = {
        "maxPartitionBytes": str(split_bytes),
        "openCostInBytes": "0",
        "maxPartitionNum": "8",
    }
    return session_conf(
        spark, {f"spark.sql.files.{key}": value for key, value in split_conf.items()}
    )


@pytest.mark.parametrize(("split_bytes", "batch_lines"), [(37, 10_000), (400, 5)])
def test_parallel_parse_of_random_text_matches_sequential_parse(
    spark, tmp_path, split_bytes, batch_lines
):
    rng, expected = random.Random(0), []
    token_pools = [
        '"""\n\n,,aé\r',
        ['"\n', 'a,"\r\n', "a\n", "\n", '",b\n'],
        ["a\n"] * 30 + ['"\n'],
    ]
    for file_no, tokens in enumerate(token_pools * 3):
        text = (
            "\N{BYTE ORDER MARK}" * (file_no % 2)
            + "".join(rng.choices(tokens, k=400))
            + "\n"
        )
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
        expected += [(f"{file_no}.csv", *record) for record in reference_records(text)]
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    with override_split_size(spark, split_bytes), session_conf(spark, arrow_conf):
        records = read_records(spark, str(tmp_path)).collect()
    actual = [
        (r.file_name[-5:], r.record_no, r.first_line, r.record_text) for r in records
    ]
    assert_rows_equal(actual, expected)
    data_rows = sorted(
        (r.file_name, r.record_no, r.row_id) for r in records if r.record_no > 1
    )
    assert [row_id for *_, row_id in data_rows] == list(range(1, len(data_rows) + 1))


def test_reads_single_file_in_parallel_with_quoted_newlines_across_splits(
    spark, tmp_path
):
    customer_ids = [f'{n}\r\n"and",\n' * (n % 40) for n in range(1, 200)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ("customer_id", "created_at"),
            *((customer_id, "2016-01-01") for customer_id in customer_ids),
        ]
    )
    (tmp_path / "one.csv").write_bytes(buffer.getvalue().encode())
    with override_split_size(spark, 300):
        assert (
            read_records(spark, str(tmp_path)).select("split").distinct().count() > 50
        )
        df = read_csv_feed(spark, str(tmp_path / "one.csv"), CUSTOMERS)
    assert_rows_equal(
        df,
        [
            (n, customer_id or None, "2016-01-01")
            for n, customer_id in enumerate(customer_ids, 1)
        ],
    )


def test_shuffles_only_records_spanning_split_boundaries(spark, tmp_path):
    lines = [HEADER, *(sale(n, note=b'"two\nlines"') for n in range(1, 20_001))]
    (tmp_path / "sales.csv").write_bytes(b"\n".join(lines))
    with override_split_size(spark, 100_000), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        df = read_csv_feed(spark, f"{tmp_path}/sales.csv", TRANSACTIONS)
    assert sum(task.shuffled for task in tasks) < 200
    expected = [(n, f"K{n}", "two\nlines") for n in range(1, 20_001)]
    assert_rows_equal(df.select("row_id", "sku", "note"), expected)


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    for number, file_name in enumerate(["sales1.csv", "sales[1].csv", "{a,b} *?.csv"]):
        (tmp_path / file_name).write_bytes(HEADER + b"\n" + sale(number))
        assert (
            read_csv_feed(spark, str(tmp_path / file_name), TRANSACTIONS).first().sku
            == f"K{number}"
        )


def test_accepts_mixed_line_endings_and_preserves_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        HEADER + b"\r\n" + b"\n".join(map(sale, range(1, 101)))
    )
    (tmp_path / "b.csv").write_bytes(
        HEADER + b"\n" + sale(101) + b"\r\n" + sale(102) + b"\r\n"
    )
    (tmp_path / "c.csv").write_bytes(
        HEADER + b"\r\n" + sale(103, note=b'"x\r\ny"') + b"\r\n\r\n"
    )
    df = read_csv_feed(spark, str(tmp_path), TRANSACTIONS)
    expected = [
        (n, f"K{n}", "2016-03-05", "x\r\ny" if n == 103 else None)
        for n in range(1, 104)
    ]
    assert_rows_equal(df.select("row_id", "sku", "created_at", "note"), expected)


def test_malformed_records_fail_read_or_are_quarantined_individually(spark, tmp_path):
    lines = [HEADER, *map(sale, range(1, 1001))]
    lines[10], lines[500] = sale(10, note=b'"never closed'), sale(
        500, price=b"1,250.00"
    )
    (tmp_path / "sales.csv").write_bytes(b"\n".join(lines))
    with pytest.raises(
        InputError, match=r"sales.csv, line 11: broken quoting.* in all: 2\."
    ):
        read_csv_feed(spark, f"{tmp_path}/sales.csv", TRANSACTIONS)

    for _ in range(2):
        valid_df = read_csv_feed(
            spark, f"{tmp_path}/sales.csv", TRANSACTIONS, f"{tmp_path}/held"
        )
    expected_valid = [(n, f"K{n}", 9.0) for n in range(1, 1001) if n not in (10, 500)]
    assert_rows_equal(valid_df.select("row_id", "sku", "price"), expected_valid)
    quarantined_df = BatchTable(spark, f"{tmp_path}/held/transactions").read()
    expected_quarantined = [
        (11, "broken quoting"),
        (501, "more fields than the header"),
    ]
    assert_rows_equal(
        quarantined_df.select("first_line", "reason"), expected_quarantined
    )


def test_recovery_accounts_for_every_line_of_every_file(spark, tmp_path):
    (tmp_path / "seen").write_bytes(
        b'customer_id,created_at\n"a ""b""\nc",1\r\n\nx,"y\nz\n'
    )
    (tmp_path / "items").write_bytes(b"code,name\nK1,Kenya\n")
    paths = {"customers": f"{tmp_path}/seen", "sku_list": f"{tmp_path}/items"}
    records_df = recover(read_files(spark, paths), f"{tmp_path}/held")
    assert_rows_equal(
        records_df.drop("file_name", "record_text"),
        [
            ("customers", 1, 1, ["customer_id", "created_at"], "header"),
            ("customers", 2, 2, ['a "b"\nc', "1"], "good"),
            ("customers", 3, 4, None, "blank"),
            ("customers", 4, 5, None, "malformed"),
            ("customers", 5, 6, ["z"], "good"),
            ("sku_list", 1, 1, ["code", "name"], "header"),
            ("sku_list", 2, 2, ["K1", "Kenya"], "refused"),
        ],
    )
    quarantined_df = BatchTable(spark, f"{tmp_path}/held").read()
    assert_rows_equal(
        quarantined_df.select("first_line", "record_text"),
        [(5, 'x,"y'), (2, "K1,Kenya")],
    )


def test_only_irregular_records_use_slow_path(spark, tmp_path, monkeypatch):
    original_classify = deliveries.classify_records
    classified_record_nos = []

    def spy_classify(records_df, *args):
        classified_record_nos.extend(row.record_no for row in records_df.collect())
        return original_classify(records_df, *args)

    monkeypatch.setattr(deliveries, "classify_records", spy_classify)
    lines = [HEADER, *map(sale, range(1, 1001))]
    lines[10], lines[500] = sale(10, note=b'"a, ""b""\nc"'), sale(500, price=b" 9e0")
    (tmp_path / "sales.csv").write_bytes(b"\r\n".join(lines))
    df = read_csv_feed(spark, f"{tmp_path}/sales.csv", TRANSACTIONS)
    assert {1, 501} <= set(classified_record_nos) <= {1, 11, 501}
    expected = [
        (n, f"K{n}", 9.0, 'a, "b"\nc' if n == 10 else None) for n in range(1, 1001)
    ]
    assert_rows_equal(df.select("row_id", "sku", "price", "note"), expected)


@pytest.mark.parametrize(("split_bytes", "batch_lines"), [(700, 10_000), (20_000, 7)])
def test_fast_path_parsing_matches_slow_path(spark, tmp_path, split_bytes, batch_lines):
    rng = random.Random(0)
    input_dir = tmp_path / "sales"
    strings = [
        b"a",
        b" 007 ",
        b"",
        b"NA",
        b'"NA"',
        b'""',
        b"none",
        b"\xc3\xa9",
        b"\xef\xbb\xbfa",
    ] * 9
    strings += [
        b'"a,b"',
        b'"a""b"',
        b'"a\nb"',
        b'"\r\n"',
        b'",\n,"',
        b"a\\",
        b"\0",
        b'"\0,"',
    ] * 3
    strings += [b'a"b', b'"a', b'a"', b'"a"b', b"a\rb", b"a,b", b"a\nb", b"\n\n"]
    numbers = [
        b"1",
        b"-0",
        b"0.1",
        b'"2.5"',
        b"9007199254740993",
        b"0.30000000000000004",
        b"",
    ] * 9
    numbers += [
        b"NaN",
        b"12.",
        b".5",
        b"+2",
        b" 3 ",
        b"1e999",
        b"inf",
        b"5d",
        b"$1",
        b"9" * 30,
    ]
    dates = [b"2016-02-29", b"1999-12-31", b"null"] * 9
    dates += [
        b"2015-02-29",
        b"2016-13-01",
        b"2016-00-00",
        b"2016-3-5",
        b"2016",
        b"1800-01-01",
    ]
    value_pools = [
        strings,
        numbers,
        numbers,
        numbers,
        strings,
        strings,
        strings,
        strings,
        dates,
        strings,
    ]
    input_dir.mkdir()
    for file_no, last_line in enumerate([b"", b"\xff,1,1,1,,,,,,", b'"open']):
        records = [b",".join(map(rng.choice, value_pools)) for _ in range(500)]
        lines = [HEADER + b",loaded_on,sku", *records]
        content = b"".join(line + rng.choice([b"\n", b"\r\n"]) for line in lines)
        (input_dir / f"{file_no}.csv").write_bytes(content + last_line)

    classified_df = deliveries.classify_records(
        read_files(spark, {"transactions": str(input_dir)})
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    with override_split_size(spark, split_bytes), session_conf(spark, arrow_conf):
        actual_df = read_csv_exports(
            spark, str(input_dir), TRANSACTIONS, f"{tmp_path}/held"
        )
    expected_df = deliveries.typed_records(classified_df, TRANSACTIONS)
    actual, expected = (
        [repr(tuple(row)) for row in df.collect()] for df in (actual_df, expected_df)
    )
    assert len(actual) > 1000 and sorted(actual) == sorted(expected)
    columns = ("file_name", "row_id", "first_line", "reason")
    quarantined_df = BatchTable(spark, f"{tmp_path}/held/transactions").read()
    assert_rows_equal(
        quarantined_df.select(*columns),
        deliveries.rejected_records(classified_df).select(*columns),
    )
