"""Tests for single-file CSV output and atomic releases that need no renames."""

import csv
import json
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roastledger import InputError, cli
from roastledger.sources import folders
from roastledger.sources.csv_files import write_csv_file
from roastledger.sources.releases import Releases
from tests import shop
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal, create_df, add_row_ids


def read_csv_rows(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


class FakeObjectStore:
    """File system wrapper that only allows create, list and read operations.

    Each create consumes a value from `creations` and raises OSError if it is not positive.
    """

    def __init__(self, file_system, creations):
        self._real = file_system
        self._creations = creations

    def __getattr__(self, action):
        allowed_actions = (
            "create",
            "exists",
            "getFileStatus",
            "getUri",
            "listStatus",
            "open",
        )
        assert action in allowed_actions, action
        if action == "create" and next(self._creations) <= 0:
            raise OSError("connection lost")
        return getattr(self._real, action)


def test_parallel_write_produces_single_sorted_csv_with_one_header(
    spark, tmp_path, as_if_large
):
    df = spark.range(8_000).select((F.col("id") * 7919 % 8_000).alias('a "b", c'))
    with logged_tasks(spark, tmp_path / "log") as tasks:
        write_csv_file(df.orderBy(df[0]), f"{tmp_path}/b2c.csv")
    assert read_csv_rows(tmp_path / "b2c.csv") == [
        ['a "b", c'],
        *([str(n)] for n in range(8_000)),
    ]
    assert max(task.received for task in tasks) < 2_000


def test_release_round_trips_special_characters_nulls_and_empty_outputs(
    spark, tmp_path
):
    texts = [
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        "",
        None,
        "NA",
    ]
    df = create_df(
        spark, "n int, text string, lbs double", add_row_ids((t, 1e-7) for t in texts)
    )
    outputs = {"odd + rows.csv": df.orderBy("n"), "rows.csv": df.limit(0)}
    release = Releases(spark, str(tmp_path)).publish(outputs)
    assert [entry.records for entry in release.files.values()] == [len(texts), 0]
    assert read_csv_rows(release.path("rows.csv")) == [["n", "text", "lbs"]]
    written_texts = [
        record[1] for record in read_csv_rows(release.path("odd + rows.csv"))
    ]
    assert written_texts == ["text", *(text or "" for text in texts)]
    populated_df, empty_df = release.read().values()
    assert_rows_equal(
        populated_df.union(empty_df),
        [(n, n, text, 1e-7) for n, text in enumerate(texts, 1)],
    )

    Path(release.path("rows.csv")).write_text("n,te")
    with pytest.raises(InputError, match="no longer has its 11 bytes"):
        release.read()


def test_release_is_atomic_without_renames_at_every_failure_point(
    spark, tmp_path, monkeypatch
):
    releases = Releases(spark, str(tmp_path))

    def publish(text, release_number, creations):
        remaining = count(creations, -1)

        def fake_resolve(spark, path, original=folders._resolve):
            file_system, resolved_path = original(spark, path)
            is_destination = path.startswith(str(tmp_path))
            return (
                FakeObjectStore(file_system, remaining)
                if is_destination
                else file_system
            ), resolved_path

        with monkeypatch.context() as patch:
            patch.setattr(folders, "_resolve", fake_resolve)
            df = create_df(spark, "text string", [(text,)])
            releases.publish({"a.csv": df, "b.csv": df}, release_number)

    def read_texts(release):
        return [read_csv_rows(release.path(name))[1][0] for name in ("a.csv", "b.csv")]

    publish("old", 1, creations=4)
    for creations in range(4):
        with pytest.raises(OSError, match="connection lost"):
            publish("new", 2, creations)
        assert read_texts(releases.current()) == [
            "old",
            "old",
        ] and releases.numbers() == [1]
    publish("new", 2, creations=4)
    publish("again", 1, creations=0)
    assert read_texts(releases.current()) == ["new", "new"] and read_texts(
        releases.get(1)
    ) == ["old", "old"]
    assert not list(tmp_path.rglob("_*"))
    assert releases.restore(1) == releases.current() == releases.get(1)


def test_cli_releases_all_four_dashboard_files(spark, tmp_path, capsys):
    input_dir = shop.write_parquet_inputs(
        tmp_path / "in", sku_list=shop.SKU_LIST_ROWS[::-1]
    )
    cli.main(
        [
            "release",
            f"--input={input_dir}",
            f"--output={tmp_path}/web",
            "--end=2015-03-01",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    expected_counts = {
        "b2c.csv": 2,
        "b2b.csv": 2,
        "retail.csv": 0,
        "encoded_SKUs.csv": 10,
    }
    assert (report["release_no"], report["records"]) == (1, expected_counts)
    assert read_csv_rows(f"{report['output']}/b2b.csv") == [
        [
            "year",
            "month",
            "origin",
            "blend",
            "roast_level",
            "type",
            "sales",
            "unit_price",
        ],
        ["2015", "1", "Brazil", "Single", "medium", "Evergreen", "10.0", "10.0"],
        ["2015", "2", "Brazil", "Single", "medium", "Evergreen", "15.0", "12.0"],
    ]
    skus = [
        record[0] for record in read_csv_rows(f"{report['output']}/encoded_SKUs.csv")
    ]
    documented = shop.SKU_LIST_ROWS[:7]
    undocumented = shop.SKU_LIST_ROWS[7:]
    assert skus == ["sku", *(sku for sku, _ in documented[::-1] + undocumented[::-1])]
