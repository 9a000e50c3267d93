"""Tests for publishing outputs and stores on object storage without directory renames."""

import json
from datetime import date
from itertools import repeat
from pathlib import Path

import pytest

from roastledger import DateWindow, Settings, cli, exports
from roastledger.session import session_conf
from roastledger.sources import folders, publishing
from roastledger.sources.archive import SalesArchive
from roastledger.sources.feeds import TRANSACTIONS
from roastledger.sources.tables import BatchTable, KeyedTable
from roastledger.stores.ledger import Ledger
from tests import shop
from tests.support import assert_rows_equal, create_df, add_row_ids
from tests.test_deltas import delivery
from tests.test_releases import FakeObjectStore

LOG_PUBLISH_CONF = {publishing.METHOD_KEY: publishing.LOG}


@pytest.fixture
def bucket(spark, tmp_path, monkeypatch) -> str:
    """Return a local path that simulates an object store and rejects renames and deletes."""
    bucket_path = str(tmp_path / "bucket")

    def fake_resolve(spark, path, original=folders._resolve):
        file_system, resolved_path = original(spark, path)
        in_bucket = path.startswith(bucket_path)
        return (
            FakeObjectStore(file_system, repeat(1)) if in_bucket else file_system
        ), resolved_path

    monkeypatch.setattr(folders, "_resolve", fake_resolve)
    monkeypatch.setattr(folders, "scheme_of", lambda spark, path: "s3a")
    return bucket_path


def publish(spark, output_dir, text):
    with exports.stage_outputs(spark, output_dir) as staging_dir:
        for name in "ab":
            folders.write_text(spark, f"{staging_dir}/{name}", text)


def read_output_texts(output_dir: str) -> list[str]:
    return [Path(output_dir, name).read_text() for name in "ab"]


@pytest.mark.parametrize("stored_files, visible", [(1, "old"), (2, "old"), (3, "new")])
def test_publish_is_atomic_when_connection_drops_after_any_write(
    spark, bucket, monkeypatch, stored_files, visible
):
    publish(spark, bucket, "old")
    old_output_dir = exports.resolve_current_outputs(spark, bucket)
    written_paths = []

    def flaky_write_text(spark, path, text, original=folders.write_text):
        original(spark, path, text)
        written_paths.append(path)
        if len(written_paths) == stored_files:
            raise OSError("connection lost")

    monkeypatch.setattr(folders, "write_text", flaky_write_text)
    with pytest.raises(OSError, match="connection lost"):
        publish(spark, bucket, "new")
    assert read_output_texts(exports.resolve_current_outputs(spark, bucket)) == [
        visible,
        visible,
    ]
    publish(spark, bucket, "again")
    assert read_output_texts(exports.resolve_current_outputs(spark, bucket)) == [
        "again",
        "again",
    ]
    assert read_output_texts(old_output_dir) == ["old", "old"]
    assert len(publishing.unused_attempts(spark, bucket)) == 2


def test_second_concurrent_commit_of_same_batch_is_rejected(spark, bucket):
    with pytest.raises(FileExistsError), publishing.publishing(
        spark, bucket, "batch=0"
    ):
        with publishing.publishing(spark, bucket, "batch=0") as first_commit_dir:
            folders.write_text(spark, f"{first_commit_dir}/a", "")
    assert publishing.published(spark, bucket) == {"batch=0": first_commit_dir}


def test_unknown_publish_method_is_rejected(spark, tmp_path):
    with session_conf(spark, {publishing.METHOD_KEY: "copy"}), pytest.raises(
        ValueError
    ):
        publish(spark, str(tmp_path), "text")


def test_table_switches_from_rename_to_commit_log_and_hides_uncommitted_batches(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path / "lines[1]"))

    def create_batch_df(*rows):
        return create_df(spark, "shop string, n int", rows)

    table.append(0, create_batch_df(("a", 0)), partition_by="shop")
    with session_conf(spark, LOG_PUBLISH_CONF):
        table.append(1, create_batch_df(("a", 1), ("b", 2)), partition_by="shop")
    with pytest.raises(KeyboardInterrupt):
        with publishing.publishing(spark, table.folder, "batch=2") as staging_dir:
            create_batch_df(("a", -1)).write.partitionBy("shop").parquet(staging_dir)
            raise KeyboardInterrupt
    for batch_id, rows in ((2, [("b", 3)]), (1, [("a", -1)]), (10, [])):
        table.append(batch_id, create_batch_df(*rows), partition_by="shop")

    assert table.batches() == [0, 1, 2, 10]
    assert [path.name for path in Path(table.folder).glob("batch=*")] == ["batch=0"]
    assert table.read([1]).dtypes == table.read([0]).dtypes
    expected = [(0, "a", 0), (1, "a", 1), (1, "b", 2), (2, "b", 3)]
    assert_rows_equal(table.read_widened().select("batch", "shop", "n"), expected)
    assert table.read([10]).isEmpty()


def test_upsert_and_compaction_work_without_renames(spark, bucket):
    table = KeyedTable(spark, bucket, ["key"], compact_every=2)
    for rows in ([("a", 1), (None, 1)], [("a", 2)], [(None, 3)]):
        table.upsert(create_df(spark, "key string, n int", rows))
    assert_rows_equal(table.read(), [("a", 2), (None, 3)])


def test_archive_works_without_renames(spark, bucket):
    archive = SalesArchive(spark, bucket)
    archive.add(0, create_df(spark, TRANSACTIONS, add_row_ids(shop.TRANSACTION_ROWS)))
    march_df = archive.lines(DateWindow(date(2015, 3, 1), date(2015, 4, 1)))
    expected = [
        row[:1] for row in shop.TRANSACTION_ROWS if row[0].startswith("2015-03")
    ]
    assert_rows_equal(march_df.select("created_at"), expected)


def test_ledger_rewrites_months_on_window_change_and_releases_without_renames(
    spark, bucket
):
    late_row = ("2015-01-20", "CSBRA05WB", 1, 40, 40, "Wholesale", None)
    Ledger(spark, f"{bucket}/ledger").found(shop.build_analysis(spark))
    new_settings = Settings(DateWindow(date(2015, 1, 16), date(2017, 11, 1)))
    ledger = Ledger(spark, f"{bucket}/ledger", new_settings)
    record = ",".join(map(str, late_row[:-1]))
    report = ledger.refresh(delivery(spark, (TRANSACTIONS, "a.csv", record)))
    assert report["months_rewritten"] == ["2015-01-31", "2017-09-30"]

    rebuilt = shop.build_analysis(
        spark, new_settings, transactions=[*shop.TRANSACTION_ROWS, late_row]
    )
    summaries = rebuilt.summaries.collect()
    assert_rows_equal(exports.read_summaries(spark, ledger.outputs()), summaries)
    assert report["coverage"] == rebuilt.coverage.first().asDict()
    release = ledger.release(f"{bucket}/web")
    assert release.number == 2 and ledger.release(f"{bucket}/web") == release
    expected_b2b = [(row.month, row.sales) for row in summaries if row.channel == "b2b"]
    assert_rows_equal(release.read()["b2b.csv"].select("month", "sales"), expected_b2b)


def test_cli_publishes_with_commit_log_and_reports_output_path(spark, tmp_path, capsys):
    input_dir = shop.write_parquet_inputs(tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    cli.main(
        [
            "summaries",
            f"--input={input_dir}",
            f"--output={output_dir}",
            "--publish-by=log",
        ]
    )
    assert_rows_equal(
        exports.read_summaries(spark, output_dir), shop.EXPECTED_SUMMARIES
    )
    assert not Path(output_dir, "current").exists()
    capsys.readouterr()
    cli.main(["where", f"--output={output_dir}"])
    expected = {
        "published": {"current": exports.resolve_current_outputs(spark, output_dir)},
        "unused": [],
    }
    assert json.loads(capsys.readouterr().out) == expected
