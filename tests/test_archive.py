"""Tests for the raw transaction archive and its zone map."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roastledger import DateWindow, InputError, SalesAnalysis, Settings, cli, exports
from roastledger.operators.time_filter import filter_to_window
from roastledger.sources.archive import SalesArchive
from roastledger.sources.feeds import FEEDS, TRANSACTIONS
from roastledger.stores.fact import FactStore
from tests import shop
from tests.support import assert_rows_equal, create_df, add_row_ids

APRIL = DateWindow(date(2016, 4, 1), date(2016, 5, 1))


def arrivals(spark, *lines):
    """Build a DataFrame of $10 transactions from (timestamp string, load date) pairs."""
    rows = [
        (created_at, "K", 1, 10, 10, None, None, None, None, loaded_on)
        for created_at, loaded_on in lines
    ]
    return create_df(spark, TRANSACTIONS, add_row_ids(rows))


def test_month_query_skips_files_and_includes_late_arriving_rows(
    sample, tmp_path, capsys
):
    lines_df = sample.input(TRANSACTIONS)
    archive = SalesArchive(sample.spark, str(tmp_path))
    archive.add(0, lines_df, file_lines=300)
    april_df = archive.lines(APRIL)
    skip_stats = archive.skipping(APRIL)
    assert_rows_equal(
        april_df,
        lines_df.join(filter_to_window(lines_df, APRIL), "row_id", "left_semi"),
    )
    assert april_df.where("loaded_on > '2016-06-01'").count() > 0

    matching_file_count = april_df.select(F.input_file_name()).distinct().count()
    assert (
        len(april_df.inputFiles()) == skip_stats["files_opened"] == matching_file_count
    )
    assert skip_stats["files_skipped"] > 5 * matching_file_count
    april_df.explain("formatted")
    assert "GreaterThanOrEqual(_sold_on,2016-04-01)" in capsys.readouterr().out


def test_segments_are_pruned_by_months_present_not_min_max_range(spark, tmp_path):
    march = date(2016, 3, 9)
    may = date(2016, 5, 1)
    june = date(2016, 6, 30)
    lines = [("1970-01-01", march), ("2099-12-31", march), ("4/30/2016 23:59", may)]
    lines += [
        ("2016-05-01", may),
        ("pending", june),
        ("2016-04-01", None),
        (None, None),
    ]
    archive = SalesArchive(spark, str(tmp_path / "sales [raw]"))
    archive.add(0, arrivals(spark, *lines))
    mid_april = DateWindow(date(2016, 4, 10), date(2016, 4, 11))
    late_segment = (
        date(2016, 5, 31),
        2,
        datetime(2016, 4, 30, 23, 59),
        datetime(2016, 5, 1),
    )
    undated_segment = (None, 2, datetime(2016, 4, 1), datetime(2016, 4, 1))
    expected = [
        (1, *late_segment, 1, 10.0),
        (1, *undated_segment, 1, 10.0),
        (2, *late_segment, 0, 0.0),
    ]
    assert_rows_equal(
        archive.look_up([APRIL, mid_april]), [*expected, (2, *undated_segment, 0, 0.0)]
    )
    skip_stats = archive.skipping(mid_april)
    assert [skip_stats[f"segments_{status}"] for status in ("opened", "skipped")] == [
        2,
        2,
    ]
    assert skip_stats["files_opened"] == 0 and archive.lines(mid_april).collect() == []


def test_adding_batch_is_idempotent_and_does_not_read_other_batches(
    spark, tmp_path, interrupt
):
    archive = SalesArchive(spark, str(tmp_path))
    archive.add(0, arrivals(spark, ("2016-03-05", date(2016, 3, 6))))
    archive.add(1, arrivals(spark))
    archive.add(2, arrivals(spark, ("2016-04-05", date(2016, 4, 6))))
    # Corrupt the first batch's data files so that any attempt to read them fails.
    for file in tmp_path.glob("batch=0/lines/*/*.parquet"):
        file.write_bytes(b"unreadable")
    late_df = arrivals(spark, ("2016-04-06", date(2016, 9, 1))).withColumn(
        "till", F.lit(7)
    )
    interrupt(archive.add, 3, late_df)
    assert archive.lines(APRIL).count() == 1
    for _ in range(2):
        archive.add(3, late_df)
    april_df = archive.lines(APRIL).select("created_at", "till")
    assert_rows_equal(april_df, [("2016-04-05", None), ("2016-04-06", 7)])


def test_rejects_zone_map_built_with_different_timestamp_formats(spark, tmp_path):
    lines_df = arrivals(spark, ("5 Apr 2016", None))
    SalesArchive(spark, str(tmp_path), ["D MMM YYYY"]).add(0, lines_df)
    assert SalesArchive(spark, str(tmp_path), ["D MMM YYYY"]).lines(APRIL).count() == 1
    with pytest.raises(InputError, match="D MMM YYYY"):
        SalesArchive(spark, str(tmp_path)).lines(replace(APRIL, end=date(2016, 4, 2)))
    with pytest.raises(InputError, match="D MMM YYYY"):
        SalesArchive(spark, str(tmp_path)).add(1, lines_df)


def test_cli_builds_summaries_from_archive(spark, tmp_path: Path, capsys):
    all_inputs = shop.write_csv_inputs(tmp_path / "all")
    cli.main(
        [
            "archive",
            f"--input={all_inputs}",
            f"--output={tmp_path}/archive",
            "--batch=0",
        ]
    )
    assert json.loads(capsys.readouterr().out)["finished_batches"] == [0]
    other_inputs = shop.write_csv_inputs(tmp_path / "others", without="transactions")
    options = [
        f"--input={other_inputs}",
        f"--archive={tmp_path}/archive",
        f"--output={tmp_path}/out",
    ]
    cli.main(["summaries", *options])
    assert_rows_equal(
        exports.read_summaries(spark, f"{tmp_path}/out"), shop.EXPECTED_SUMMARIES
    )


def archive_files(base_dir: Path, batches: list[list[tuple]], *options: str) -> str:
    """Archive one CSV file per batch. Each row is (`created_at`, `till`, `weight`, `gift`)."""
    header = [
        *(field.header for field in TRANSACTIONS.required),
        "till",
        "weight",
        "gift",
    ]
    for batch_id, rows in enumerate(batches):
        records = [
            header,
            *([created_at, "K,1,10,10,DTC,", *extras] for created_at, *extras in rows),
        ]
        (base_dir / f"{batch_id}.csv").write_text(
            "".join(f"{','.join(r)}\n" for r in records)
        )
        path_options = [
            f"--transactions={base_dir}/{batch_id}.csv",
            f"--output={base_dir}/archive",
        ]
        cli.main(["archive", *path_options, f"--batch={batch_id}", *options])
    return f"{base_dir}/archive"


def read_april_transactions(spark, archive_path: str, **settings):
    analysis = SalesAnalysis.from_folder(
        spark, None, Settings(APRIL, archive=archive_path, **settings)
    )
    return analysis.input(TRANSACTIONS)


def test_row_ids_and_type_inference_span_all_csv_batches(spark, tmp_path):
    batches = [
        [("2016-04-01", "+7", "1", "True")],
        [("2016-09-01", "007", "2.5", "")],
        [("2016-04-02", "8", "3", "false")],
    ]
    archive_path = archive_files(tmp_path, batches, "--infer-types")
    # Corrupt September's files: type inference must account for them without rereading them.
    for file in tmp_path.glob("archive/batch=1/lines/*/*.parquet"):
        file.write_bytes(b"unreadable")
    typed_df = read_april_transactions(spark, archive_path, infer_types=True).select(
        "row_id", "till", "weight", "gift"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert_rows_equal(typed_df, [(1, "+7", 1.0, True), (3, "8", 3.0, False)])
    raw_df = read_april_transactions(spark, archive_path).select(
        "till", "weight", "gift"
    )
    assert_rows_equal(raw_df, [("+7", "1", "True"), ("8", "3", "false")])


def test_preserves_values_when_column_type_differs_across_batches(spark, tmp_path):
    archive = SalesArchive(spark, str(tmp_path))
    line_df = arrivals(spark, ("2016-04-05", None))
    for batch_id, till in enumerate((7, "007", True)):
        archive.add(batch_id, line_df.withColumn("till", F.lit(till)))
    for infer_types in (False, True):
        assert_rows_equal(
            archive.lines(APRIL, infer_types).select("till"), zip(("7", "007", "true"))
        )


def test_zone_map_uses_inferred_timestamps_and_raw_strings_are_preserved(
    spark, tmp_path
):
    raw_timestamps = ["25/3/2016", "1/4/2016", "4/1/2016", "5 Apr 2016 2:07 PM"]
    archive_path = archive_files(tmp_path, [list(zip(raw_timestamps))], "--infer-times")
    april_df = filter_to_window(
        read_april_transactions(spark, archive_path, infer_times=True), APRIL
    ).select("created_at")
    assert_rows_equal(
        april_df, [(datetime(2016, 4, 1),), (datetime(2016, 4, 5, 14, 7),)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{archive_path}/batch=0/lines").select("created_at"),
        zip(raw_timestamps),
    )
    with pytest.raises(InputError, match="with inferred times"):
        read_april_transactions(spark, archive_path)


def test_incremental_load_from_archive_adds_only_new_rows(spark, tmp_path):
    input_dir = shop.write_parquet_inputs(tmp_path / "in")
    archive = SalesArchive(spark, f"{tmp_path}/raw")
    other_feeds = (feed for feed in FEEDS if feed is not TRANSACTIONS)
    path_options = [
        f"--{feed.name.replace('_', '-')}={input_dir}/{feed.table}.parquet"
        for feed in other_feeds
    ]
    path_options += [f"--archive={tmp_path}/raw", f"--output={tmp_path}/fact"]
    for batch_id in range(2):
        line_df = create_df(
            spark, TRANSACTIONS, add_row_ids([shop.TRANSACTION_ROWS[batch_id]])
        )
        archive.add(batch_id, archive.after_stored_lines(line_df))
        cli.main(["load", *path_options, f"--batch={batch_id}"])
    fact_df = FactStore(spark, f"{tmp_path}/fact").read()
    assert_rows_equal(fact_df.select("row_id", "lbs"), [(1, 10.0), (2, 15.0)])
