"""Tests for skipping transaction Parquet files in place using a zone map."""

import json
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roastledger import DateWindow, InputError, SalesAnalysis, Settings, cli
from roastledger.sources.feeds import TRANSACTIONS
from roastledger.sources.zone_map import ZoneMap
from tests import shop
from tests.support import assert_rows_equal, add_row_ids, write_parquet_file

APRIL = DateWindow(date(2016, 4, 1), date(2016, 5, 1))
TIMESTAMPS_BY_FILE = {
    "march": ["2016-03-01", "2016-03-31 23:59:59", "1970-01-01", "2099-01-01"],
    "april [1] +%20": ["4/1/2016", "2016-04-30T10:00:00Z"],
    "may": ["2016-05-01", None, "soon", "9 Apr 2016"],
    "june": ["2016-06-02", "2016-04-15"],
    "empty": [],
}


def write_transactions(directory: Path, name: str, timestamps: list) -> None:
    write_parquet_file(
        directory / f"{name}.parquet", TRANSACTIONS, add_row_ids(zip(timestamps))
    )


def opened(df) -> set[str]:
    return {Path(unquote(path)).stem for path in df.inputFiles()}


@pytest.fixture
def folder(tmp_path) -> Path:
    for name, timestamps in TIMESTAMPS_BY_FILE.items():
        write_transactions(tmp_path / "lines.parquet" / "till=7", name, timestamps)
    return tmp_path / "lines.parquet"


def test_prunes_files_by_month_and_includes_late_arriving_rows(spark, folder, tmp_path):
    zone_map = ZoneMap(spark, f"{tmp_path}/zones", [str(folder)])
    assert (zone_map.update(), zone_map.update()) == (5, 0)
    april_df = zone_map.lines(APRIL)
    assert opened(april_df) == {"april [1] +%20", "june"}
    assert april_df.schema == spark.read.parquet(str(folder)).schema
    expected = [(ts, 7) for ts in (*TIMESTAMPS_BY_FILE["april [1] +%20"], "2016-04-15")]
    assert_rows_equal(april_df.select("created_at", "till"), expected)
    assert zone_map.lines(DateWindow(date(2020, 1, 1), date(2021, 1, 1))).isEmpty()
    costs_df = zone_map.scan_costs().where("year(month_end) = 2016")
    assert_rows_equal(
        costs_df.selectExpr("month(month_end)", "lines", "files", "scanned_lines"),
        [(3, 2, 1, 4), (4, 3, 2, 4), (5, 1, 1, 4), (6, 1, 1, 2)],
    )


def test_stale_map_or_changed_timestamp_formats_do_not_drop_rows(
    spark, folder, tmp_path
):
    zone_map = ZoneMap(spark, f"{tmp_path}/zones", [str(folder)])
    assert zone_map.lines(APRIL).count() == 3
    zone_map.update()
    write_transactions(folder / "till=8", "july", ["2016-07-01", "2016-04-02"])
    write_transactions(folder / "till=7", "march", ["2016-04-03"])
    write_transactions(folder / "till=7", "june", ["2016-06-02"])
    assert zone_map.lines(APRIL).count() == 4
    assert zone_map.update() == 3
    assert opened(zone_map.lines(APRIL)) == {"march", "april [1] +%20", "july"}

    settings = Settings(DateWindow(time_forms=("D MMM YYYY",)))
    assert (
        ZoneMap(spark, f"{tmp_path}/zones", [str(folder)], settings)
        .lines(APRIL)
        .count()
        == 5
    )


def test_inferred_timestamps_are_indexed_as_day_first_and_month_first(spark, tmp_path):
    write_transactions(tmp_path, "lines", ["2/3/2016", "25/5/2016", "6/6/2016"])
    paths = [f"{tmp_path}/lines.parquet"]
    settings = Settings(infer_times=True)
    zone_map = ZoneMap(spark, f"{tmp_path}/zones", paths, settings)
    zone_map.update()
    monthly_counts_df = zone_map.zones().selectExpr("month(month_end)", "lines")
    assert_rows_equal(monthly_counts_df, [(2, 1), (3, 1), (5, 1), (6, 1)])
    with pytest.raises(InputError, match="whole exports"):
        zone_map.lines(APRIL)


def test_jobs_use_zone_map_built_by_cli(spark, folder, tmp_path, capsys):
    path_args = [f"--transactions={folder}", f"--output={tmp_path}/zones"]
    cli.main(["index", *path_args, f"--start={APRIL.start}", f"--end={APRIL.end}"])
    metrics = json.loads(capsys.readouterr().out)
    assert [
        metrics[f"files_{status}"] for status in ("mapped", "opened", "skipped")
    ] == [5, 2, 3]

    def read_transactions(path):
        opts = {
            "input_paths": {"transactions": str(path)},
            "zone_map": f"{tmp_path}/zones",
        }
        return SalesAnalysis.from_folder(spark, None, Settings(APRIL, **opts)).input(
            TRANSACTIONS
        )

    assert len(opened(read_transactions(folder))) == 2
    shop.write_csv_input(tmp_path / "lines.csv", TRANSACTIONS, shop.TRANSACTION_ROWS)
    with pytest.raises(InputError, match="Only Parquet"):
        read_transactions(tmp_path / "lines.csv")


@given(
    *2 * [st.sets(st.dates(APRIL.start, APRIL.end), min_size=2, max_size=2).map(sorted)]
)
def test_window_differences_match_symmetric_difference_of_dates(first, second):
    def get_dates(window: DateWindow) -> set[date]:
        return {
            window.start + timedelta(n) for n in range((window.end - window.start).days)
        }

    first = DateWindow(*first)
    second = DateWindow(*second)
    assert set().union(*map(get_dates, first.differences(second))) == get_dates(
        first
    ) ^ get_dates(second)
