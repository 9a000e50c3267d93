"""Tests for CSV input and output, export jobs and the CLI."""

import csv
import json

import pytest

from roastledger import InputError, SalesAnalysis, cli, exports
from roastledger.session import session_conf
from roastledger.sources import folders
from roastledger.sources.csv_files import read_csv_feed, read_csv_text, write_csv
from roastledger.sources.deliveries import receive
from roastledger.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    FEEDS,
    SKU_LIST,
    TRANSACTIONS,
)
from roastledger.sources.tables import BatchTable
from roastledger.streaming.aggregates import LiveSummaries
from tests import shop
from tests.support import assert_rows_equal, create_df, add_row_ids, write_parquet_file


def read_csv_parts(csv_dir):
    """Return the header and records of a CSV output, in part file order."""
    header, records = None, []
    for part_path in sorted(csv_dir.glob("part-*.csv")):
        with open(part_path, newline="", encoding="utf-8") as file:
            header, *part_records = csv.reader(file)
        records += part_records
    return header, records


def published(output_dir):
    return {
        path.name: read_csv_parts(path) for path in (output_dir / "current").iterdir()
    }


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    strings = [
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "back\\",
        "#1",
        "\ttab",
        "珈琲",
    ]
    skus_df = create_df(
        spark, "sku string, item_name string", zip(strings, strings)
    ).coalesce(1)
    write_csv(skus_df, str(tmp_path / "skus"))
    assert_rows_equal(
        read_csv_feed(spark, str(tmp_path / "skus"), SKU_LIST),
        add_row_ids(zip(strings, strings)),
    )


def test_csv_output_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [("", None), (None, "NA")]
    write_csv(create_df(spark, "a string, b string", rows), str(tmp_path / "out"))
    assert_rows_equal(read_csv_text(spark, str(tmp_path / "out")), rows)


def test_columns_are_resolved_by_name_and_cast_to_declared_types(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text(
        "\ufeffunit_type,till.no,source,line_item_net_sales,price,quantity,sku,created_at,sku,,\r\n"
        "N/A,007,DTC,NaN,$14.50, 2 ,0012,3/5/2016,ignored\r\n"
        "Cafe\r\n",
        encoding="utf-8",
    )
    first_row, short_row = sorted(
        read_csv_feed(spark, str(path), TRANSACTIONS).collect()
    )
    assert first_row[:11] == (
        1,
        "3/5/2016",
        "0012",
        2.0,
        None,
        None,
        "DTC",
        None,
        None,
        None,
        None,
    )
    assert (first_row["till.no"], short_row.unit_type, short_row.sku) == (
        "007",
        "Cafe",
        None,
    )


def test_row_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    for name, ids in {
        "a": range(1, 6),
        "b": range(6, 900),
        "c": range(900, 1000),
    }.items():
        records = "".join(f"{n},2016-01-01\n" for n in ids)
        (tmp_path / f"{name}.csv").write_text("customer_id,created_at\n" + records)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv_feed(spark, str(tmp_path), CUSTOMERS)
    assert_rows_equal(
        df.select("row_id", "customer_id"), [(n, str(n)) for n in range(1, 1000)]
    )


def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,created_at\n1,2016-01-01\n")
    (tmp_path / "b.csv").write_text("till,created_at,customer_id\n7,2016-02-02,2\n")
    expected = [(1, "1", "2016-01-01", None), (2, "2", "2016-02-02", "7")]
    assert_rows_equal(read_csv_feed(spark, str(tmp_path), CUSTOMERS), expected)
    (tmp_path / "c.csv").write_text("customer,created_at\n3,2016-01-01\n")
    with pytest.raises(InputError, match="c.csv lacks the required columns"):
        read_csv_feed(spark, str(tmp_path), CUSTOMERS)


def test_accepts_header_only_file_and_rejects_empty_file(spark, tmp_path):
    (tmp_path / "quiet.csv").write_text("customer_id,created_at\n")
    (tmp_path / "empty.csv").write_text("")
    assert read_csv_feed(spark, str(tmp_path / "quiet.csv"), CUSTOMERS).count() == 0
    with pytest.raises(InputError, match="lacks the required columns"):
        read_csv_feed(spark, str(tmp_path / "empty.csv"), CUSTOMERS)


def test_sku_list_reads_only_first_two_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text("item_name,sku,listing\nKenya,K1,web\n")
    (tmp_path / "bad.csv").write_text("sku,listing,item_name\nK1,web,Kenya\n")
    assert_rows_equal(
        read_csv_feed(spark, str(tmp_path / "good.csv"), SKU_LIST), [(1, "K1", "Kenya")]
    )
    with pytest.raises(InputError, match="item_name"):
        read_csv_feed(spark, str(tmp_path / "bad.csv"), SKU_LIST)


def test_receive_quarantines_invalid_records_and_returns_valid_records(spark, tmp_path):
    # Synthetic files with malformed records and an invalid header.
    files = {
        "a.csv": ["created_at,customer_id", "2016-01-01,007", "", 'x,"cut', "1,2,3"],
        "b.csv": ["customer,created_at", "008,2016-01-01"],
    }
    rows = add_row_ids(
        ("customers", name, record)
        for name, records in files.items()
        for record in records
    )
    for _ in range(2):
        (valid_df,) = receive(
            create_df(spark, DELIVERIES, rows), [CUSTOMERS], str(tmp_path)
        )
    quarantined_df = BatchTable(spark, str(tmp_path)).read()
    assert_rows_equal(valid_df, [(2, "a.csv", "007", "2016-01-01")])
    assert_rows_equal(
        quarantined_df.select("file_name", "row_id", "record_text", "reason"),
        [
            ("a.csv", 4, 'x,"cut', "broken quoting"),
            ("a.csv", 5, "1,2,3", "more fields than the header"),
            ("b.csv", 7, "008,2016-01-01", "header lacks customer_id"),
        ],
    )


def test_failed_run_preserves_previous_outputs_and_rerun_replaces_them(
    spark, tmp_path, monkeypatch
):
    input_dir = shop.write_csv_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    report = exports.run_full_analysis(spark, input_dir, str(output_dir))
    initial_outputs = published(output_dir)
    assert report["coverage"]["matched_rows"] == 10
    assert report["channel_rows"] == {"b2c": 4, "b2b": 4, "retail": 1}
    assert set(initial_outputs) == set(exports.POUNDS_COLUMNS)
    assert initial_outputs["b2c"][0][:5] == [
        "year",
        "month",
        "origin",
        "source",
        "blend",
    ]
    assert initial_outputs["b2b"][0][:4] == ["year", "month", "origin", "blend"]
    assert_rows_equal(
        exports.read_summaries(spark, str(output_dir)), shop.EXPECTED_SUMMARIES
    )

    def fail_on_retail(df, path):
        if path.endswith("retail"):
            raise OSError("disk gone")
        write_csv(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(exports, "write_csv", fail_on_retail)
        exports.run_full_analysis(spark, input_dir, str(output_dir))
    assert published(output_dir) == initial_outputs
    assert not any((output_dir / "_drafts").iterdir())

    exports.run_full_analysis(spark, input_dir, str(output_dir))
    totals = {
        row[0]: row[1:]
        for row in exports.compute_control_totals(spark, str(output_dir)).collect()
    }
    assert published(output_dir) == initial_outputs
    assert (totals["b2b"], totals["b2b_monthly_series"]) == ((3, 40.0), (4, 50.0))


def test_failed_publish_rolls_back_to_previous_outputs(spark, tmp_path, monkeypatch):
    def publish(text):
        with exports.stage_outputs(spark, str(tmp_path)) as staging_dir:
            folders.write_text(spark, f"{staging_dir}/result", text)

    def fail_on_staging_rename(spark, source, target, original_rename=folders._rename):
        if "_drafts" in source:
            raise OSError("disk gone")
        original_rename(spark, source, target)

    publish("old")
    monkeypatch.setattr(folders, "_rename", fail_on_staging_rename)
    with pytest.raises(OSError, match="disk gone"):
        publish("new")
    assert (tmp_path / "current" / "result").read_text() == "old"


def test_channel_outputs_are_sorted_across_part_files(sample, tmp_path, as_if_large):
    exports.export_summaries(sample, str(tmp_path))
    assert len(list(tmp_path.glob("current/b2c/part-*"))) > 1
    for _, records in published(tmp_path).values():
        sort_keys = [
            (int(year), int(month), *rest[:-2]) for year, month, *rest in records
        ]
        assert sort_keys == sorted(sort_keys)
    assert_rows_equal(
        exports.read_summaries(sample.spark, str(tmp_path)), sample.summaries
    )


def test_cli_builds_channel_fact_table_from_exported_dimension(spark, tmp_path, capsys):
    input_dir = shop.write_csv_inputs(tmp_path / "in")
    dimension_dir = tmp_path / "a"
    fact_dir = tmp_path / "b"
    cli.main(["dimension", f"--input={input_dir}", f"--output={dimension_dir}"])
    capsys.readouterr()
    options = [f"--dimension={dimension_dir}", "--channel=b2b", "--end=2015-03-01"]
    cli.main(["fact", f"--input={input_dir}", f"--output={fact_dir}", *options])
    report = json.loads(capsys.readouterr().out)
    fact_df = spark.read.parquet(f"{report['output']}/current/sales_fact")
    assert (report["rows"], report["coverage"]["unmatched_lines"]) == (2, 1)
    assert_rows_equal(fact_df.select("row_id", "lbs"), [(1, 10.0), (2, 15.0)])


def test_cli_writes_report_by_name(spark, tmp_path):
    input_dir = shop.write_csv_inputs(tmp_path / "in")
    cli.main(
        ["report", "customer_growth", f"--input={input_dir}", f"--output={tmp_path}"]
    )
    growth_df = spark.read.parquet(f"{tmp_path}/current/customer_growth")
    assert sorted(row.customers for row in growth_df.collect()) == [1, 2, 2, 4]


def test_cli_loads_each_csv_delivery_exactly_once(spark, tmp_path, capsys):
    exports.export_dimension(shop.build_analysis(spark), f"{tmp_path}/skus")
    header = ",".join(field.header for field in TRANSACTIONS.required)
    for day, row_count in ((5, 100), (6, 120)):
        lines = [header] + [f"2016-03-0{day},CSBRA12WB,1,15,15,DTC,"] * row_count
        (tmp_path / f"{day}.csv").write_text("\n".join(lines))
    options = [f"--dimension={tmp_path}/skus", f"--output={tmp_path}/fact"]
    for batch_id, day, expected_count in (
        (0, 5, 100),
        (1, 6, 220),
        (1, 6, 220),
        (2, 5, 220),
    ):
        cli.main(
            [
                "load",
                f"--batch={batch_id}",
                f"--transactions={tmp_path}/{day}.csv",
                *options,
            ]
        )
        assert json.loads(capsys.readouterr().out)["finished_batches"] == list(
            range(batch_id + 1)
        )
        assert spark.read.parquet(f"{tmp_path}/fact").count() == expected_count


def test_ledger_refreshes_from_deliveries_with_arbitrary_file_names(
    spark, tmp_path, capsys
):
    options = [f"--output={tmp_path}/ledger"]
    for file_no, feed in enumerate(FEEDS):
        shop.write_csv_input(
            tmp_path / f"export {file_no}.txt", feed, shop.INPUTS[feed.name]
        )
        options.append(
            f"--{feed.name.replace('_', '-')}={tmp_path}/export {file_no}.txt"
        )
    cli.main(["refresh", *options])
    first_report = json.loads(capsys.readouterr().out)

    shop.write_csv_input(
        tmp_path / "new items", SKU_LIST, [("CSBRA08WB", "Brazil 8oz")]
    )
    sale = ("2016-05-01", "CSBRA08WB", 4, 6, 24, "Wholesale", None)
    shop.write_csv_input(tmp_path / "new sales", TRANSACTIONS, [sale])
    delivery_options = [
        f"--sku-list={tmp_path}/new items",
        f"--transactions={tmp_path}/new sales",
    ]
    cli.main(["refresh", options[0], *delivery_options])
    second_report = json.loads(capsys.readouterr().out)
    new_summary = (
        "b2b",
        2016,
        5,
        "Brazil",
        None,
        "Single",
        "medium",
        "Evergreen",
        2.0,
        12.0,
    )
    assert_rows_equal(
        exports.read_summaries(spark, first_report["output"]), shop.EXPECTED_SUMMARIES
    )
    assert_rows_equal(
        exports.read_summaries(spark, second_report["output"]),
        [*shop.EXPECTED_SUMMARIES, new_summary],
    )
    assert [
        report["coverage"]["matched_rows"] for report in (first_report, second_report)
    ] == [10, 11]


def test_rejects_input_present_as_both_csv_and_parquet(spark, tmp_path):
    input_dir = shop.write_csv_inputs(tmp_path)
    write_parquet_file(tmp_path / "transaction_lines.parquet", TRANSACTIONS, [])
    with pytest.raises(InputError, match="Both .*parquet and .*csv exist"):
        SalesAnalysis.from_folder(spark, input_dir).input(TRANSACTIONS)


def test_cli_streams_summaries_from_inbox(spark, tmp_path):
    input_dir = shop.write_csv_inputs(tmp_path / "in")
    output_dir = f"{tmp_path}/live"
    write_parquet_file(
        tmp_path / "new" / "1.parquet", TRANSACTIONS, add_row_ids(shop.TRANSACTION_ROWS)
    )
    options = [
        f"--input={input_dir}",
        f"--inbox={tmp_path}/new",
        f"--output={output_dir}",
    ]
    cli.main(["follow", "summaries", *options])
    assert_rows_equal(LiveSummaries(spark, output_dir).read(), shop.EXPECTED_SUMMARIES)


def test_missing_input_fails_run_before_writing_output(spark, tmp_path, capsys):
    input_dir = shop.write_csv_inputs(tmp_path / "in", without="customers")
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", f"--input={input_dir}", f"--output={tmp_path}/out"])
    assert exc_info.value.code == 1
    assert "customers.csv does not exist" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
