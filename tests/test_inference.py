"""Tests for inferring timestamp formats and column types from string values."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roastledger import DateWindow, InputError, SalesAnalysis, Settings, cli
from roastledger.functions.times import compile_time_format, parse_with_format
from roastledger.operators.time_inference import infer_times
from roastledger.operators.type_inference import (
    infer_types,
    merge_types,
    profile_columns,
    with_inferred_types,
)
from roastledger.session import session_conf
from roastledger.sources.feeds import CUSTOMERS, TRANSACTIONS
from roastledger.sources.tables import BatchTable
from roastledger.stores.fact import FactStore
from tests import shop
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal, create_df, add_row_ids

DATE_ORDER_BY_FORMAT = {
    "%m/%d/%y %I:%M %p": "month_first",
    "%-d/%-m/%Y %-H:%M": "day_first",
    "%-m/%-d/%y": "month_first",
    "%d.%m.%Y %H:%M:%S": "day_first",
    "%-d %b %Y": "none",
    "%d-%b-%y": "none",
    " %B %-d, %Y %-I:%M:%S %p ": "none",
    "%Y/%m/%d %H:%M": "none",
    "%Y-%m-%dT%H:%M:%SZ": "none",
}


def test_infer_times_matches_strptime_regardless_of_time_zone(spark):
    offsets = random.Random(0).sample(range(3 * 10**9), 60)
    times = [datetime(1969, 1, 1) + timedelta(seconds=offset) for offset in offsets]
    times += [
        datetime(2016, 3, 13, 2, 30),
        datetime(2068, 2, 29, 12),
        datetime(1969, 5, 5),
    ]
    rows = add_row_ids(
        (fmt, time.strftime(fmt)) for fmt in DATE_ORDER_BY_FORMAT for time in times
    )
    df = create_df(
        spark, "row_id bigint, export string, created_at string", rows
    ).repartition(5)
    with session_conf(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        actual = infer_times(df, F.col("export")).rows.toArrow().to_pylist()
    expected = [
        (
            row_id,
            fmt,
            datetime.strptime(text, fmt.replace("%-", "%")),
            DATE_ORDER_BY_FORMAT[fmt],
        )
        for row_id, fmt, text in rows
    ]
    assert_rows_equal([row.values() for row in actual], expected)


def test_date_order_uses_majority_vote_and_treats_ties_as_ambiguous(spark):
    exports = {
        "outvoted": ["13/1/2016", "13/1/2016", "1/13/2016", "2/1/2016", "31/31/2016"],
        "tied": ["13/1/2016", "1/13/2016", "2016-01-13"],
        None: ["5/5/2016", "5 MAR 2016"],
        "broken": [
            None,
            "",
            "2/30/2016",
            "1/2/16 13:00 PM",
            "1/2/2016 1:00:60",
            "5 Mrz 2016",
        ],
    }
    rows = add_row_ids(
        (name, text) for name, texts in exports.items() for text in texts
    )
    df = create_df(spark, "row_id bigint, export string, created_at string", rows)
    inferred = infer_times(df, F.col("export"))
    assert_rows_equal(
        inferred.report,
        [
            ("outvoted", 5, 1, 2, "day_first", 0, 2),
            ("tied", 3, 1, 1, "ambiguous", 2, 2),
            (None, 2, 0, 0, "ambiguous", 1, 1),
            ("broken", 6, 0, 0, "none", 0, 6),
        ],
    )
    days = {1: (1, 13), 2: (1, 13), 4: (1, 2), 8: (1, 13), 10: (3, 5)}
    parsed_df = inferred.rows.dropna(subset="created_at").select("row_id", "created_at")
    assert_rows_equal(
        parsed_df, [(row_id, datetime(2016, *day)) for row_id, day in days.items()]
    )
    assert_rows_equal(inferred.refused, [rows[5], rows[6], rows[8]])


def test_explicit_format_supports_month_names_am_pm_and_optional_sections(spark):
    texts = [
        "5 March 68",
        "5 march 69 12:07 am",
        "5 March 16 12:07",
        "5 Mar 16",
        "5 March 16 7",
    ]
    parsed = parse_with_format(F.col("text"), "D MMMM YY[ H:MM[ AM]]")
    times = [
        row[0]
        for row in create_df(spark, "text string", zip(texts)).select(parsed).collect()
    ]
    expected = [
        datetime(2068, 3, 5),
        datetime(1969, 3, 5, 0, 7),
        datetime(2016, 3, 5, 12, 7),
    ]
    assert times == [*expected, None, None]


@pytest.mark.parametrize("form", ["D/M/YY[ H", "D/M/YY]", "D/M[/YY]", "MMM MM D YY"])
def test_compile_time_format_rejects_invalid_formats(form):
    with pytest.raises(ValueError, match="time form"):
        compile_time_format(form)


def test_per_file_time_inference_is_opt_in(spark, tmp_path):
    files = {
        "eu": ["25/3/2015", "1/4/2015"],
        "us": ["5/25/15 2:07 PM"],
        "unclear": ["6/7/2015"],
    }
    (tmp_path / "customers.csv").mkdir()
    for name, texts in files.items():
        shop.write_csv_input(
            tmp_path / "customers.csv" / name, CUSTOMERS, list(zip(texts, texts))
        )

    def get_signup_months(**settings):
        analysis = SalesAnalysis.from_folder(spark, str(tmp_path), Settings(**settings))
        growth = analysis.customer_growth.where("new_customers > 0")
        return sorted(row.month_end.month for row in growth.collect())

    assert get_signup_months() == [1, 6]
    with pytest.raises(InputError, match="unclear shows whether the day or the month"):
        get_signup_months(infer_times=True)
    for _ in range(2):
        assert get_signup_months(infer_times=True, quarantine=f"{tmp_path}/held") == [
            3,
            4,
            5,
        ]
    quarantined_df = (
        BatchTable(spark, f"{tmp_path}/held/customers")
        .read()
        .select("record_text", "reason")
    )
    assert_rows_equal(quarantined_df, [("6/7/2015,6/7/2015", "ambiguous day order")])
    window_with_format = DateWindow(time_forms=("D/M/YYYY",))
    assert get_signup_months(infer_times=True, window=window_with_format) == [
        3,
        4,
        5,
        7,
    ]


def test_streaming_rejects_time_inference_to_avoid_dropping_rows(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "follow",
                "fact",
                f"--inbox={tmp_path}",
                f"--output={tmp_path}",
                "--infer-times",
            ]
        )
    assert "use --time-form" in capsys.readouterr().err


SAMPLES_BY_TYPE = {
    "empty": [[None, None]],
    "boolean": [["TRUE", "false"], ["True", None]],
    "bigint": [["0", " -12 "], ["+7", str(2**63 - 1)], [str(-(2**63)), None]],
    "double": [["1", "0.5"], ["12.", ".5"], [str(2**63), "1"], ["1e999", "-1E-3"]],
    "string": [
        ["007", "8"],
        ["-01.5", "1"],
        ["true", "1"],
        ["1d", "2"],
        ["1\n", "1"],
        ["٣", "1"],
    ],
}


def test_infers_narrowest_lossless_type(spark):
    cases = [
        (dtype, values)
        for dtype, columns in SAMPLES_BY_TYPE.items()
        for values in columns
    ]
    names = [f"c.{i}" for i in range(len(cases))]
    df = create_df(
        spark, ", ".join(f"`{n}` string" for n in names), zip(*(v for _, v in cases))
    )
    assert list(infer_types(df.repartition(2), names).values()) == [
        dtype for dtype, _ in cases
    ]
    for raw, typed in zip(df.collect(), with_inferred_types(df, names).collect()):
        assert [value is None for value in typed] == [value is None for value in raw]


def test_single_nonconforming_value_widens_inferred_type(spark):
    id_col = F.col("id")
    columns = {
        name: F.when(id_col == 99_999, outlier).otherwise(id_col.cast("string"))
        for name, outlier in (("code", "007"), ("weight", "2.5"))
    }
    df = spark.range(100_000, numPartitions=7).withColumns(columns)
    assert infer_types(df, list(columns)) == {"code": "string", "weight": "double"}


def test_profile_columns_reports_types_and_stats_per_group(spark):
    rows = [("a", "1.5", "TRUE"), ("a", "1.50", "true"), ("a", None, "false")]
    rows += [(None, "é", str(2**63 - 1)), (None, "Z", str(2**63 - 1)), ("", None, None)]
    profile = profile_columns(
        create_df(spark, "shop string, x string, y string", rows), "xy", ["shop"]
    )
    assert_rows_equal(
        profile,
        [
            ("a", "x", "double", 2, 1, 3.0, None),
            ("a", "y", "boolean", 3, 2, 2.0, None),
            (None, "x", "string", 2, 2, None, "Z"),
            (None, "y", "bigint", 2, 1, 2.0**64, None),
            *(("", name, "empty", 0, 0, None, None) for name in "xy"),
        ],
    )


def test_high_cardinality_column_is_profiled_in_bounded_partitions(spark, tmp_path):
    zero = F.when(F.col("id") % 2 == 0, "-0.0").otherwise("0")
    df = spark.range(60_000).select(F.col("id").cast("string"), zero.alias("zero"))
    small_partition_conf = session_conf(
        spark, {"spark.roastledger.partBytes": "100000"}
    )
    with small_partition_conf, logged_tasks(spark, tmp_path) as tasks:
        profile = profile_columns(df, ["id", "zero"]).collect()
    id_profile = ("id", "bigint", 60_000, 60_000, float(sum(range(60_000))), None)
    assert_rows_equal(profile, [id_profile, ("zero", "double", 60_000, 1, 0.0, None)])
    assert max(task.received for task in tasks) < 4_000


def test_type_inference_for_extra_fact_columns_is_opt_in(spark, tmp_path):
    header = ",".join(field.header for field in TRANSACTIONS.required)
    (tmp_path / "transactions.csv").write_text(
        f"{header},customer_id,till,zip,gift,cost\n"
        "2016-03-05,CSBRA12WB,1,15,15,DTC,,42,7,02134,True,NA\n"
        "2016-03-06,CSBRA12WB,2,15,30,DTC,,43,8,94110,False,1.25\n"
    )
    dimension = create_df(
        spark, "sku string, unit_lbs double, cost double", [("CSBRA12WB", 0.75, 2)]
    )

    def select_extra_columns(**settings):
        analysis = SalesAnalysis.from_folder(spark, str(tmp_path), Settings(**settings))
        fact = analysis.using(dimension).fact
        return fact.select("customer_id", "till", "zip", "gift", "line_cost")

    assert set(dict(select_extra_columns().dtypes).values()) == {"string"}
    expected = [("42", 7, "02134", True, None), ("43", 8, "94110", False, 1.25)]
    assert_rows_equal(select_extra_columns(infer_types=True), expected)


def test_merged_per_row_types_match_whole_column_inference(spark):
    cases = [
        (dtype, values)
        for dtype, columns in SAMPLES_BY_TYPE.items()
        for values in columns
    ]
    names = [f"c{i}" for i in range(len(cases))]
    schema = ", ".join(f"{name} string" for name in names)
    rows = zip(*(v for _, v in cases))
    row_types = [infer_types(create_df(spark, schema, [row]), names) for row in rows]
    for ordered in (row_types, row_types[::-1]):
        assert list(merge_types(ordered).values()) == [dtype for dtype, _ in cases]


def test_fact_store_merges_extra_column_types_across_batches(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    dimension = create_df(spark, "sku string, unit_lbs double", [("CSBRA05WB", 5)])
    batches = ({"till": 7, "tip": 1, "gift": True}, {"till": "007", "tip": 0.5})
    for batch_id, extras in enumerate(batches):
        df = create_df(spark, TRANSACTIONS, [(batch_id, *shop.TRANSACTION_ROWS[0])])
        store.load(
            batch_id,
            df.withColumns({n: F.lit(v) for n, v in extras.items()}),
            dimension,
        )
    assert_rows_equal(
        store.read().select("till", "tip", "gift"),
        [("7", 1.0, True), ("007", 0.5, None)],
    )
