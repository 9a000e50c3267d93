"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from roastledger import SalesAnalysis
from roastledger.plans import assortment, matching
from roastledger.session import session_conf
from roastledger.sources.feeds import SKU_LIST, TRANSACTIONS
from roastledger.sources.scratch import spool
from roastledger.stores.fact import FactStore
from tests.support import get_test_data_dir, create_df


@pytest.fixture(scope="module")
def analysis(spark):
    return SalesAnalysis.from_folder(spark, get_test_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def dimension(analysis):
    return spool(analysis.dimension)


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_forecast_avoids_python_udfs_and_cartesian_joins(analysis, plan):
    plan_text = plan(analysis.wholesale_forecast)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize("table", ["summaries", "origin_series"])
def test_monthly_tables_prune_columns_parse_once_and_aggregate_before_shuffle(
    analysis, dimension, plan, as_if_large, table
):
    plan_text = plan(getattr(analysis.using(dimension), table))
    before_first_shuffle = re.split(r"\n\(\d+\) Exchange", plan_text)[0]
    assert (
        "transaction_lines" in before_first_shuffle
        and "partial_sum" in before_first_shuffle
    )
    assert plan_text.count("regexp_extract") == 1
    assert "note" not in plan_text and "customer_id" not in plan_text


def test_channel_filter_is_pushed_down_to_scan(analysis, dimension, plan):
    analysis = analysis.using(dimension)
    for df in (analysis.channel("b2b"), analysis.wholesale_series):
        assert re.search(r"PushedFilters: .*EqualTo\(source,Wholesale\)", plan(df))


def test_large_dimension_is_salted_rather_than_broadcast(
    analysis, dimension, plan, as_if_large
):
    plan_text = plan(analysis.using(dimension).fact)
    assert "Broadcast" not in plan_text
    assert re.search(r"hashpartitioning\(sku#\d+, _salt", plan_text)


def test_top_products_applies_window_group_limit_before_shuffle(
    analysis, dimension, plan
):
    plan_text = plan(assortment.top_products(analysis.using(dimension).sales))
    assert "row_number(), 10, Partial" in plan_text


def test_skewed_month_partition_is_written_by_multiple_tasks(
    spark, dimension, tmp_path
):
    sku = dimension.dropna().first().sku
    single_row_df = create_df(spark, TRANSACTIONS, [(0, "2016-03-05", sku, 1, 9, 9)])
    df = single_row_df.withColumn(
        "row_id", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    with session_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        FactStore(spark, str(tmp_path)).load(0, df.repartition(8), dimension)
    assert len(list(tmp_path.glob("batch=0/month_end=2016-03-31/*.parquet"))) >= 4


def test_suggest_skus_aggregates_before_fuzzy_matching(analysis, plan):
    plan_text = plan(matching.suggest_skus(*analysis.inputs(TRANSACTIONS, SKU_LIST)))
    assert not re.search("LeftAnti|Cartesian|NestedLoop", plan_text)


def test_single_month_read_uses_partition_pruning(analysis, dimension, plan, tmp_path):
    store = FactStore(analysis.spark, str(tmp_path))
    store.load(0, analysis.input(TRANSACTIONS), dimension)
    assert re.search(
        r"PartitionFilters: .*2016-03-31", plan(store.read(date(2016, 3, 5)))
    )
