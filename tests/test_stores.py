"""Tests for persisted tables: merges, idempotent replays and recovery from interrupted writes."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roastledger.exports import read_summaries
from roastledger.queries.deliveries import customer_file_merge, summary_restatement
from roastledger.sources import folders
from roastledger.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    SKU_DETAIL,
    SKU_HEADER,
    SKU_LIST,
    TRANSACTIONS,
)
from roastledger.sources.scratch import release, create_temp_dir, spool
from roastledger.sources.tables import KeyedTable
from roastledger.stores.catalog import CatalogStore
from roastledger.stores.customers import CustomerRegistry
from roastledger.stores.dimension import DimensionStore
from roastledger.stores.fact import FactStore
from roastledger.stores.ledger import Ledger
from roastledger.stores.summaries import SummaryStore
from tests import shop
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal, create_df, add_row_ids, write_parquet_file


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    temp_dir = create_temp_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_dir.startswith(checkpoint_dir)


def test_only_temp_dirs_from_current_run_can_be_deleted(spark, tmp_path):
    materialized_df = spool(spark.range(3))
    file_path = materialized_df.inputFiles()[0]
    release(materialized_df)
    assert not folders.exists(spark, file_path)
    with pytest.raises(KeyError):
        folders.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_dir(SimpleNamespace(conf={}, sparkContext=cluster_context), "test")


def test_customer_file_merge_resumes_from_existing_store(
    spark, awkward_folder, tmp_path
):
    initial_rows = customer_file_merge(
        spark, awkward_folder, store=str(tmp_path / "store")
    ).collect()
    records = [
        "customer_id,created_at",
        "late,2017-01-01",
        f"{initial_rows[0].customer_id},2015-01-01",
    ]
    delivery_rows = add_row_ids(("customers", "next.csv", record) for record in records)
    write_parquet_file(
        tmp_path / "next" / "csv_records.parquet", DELIVERIES, delivery_rows
    )
    merged_df = customer_file_merge(
        spark, str(tmp_path / "next"), store=str(tmp_path / "store")
    )
    assert_rows_equal(merged_df, [*initial_rows, ("late", datetime(2017, 1, 1), True)])


def test_upserts_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    expected = {}
    for version, changes in enumerate(
        [{"a": 1, None: 1}, {None: 2}, {"b": 3}, {None: None}, {}]
    ):
        table.upsert(create_df(spark, "key string, n int", changes.items()), version)
        table.upsert(create_df(spark, "key string, n int", [("replayed", 0)]), version)
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert (tmp_path / "snapshots" / "batch=2").exists()


def test_registry_merge_never_updates_or_duplicates_customers(
    spark, tmp_path, interrupt
):
    registry = CustomerRegistry(spark, str(tmp_path))
    registry.merge(
        create_df(spark, CUSTOMERS, [(1, "A", "2016-05-05"), (2, None, "2016-05-05")])
    )
    rows = [
        ("A", "2015-01-01"),
        ("B", "soon"),
        ("B", "2016-07-07"),
        ("B", "2015-02-02"),
    ]
    incoming_df = create_df(spark, CUSTOMERS, add_row_ids(rows))
    interrupt(registry.merge, incoming_df)
    assert registry.read().count() == 1
    for _ in range(2):
        registry.merge(incoming_df)
        expected = [
            ("A", datetime(2016, 5, 5), False),
            ("B", datetime(2016, 7, 7), True),
        ]
        assert_rows_equal(registry.read(), expected)


def test_dimension_upsert_matches_rebuild_and_writes_only_affected_rows(
    spark, tmp_path, interrupt
):
    analysis = shop.build_analysis(spark)
    catalog_df = spool(analysis.catalog)
    store = DimensionStore(spark, str(tmp_path))
    store.build(analysis.input(SKU_LIST), catalog_df)
    renamed_sku = ("XXCOS25WB", "Kenya 2.5oz")
    second_new_sku = ("NEW0125WB", "Haiti")
    first_new_sku = ("NEW0112WB", "lb")
    incoming_df = create_df(
        spark,
        SKU_LIST,
        add_row_ids(
            [second_new_sku, renamed_sku, (None, "x"), first_new_sku, second_new_sku]
        ),
    )
    interrupt(store.upsert, incoming_df, catalog_df)
    assert store.read().count() == len(shop.SKU_LIST_ROWS)

    merged_skus = [
        *shop.SKU_LIST_ROWS[:7],
        renamed_sku,
        *shop.SKU_LIST_ROWS[8:],
        first_new_sku,
        second_new_sku,
    ]
    rebuilt_rows = (
        shop.build_analysis(spark, sku_list=merged_skus)
        .dimension.drop("sku_row_id")
        .collect()
    )
    for _ in range(2):
        store.upsert(incoming_df, catalog_df)
        assert_rows_equal(store.read().drop("sku_row_id", "appended"), rebuilt_rows)
    assert spark.read.parquet(f"{tmp_path}/upserts/batch=1").count() == 4

    revised = shop.build_analysis(
        spark, sku_list=merged_skus, sku_header=shop.SKU_HEADER_ROWS[:5]
    )
    store.refresh(revised.catalog)
    assert_rows_equal(
        store.read().drop("sku_row_id", "appended"),
        revised.dimension.drop("sku_row_id"),
    )


def test_catalog_merge_propagates_to_products_outside_the_batch(
    spark, tmp_path, interrupt
):
    store = CatalogStore(spark, str(tmp_path))
    store.build(*shop.build_analysis(spark).inputs(SKU_HEADER, SKU_DETAIL))
    header_df = create_df(
        spark,
        SKU_HEADER,
        add_row_ids([("X", "X", "BR2", "New"), ("C", "S", "BR2", None)]),
    )
    detail_df = create_df(
        spark, SKU_DETAIL, [(1, "BR2", "Brazil", None, None, None, "$5")]
    )
    initial_rows = store.products().collect()
    interrupt(store.merge, header_df, detail_df)
    assert_rows_equal(store.products(), initial_rows)

    expected = [
        ("CSBRA", "Santos", 2.0, False),
        ("CSBR2", None, 5.0, False),
        ("XXBR2", "New", 5.0, True),
        ("CSBRAP4", "Four Pack", 4.0, False),
    ]
    for _ in range(2):
        store.merge(header_df, detail_df)
        brazil_df = store.products().where(F.col("origin") == "Brazil")
        assert_rows_equal(
            brazil_df.select("sku_index", "sub_name", "cost", "is_new"), expected
        )


def test_restatement_deletes_stale_groups(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    store.publish(shop.build_analysis(spark).summaries)
    detail_rows = [("BR2", "Kenya", "Light"), *shop.SKU_DETAIL_ROWS]
    diff_df = store.restate(
        shop.build_analysis(spark, sku_detail=detail_rows).summaries
    )
    assert_rows_equal(
        diff_df.where("sales_before != sales_after"),
        [
            ("retail", 2015, 3, "Brazil", 5.0, 0.0),
            ("retail", 2015, 3, "Kenya", 0.0, 5.0),
        ],
    )
    assert_rows_equal(
        store.read().where("channel = 'retail'").select("origin"), [("Kenya",)]
    )


def revision(file_name, *records):
    header = ",".join(field.header for field in SKU_DETAIL.required)
    return [("sku_detail", file_name, record) for record in (header, *records)]


def test_restatements_are_cumulative(spark, tmp_path):
    def restate(name, record):
        input_dir = shop.write_parquet_inputs(tmp_path / name)
        records = add_row_ids(revision(name, record))
        write_parquet_file(tmp_path / name / "csv_records.parquet", DELIVERIES, records)
        diff_df = summary_restatement(spark, input_dir, store=str(tmp_path / "store"))
        return diff_df.where("sales_before != sales_after").select(
            "origin", "sales_after"
        )

    assert_rows_equal(
        restate("first", "BR2,Kenya,Light"), [("Brazil", 0.0), ("Kenya", 5.0)]
    )
    assert_rows_equal(
        restate("second", "HSE,Peru,Dark"), [(shop.HOUSE_BLEND, 0.0), ("Peru", -0.5)]
    )


def test_ledger_matches_rebuild_after_interruptions_and_replayed_files(
    spark, tmp_path, interrupt
):
    ledger = Ledger(spark, str(tmp_path))
    ledger.found(shop.build_analysis(spark))
    # The second record is intentionally malformed.
    records_df = create_df(
        spark, DELIVERIES, add_row_ids(revision("a.csv", "BRA,Kenya,Light", 'x,"cut'))
    )
    interrupt(ledger.refresh, records_df)
    assert_rows_equal(read_summaries(spark, ledger.outputs()), shop.EXPECTED_SUMMARIES)

    assert ledger.refresh(records_df)["coverage"]["matched_rows"] == 10
    assert ledger.refresh(records_df) == {}
    rebuilt = shop.build_analysis(
        spark, sku_detail=[("BRA", "Kenya", "Light"), *shop.SKU_DETAIL_ROWS]
    )
    assert_rows_equal(read_summaries(spark, ledger.outputs()), rebuilt.summaries)
    assert_rows_equal(
        ledger.quarantined().select("file_name", "row_id"), [("a.csv", 3)]
    )


def test_incremental_fact_matches_full_build_with_overlapping_batches(
    spark, tmp_path, interrupt
):
    analysis = shop.build_analysis(spark)
    transactions = add_row_ids([*shop.TRANSACTION_ROWS, shop.TRANSACTION_ROWS[0]])
    dimension_df = spool(analysis.dimension)
    store = FactStore(spark, str(tmp_path))
    batches = [
        create_df(spark, TRANSACTIONS, rows)
        for rows in ([], transactions[:4], transactions[2:9], transactions[7:])
    ]
    store.load(0, batches[0], dimension_df)
    store.load(1, batches[1], dimension_df)
    interrupt(store.load, 2, batches[2], dimension_df)
    assert store.finished_batches() == [0, 1]

    for batch_id, batch_df in enumerate([*batches, batches[1]]):
        store.load(batch_id, batch_df, dimension_df)
    expected_df = (
        shop.build_analysis(
            spark, transactions=[*shop.TRANSACTION_ROWS, shop.TRANSACTION_ROWS[0]]
        )
        .using(dimension_df)
        .fact
    )
    january_df = store.read(date(2015, 1, 9))
    assert_rows_equal(store.read().drop("delivery_id", "month_end"), expected_df)
    assert_rows_equal(january_df.select("row_id"), zip([1, 5, 6, 7, 16]))
    february_df = store.monthly_report().where("month(month_end) = 2")
    assert_rows_equal(february_df, [(date(2015, 2, 28), 3, 3, 15.75, None)])


def test_fact_load_does_not_shuffle_broadcast_columns_even_with_replayed_rows(
    spark, tmp_path
):
    sku_col = (F.col("id") % 500).cast("string")
    payload_col = F.concat(
        *(F.sha2(F.concat(sku_col, F.lit(f"/{n}")), 512) for n in range(8))
    )
    dimension_columns = {"sku": sku_col, "unit_lbs": F.lit(1.0), "story": payload_col}
    dimension_df = spark.range(500).withColumns(dimension_columns).drop("id")
    template_df = create_df(spark, TRANSACTIONS, [(0, "2016-03-05", None, 1, 9, 9)])
    transactions_df = template_df.crossJoin(spark.range(9_000)).withColumns(
        {"row_id": F.col("id"), "sku": sku_col}
    )
    transactions_df = spool(transactions_df.drop("id"))
    store = FactStore(spark, f"{tmp_path}/fact")
    store.load(0, transactions_df.where("row_id % 3 = 0"), dimension_df)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        store.load(1, transactions_df, dimension_df)
    assert_rows_equal(
        store.monthly_report(), [(date(2016, 3, 31), 9_000, 9_000, 9_000.0, None)]
    )
    assert sum(task.shuffled_bytes for task in tasks) < 9_000 * 100
