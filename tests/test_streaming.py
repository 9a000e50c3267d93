"""Tests that streaming results match batch results regardless of file order or restarts."""

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from roastledger.operators import lookup
from roastledger.session import session_conf
from roastledger.sources.feeds import CUSTOMERS, FEEDS, TRANSACTIONS
from roastledger.sources.scratch import spool
from roastledger.streaming.aggregates import LiveSummaries
from roastledger.streaming.fact import LiveFact
from roastledger.streaming.inbox import Inbox
from roastledger.streaming.takings import LiveDailySales
from tests import shop
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal, create_df, add_row_ids, write_parquet_file

# The same sale delivered four times: twice on time, once too late, and once with no arrival date.
REDELIVERED_ROWS = [
    ("2015-01-03", "NOSUCH", 1, 9, 9, "DTC", None, "A", None, arrival_date)
    for arrival_date in (date(2015, 1, 4), date(2015, 1, 10), date(2015, 1, 11), None)
]
LINES = add_row_ids(
    [*REDELIVERED_ROWS[:2], *shop.TRANSACTION_ROWS, *REDELIVERED_ROWS[2:]]
)
SIGHTINGS = add_row_ids([*shop.CUSTOMER_ROWS, (None, "2015-03-03")])


@pytest.fixture(scope="module")
def dimension(spark):
    return spool(shop.build_analysis(spark).dimension)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    rows_by_feed = {feed: add_row_ids(shop.INPUTS[feed.name]) for feed in FEEDS}
    for feed, rows in {
        **rows_by_feed,
        TRANSACTIONS: LINES,
        CUSTOMERS: SIGHTINGS,
    }.items():
        write_parquet_file(tables_dir / f"{feed.table}.parquet", feed, rows)
    return str(tables_dir)


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


def await_query(query):
    query.awaitTermination()


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Return a helper that streams rows in two out-of-order files with a crash in between.

    Simulates the worst case: the first micro-batch is written but not committed to the checkpoint.
    """

    def run_with_restart(start_query, feed=TRANSACTIONS, rows=LINES):
        source = Inbox(spark, str(tmp_path / "inbox"), feed, files_per_batch=1)
        write_parquet_file(tmp_path / "inbox" / "1.parquet", feed, rows[4:])
        await_query(start_query(source))
        commit_files = list(store.glob("**/progress/commits/*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        write_parquet_file(tmp_path / "inbox" / "2.parquet", feed, rows[:4])
        await_query(start_query(source))

    return run_with_restart


def test_live_summaries_with_dimension_too_large_to_broadcast(
    spark, store, deliver, dimension, as_if_large
):
    job = LiveSummaries(spark, str(store))
    deliver(lambda source: job.start(source, dimension))
    assert_rows_equal(job.read(), shop.EXPECTED_SUMMARIES)


def test_hot_key_arriving_after_stream_start_is_salted(
    spark, tmp_path, store, dimension, as_if_large, monkeypatch
):
    def record_hot_key_hashes(*args, original=lookup._hot_key_hashes):
        hot_key_hashes.extend(original(*args))
        return hot_key_hashes

    hot_key_hashes = []
    job = LiveFact(spark, str(store))
    monkeypatch.setattr(lookup, "_hot_key_hashes", record_hot_key_hashes)
    (tmp_path / "inbox").mkdir()
    source = Inbox(spark, str(tmp_path / "inbox"), TRANSACTIONS, interval="1 second")
    query = job.start(source, dimension)
    try:
        skewed_df = create_df(
            spark, TRANSACTIONS, add_row_ids([shop.TRANSACTION_ROWS[0]] * 5_000)
        )
        skewed_df.coalesce(1).write.mode("append").parquet(source.folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        hot_key_hashes == [skewed_df.select(F.xxhash64("sku")).first()[0]]
        and job.read().count() == 5_000
    )


def test_daily_sales_repartitions_large_batch_regardless_of_stream_partitions(
    spark, tmp_path
):
    sales = [("2015-01-03", "A", 1, 9, 9, "DTC", None, str(n)) for n in range(12_000)]
    for name, rows in (("1", sales[:8_000]), ("2", sales[4_000:] + sales[-10:])):
        write_parquet_file(
            tmp_path / "inbox" / f"{name}.parquet", TRANSACTIONS, add_row_ids(rows)
        )
    source = Inbox(
        spark, f"{tmp_path}/inbox", TRANSACTIONS, files_per_batch=1, partitions=1
    )
    job = LiveDailySales(spark, f"{tmp_path}/store")
    small_partitions_conf = session_conf(
        spark, {"spark.roastledger.partBytes": "100000"}
    )
    with small_partitions_conf, logged_tasks(spark, tmp_path / "log") as tasks:
        await_query(job.start(source))
    assert_rows_equal(job.read(), [(date(2015, 1, 3), "DTC", 12_000, 108_000.0, 0)])
    assert max(task.received for task in tasks) < 1_200
