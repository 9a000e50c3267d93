"""Tests for generic operators against brute-force results on skewed data and edge cases."""

import itertools
import random
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastledger.functions.trends import least_squares
from roastledger.operators.dedup import flag_duplicates, keep_first, keep_last
from roastledger.operators.distributions import histogram, kernel_density
from roastledger.operators.lookup import lookup_join
from roastledger.operators.months import fill_months
from roastledger.operators.near_matches import nearest_within_one_edit
from roastledger.operators.ordering import exact_medians, running_totals
from roastledger.operators.prefixes import prefix_matches
from roastledger.operators.sizing import MEMORY_LIMIT_KEY
from roastledger.session import session_conf
from roastledger.sources.scratch import save
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal, create_df, add_row_ids

few = settings(max_examples=6, deadline=None, derandomize=True)


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col % 1000)
    return spark.range(60_000, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize(
    "memory", [10**9, 10_000, 0], ids=["broadcast", "hash", "merge"]
)
@pytest.mark.parametrize(("how", "match_nulls"), [("inner", False), ("left", True)])
def test_every_lookup_strategy_matches_plain_join(spark, memory, how, match_nulls):
    df = create_skewed_df(spark)
    lookup_df = create_df(
        spark,
        "entry int, key bigint",
        add_row_ids((k,) for k in [0, None, *range(900)]),
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    with session_conf(spark, {MEMORY_LIMIT_KEY: str(memory)}):
        joined = lookup_join(
            df, lookup_df, ["key"], how, spread_by=["id"], match_nulls=match_nulls
        )
    expected = df.join(lookup_df, join_condition, how).select("id", "entry")
    assert Counter(joined.select("id", "entry").collect()) == Counter(
        expected.collect()
    )


def create_long_tail_df(spark):
    """Create a DataFrame over 20,000 keys with Zipf-like (1/k) frequencies and 10% null keys."""
    uniform = F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6
    key = F.when(F.col("id") % 10 != 0, F.floor(F.pow(20_000, uniform)))
    return spark.range(200_000, numPartitions=4).withColumn("key", key.cast("int"))


@pytest.mark.parametrize(("how", "match_nulls"), [("inner", False), ("left", True)])
def test_lookup_over_broadcast_limit_avoids_shuffling_most_rows(
    spark, tmp_path, how, match_nulls
):
    df = create_long_tail_df(spark)
    entry = F.col("id").alias("entry")
    key = F.when(entry != 7, entry % 19_000).alias("key")
    lookup_df = spark.range(20_000).select(entry, key)
    limit = 100_000
    joined = lookup_join(
        df,
        lookup_df,
        ["key"],
        how,
        spread_by=["id"],
        match_nulls=match_nulls,
        broadcast_bytes=limit,
    )
    with logged_tasks(spark, tmp_path) as tasks:
        actual = joined.select("id", "entry").toArrow()
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, join_condition, how).select("id", "entry").toArrow()
    order = [("id", "ascending"), ("entry", "ascending")]
    assert actual.sort_by(order).to_pydict() == expected.sort_by(order).to_pydict()
    assert 10_000 < sum(task.shuffled for task in tasks) - 20_000 < 200_000 / 3


def test_hot_key_over_memory_limit_falls_back_to_salted_join(spark, tmp_path):
    payload = F.when(F.col("id") == 1, F.repeat(F.lit("x"), 60_000)).otherwise("y")
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), payload.alias("text")
    )
    df = create_long_tail_df(spark)
    conf = {
        MEMORY_LIMIT_KEY: "50000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        joined = lookup_join(df, lookup_df, ["key"], "inner", spread_by=["id"])
        with logged_tasks(spark, tmp_path) as tasks:
            wide_row_count = joined.agg(F.count_if(F.col("text") != "y")).first()[0]
    received = sorted(task.received for task in tasks)[-8:]
    assert wide_row_count == df.where("key = 1").count() > 10_000
    assert sum(received) < 150_000 and received[-1] < 1.5 * sum(received) / 8


def test_hot_keys_are_balanced_across_partitions(spark, as_if_large):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined = lookup_join(create_skewed_df(spark), lookup_df, ["key"], spread_by=["id"])
    by_partition = joined.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [row[1] for row in by_partition.agg(F.count("*"), F.sum("found")).collect()]
    assert max(sizes) < 1.5 * 60_000 / 8


def test_salted_join_avoids_salt_column_name_collisions(spark, as_if_large):
    df = create_df(spark, "key int, _salt string", [(1, "sea"), (2, "rock")])
    lookup_df = create_df(spark, "key int, _SALT_ string", [(1, "fine")])
    joined = lookup_join(df, lookup_df, ["key"], spread_by=["_salt"])
    assert_rows_equal(joined, [(1, "sea", "fine"), (2, "rock", None)])


def test_deduplication_selects_whole_rows_by_row_id(spark):
    rows = [(5, "a", "late"), (2, "a", None), (9, None, None), (7, None, "x")]
    df = create_df(spark, "row_id bigint, key string, value string", rows).repartition(
        3
    )
    assert_rows_equal(keep_first(df, ["key"]), [("a", 2, None), (None, 7, "x")])
    assert_rows_equal(keep_last(df, ["key"]), [("a", 5, "late"), (None, 9, None)])
    assert_rows_equal(
        flag_duplicates(df, "key").where("repeated").select("row_id"), [(5,), (9,)]
    )


@few
@given(
    st.lists(st.text("a.☕", max_size=6), min_size=20),
    st.sets(st.text("a.☕", min_size=1, max_size=4)),
)
def test_prefix_matches_equal_startswith(spark, texts, keys):
    df = create_df(spark, "n int, text string", enumerate([*texts, None]))
    actual = prefix_matches(
        df, "n", "text", create_df(spark, "key string", zip(keys)), "key"
    )
    expected = [
        (n, key) for n, text in enumerate(texts) for key in keys if text.startswith(key)
    ]
    assert_rows_equal(actual.select("n", "key"), expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block_length", [2, 256])
def test_near_matches_equal_brute_force_search(spark, block_length):
    texts = [
        "".join(text) for n in range(6) for text in itertools.product("ab𝒳", repeat=n)
    ]
    entries = [
        (text, n + 1, n) for n, text in enumerate(random.Random(2).sample(texts, 60))
    ]
    expected = []
    for text in texts:
        scored = [
            (edit_distance(text, candidate), weight, best)
            for candidate, weight, best in entries
        ]
        nearest = [entry for entry in scored if entry[0] == min(scored)[0] <= 1]
        if nearest:
            distances, weights, best_values = zip(*nearest)
            expected.append((text, distances[0], sum(weights), min(best_values)))
    actual = nearest_within_one_edit(
        create_df(spark, "text string", zip(texts)),
        create_df(spark, "text string, weight int, best int", entries),
        block_length,
    )
    assert_rows_equal(actual, expected)


def test_long_string_without_similar_length_candidate_is_not_expanded(spark):
    probes = create_df(spark, "text string", [("ab" * 50_000,), ("kenia",)])
    entries = [("kenya", 1, 1), ("ba" * 60_000, 1, 2)]
    entries = create_df(spark, "text string, weight int, best int", entries)
    assert_rows_equal(nearest_within_one_edit(probes, entries), [("kenia", 1, 1, 1)])


def test_long_strings_match_within_one_edit(spark):
    text = "".join(random.Random(4).choices("abc", k=100_000))
    matches = [text[:256] + text[257:], text[:70_000] + "x" + text[70_001:], text + "x"]
    non_match = "x" + text[1:-1] + "x"
    entries = [(entry, 10**i, i) for i, entry in enumerate([non_match, *matches])]
    entries = create_df(spark, "text string, weight int, best int", entries)
    actual = nearest_within_one_edit(
        create_df(spark, "text string", [(text,)]), entries
    )
    assert_rows_equal(actual, [(text, 1, 1110, 1)])


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    amounts = [(n, float(n * 37 % 11)) for n in range(500)]
    df = create_df(spark, "n int, amount double", amounts)
    sums = {"place": F.lit(1), "so_far": F.col("amount")}
    result = running_totals(df, [F.desc("amount"), "n"], sums)
    ids, ordered = zip(*sorted(amounts, key=lambda row: (-row[1], row[0])))
    expected = zip(
        ids, range(1, 501), itertools.accumulate(ordered), [sum(ordered)] * 500
    )
    assert_rows_equal(result.select("n", "place", "so_far", "so_far_overall"), expected)


def test_medians_are_exact_when_groups_span_partitions(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "large": [rng.random() for _ in range(2000)],
        "ties": [float(rng.randrange(3)) for _ in range(301)],
        "split": [*map(float, range(300)), *[1000.0] * 300],
        "single": [4.0],
        None: [1.0, 9.0],
    }
    counts = [
        (g, *pair) for g, values in groups.items() for pair in Counter(values).items()
    ]
    result = exact_medians(
        create_df(spark, "g string, x double, n bigint", counts), ["g"], "x", "n"
    )
    medians = [
        (g, statistics.median_low(x), statistics.median_high(x))
        for g, x in groups.items()
    ]
    assert_rows_equal(result, medians)


def test_fill_months_uses_month_end_dates(spark):
    rows = [("a", date(2016, 2, 29), 1.0, "x"), ("a", date(2016, 4, 30), 2.0, "y")]
    monthly = create_df(
        spark, "key string, month_end date, lbs double, note string", rows
    )
    march = ("a", date(2016, 3, 31), 0.0, None)
    may = ("a", date(2016, 5, 31), 0.0, None)
    assert_rows_equal(fill_months(monthly, ["key"]), [*rows, march])
    assert_rows_equal(
        fill_months(monthly, ["key"], through=date(2016, 5, 2)), [*rows, march, may]
    )


def test_least_squares_on_degenerate_series(spark):
    series = {
        "line": [(1, 3), (2, 5), (4, 9), (5, None), (None, 7)],
        "constant x": [(0.1, 2), (0.1, 4), (0.1, 3)],
        "constant y": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "one point": [(3, 8)],
        "no points": [(1, None)],
    }
    rows = [(name, *point) for name, points in series.items() for point in points]
    points = create_df(spark, "name string, x double, y double", rows).repartition(3)
    fits = points.groupBy("name").agg(least_squares("y", "x").alias("line"))
    expected = [
        ("line", 3, 2.0, 1.0, 1.0),
        ("constant x", 3, 0.0, 3.0, 0.0),
        ("constant y", 3, 0.0, 0.1, 1.0),
        ("one point", 1, 0.0, 8.0, None),
        ("no points", 0, None, None, None),
    ]
    assert_rows_equal(fits.select("name", "line.*"), expected)


def test_histogram_matches_numpy(spark):
    groups = {
        "spread": [0.0, 1.0, 2.5, 2.5, 9.0, 10.0],
        "flat": [0.0, 0.0],
        "one": [7.0],
    }
    df = create_df(
        spark, "g string, x double", [(g, x) for g, xs in groups.items() for x in xs]
    )
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values)
        columns = (edges[:-1], edges[1:], counts, np.histogram(values, density=True)[0])
        expected += zip(
            [name] * 10, range(1, 11), *(column.tolist() for column in columns)
        )
    assert_rows_equal(histogram(df, "x", ["g"]), expected)


def test_kernel_density_integrates_to_one_and_skips_zero_variance_groups(spark):
    df = create_df(
        spark,
        "g int, x double",
        [(1, -3.0), (1, 0.5), (1, 4.0), (2, 1), (2, 1), (3, 1)],
    )
    curve = kernel_density(df, "x", ["g"]).orderBy("grid_index").toPandas()
    assert set(curve.g) == {1}
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.005)


def test_small_file_with_large_decoded_size_is_not_broadcast(spark, tmp_path):
    keys_df = spark.range(2_000, numPartitions=1).toDF("key")
    lookup_df = save(
        keys_df.withColumn("name", F.lit("x" * 100_000)), str(tmp_path / "table")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "table").iterdir()) < 1_000_000
    )
    df = create_df(spark, "id bigint, key bigint", [(1, 1)])
    joined = lookup_join(df, lookup_df, ["key"], spread_by=["id"])
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
