"""A lookup join that minimises shuffling and handles skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.operators import sizing
from roastledger.operators.ordering import running_totals
from roastledger.sources.scratch import checkpoint

PROFILE_FRACTION = 0.02
# Splitting scans the input twice, so at least this fraction of rows must avoid the shuffle.
MIN_BROADCAST_COVERAGE = 0.3
_KEY_LIST_BYTES = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    match_nulls: bool = False,
    key_profile: DataFrame | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    broadcast_bytes: int | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Equi-join `rows` to a `lookup` table. `how` is `left` or `inner`.

    The lookup is materialized once and sized by its decoded bytes, regardless of its file size.
    If it fits in memory, it is broadcast and `rows` is not shuffled. Otherwise a hybrid join
    broadcasts the lookup rows for as many of the most frequent keys as fit, and shuffles only the
    long tail of both sides. Keys that are still skewed in the tail are salted, and their lookup
    rows are replicated for each salt value. The salt is a hash of the `spread_by` columns, so it
    is deterministic across task retries.

    Key frequencies are sampled from `key_profile`, which defaults to `rows`. Pass it if the keys
    are cheaper to read elsewhere. The sample affects only the join strategy, not the result.
    `prepare` cleans or filters rows and must not modify the join keys. It runs after the split,
    so no row is processed twice. `broadcast_bytes` lowers the session's limit for this join.
    `arrange` partitions the result by columns of `rows`. On the broadcast path it runs before
    the join, so the lookup columns are not included in that shuffle.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}")
    join = _LookupJoin(on, how, spread_by, match_nulls)
    limit = sizing.broadcast_limit(rows.sparkSession)
    limit = limit if broadcast_bytes is None else min(limit, broadcast_bytes)
    lookup, lookup_bytes = sizing.materialize_with_size(lookup)
    if lookup_bytes <= limit:
        return join.plain(arrange(prepare(rows)), F.broadcast(lookup))

    # Equal keys of different types hash differently, so cast both sides to the wider type.
    key_schema = rows.select(*on).union(lookup.select(*on)).schema
    key = F.xxhash64(
        *(F.col(name).cast(field.dataType) for name, field in zip(on, key_schema))
    )
    key_hashes = (rows if key_profile is None else key_profile).select(key.alias("key"))
    counts = checkpoint(
        key_hashes.sample(PROFILE_FRACTION, seed=0).groupBy("key").count()
    )
    hot_keys = _select_hot_keys(counts, lookup, key, limit)
    if hot_keys is None:
        return arrange(join.salted(prepare(rows), lookup, key, counts))

    (hot_rows, tail_rows), (hot_lookup, tail_lookup) = (
        _split(side, key, hot_keys) for side in (rows, lookup)
    )
    tail_joined = join.salted(
        prepare(tail_rows), tail_lookup, key, _split(counts, F.col("key"), hot_keys)[1]
    )
    return join.plain(arrange(prepare(hot_rows)), F.broadcast(hot_lookup)).union(
        arrange(tail_joined)
    )


def _select_hot_keys(
    counts: DataFrame, lookup: DataFrame, key: Column, limit: int
) -> DataFrame | None:
    """Select the key hashes that cover the most rows per broadcast byte, up to `limit` bytes.

    A key costs its key-list entry plus its lookup rows, so an unmatched key such as null costs
    only the entry. Return None if the keys are too evenly distributed. Coverage excludes each
    key's first occurrence in the sample, since one occurrence does not show that a key repeats.
    """
    if limit <= 0:
        return None
    sizes = lookup.groupBy(key.alias("key")).agg(
        F.sum(sizing.row_bytes(lookup)).alias("bytes")
    )
    cost = F.zeroifnull("bytes") + _KEY_LIST_BYTES
    order_by = [cost / F.col("count"), "key"]
    ranked = running_totals(
        counts.join(sizes, "key", "left"), order_by, {"spent": cost}
    )
    hot_keys = checkpoint(ranked.where(F.col("spent") <= limit).select("key", "count"))
    coverage = F.try_divide(
        F.sum(F.col("count") - 1), counts.agg(F.sum("count")).scalar()
    )
    return (
        hot_keys.select("key")
        if (hot_keys.agg(coverage).first()[0] or 0) >= MIN_BROADCAST_COVERAGE
        else None
    )


def _hot_key_hashes(counts: DataFrame, partitions: int) -> list[int]:
    """Collect keys that would fill over half a shuffle partition (fewer than `2 * partitions`)."""
    hot_keys = counts.where(
        F.col("count") * 2 * partitions > counts.agg(F.sum("count")).scalar()
    )
    return [row.key for row in hot_keys.collect()]


def _split(rows: DataFrame, key: Column, hot_keys: DataFrame) -> list[DataFrame]:
    """Split rows into those whose key hash is in `hot_keys` and the rest, without a shuffle."""
    key_col = _unique_column_name("_key", rows)
    broadcast_keys = F.broadcast(hot_keys.toDF(key_col))
    return [
        rows.join(broadcast_keys, key == F.col(key_col), how)
        for how in ("left_semi", "left_anti")
    ]


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    while any(name == column.lower() for df in dfs for column in df.columns):
        name += "_"
    return name


@dataclass(frozen=True)
class _LookupJoin:
    on: Sequence[str]
    how: str
    spread_by: Sequence[str]
    match_nulls: bool

    def plain(self, rows: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
        on = [*self.on, *extra_keys]
        if not self.match_nulls:
            return rows.join(lookup, on, self.how)
        aliases = {key: f"_table_{key}" for key in on}
        conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
        return rows.join(lookup.withColumnsRenamed(aliases), conditions, self.how).drop(
            *aliases.values()
        )

    def salted(
        self, rows: DataFrame, lookup: DataFrame, key: Column, counts: DataFrame
    ) -> DataFrame:
        spark = rows.sparkSession
        partitions = sizing.shuffle_partitions(spark)
        salt_col = _unique_column_name("_salt", rows, lookup)
        num_salts = F.when(
            key.isin(_hot_key_hashes(counts, partitions)), 4 * partitions
        ).otherwise(1)
        salted_rows = rows.withColumn(
            salt_col, F.pmod(F.hash(*self.spread_by), num_salts)
        )
        replicated = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        # A hash join avoids sorting the large side, but only sort-merge can spill a large partition.
        fits_in_memory = (
            sizing.max_partition_bytes(lookup, self.on)
            <= sizing.memory_limit(spark) / 2
        )
        return self.plain(
            salted_rows,
            replicated.hint("shuffle_hash" if fits_in_memory else "merge"),
            salt_col,
        ).drop(salt_col)
