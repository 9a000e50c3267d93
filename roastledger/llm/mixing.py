"""Mix sources to target weights, sampling whole documents to fit each source's word budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.text import look_up
from roastledger.llm import arrays
from roastledger.llm.columns import map_text_to_number, temp_column_names, text_or_empty
from roastledger.llm.crowds import add_salted_row_number
from roastledger.llm.knapsack import fit_budget
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import running_totals
from roastledger.sources.scratch import spool

# Documents of one source and length are ranked in 2^10 buckets, by their sampling hash's top bits.
SALT_BITS = 10
_LENGTH_KEYS = ["name", "size"]
_QUOTAS_SCHEMA = (
    "name string, size long, source_size long, target double, passes long, extra long"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and limits for a mixture of sources.

    `weights` is either a mapping by source name, where unlisted sources get zero, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    `budget` times the corpus's word count. Each source is capped at `max_passes` times its own
    word count, and any excess is redistributed to the other sources.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_passes) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its figures may be negative"
            )


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> np.ndarray:
        return np.diff(arrays.find_words(*arrays.to_byte_buffer(texts)).offsets)

    return map_text_to_number(text_or_empty(text), count_words, "long")


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add `size` in words, the source's `source_size` and `target`, and the number of `copies`.

    Each source is repeated in full as many times as fits its target. For the remainder, documents
    are counted by exact length, a knapsack solver picks how many of each length come closest, and
    those with the lowest seeded hashes get an extra copy. Partitioning does not affect the result.

    Null is treated as its own source, and duplicate rows as separate documents. Documents with no
    words are included only in full passes. All rows and columns are preserved, except that the
    four output columns are overwritten, and empty input gives empty output. A very long text is
    counted by a single task, using about ten times its size in memory, and the knapsack table
    takes 32 bytes per word of the longest document.
    """
    (plan_col,) = temp_column_names(docs, "plan")
    fields = ("size", "source_size", "target", "copies")
    planned = _apply_plan(docs, config, plan_col)
    return planned.withColumns({name: F.col(plan_col)[name] for name in fields}).drop(
        plan_col
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row, unchanged, once for each copy that `plan_mix` assigns to it."""
    plan_col, copy_col = temp_column_names(docs, "plan", "copy")
    copies = F.array_repeat(F.lit(True), F.col(plan_col)["copies"])
    return (
        _apply_plan(docs, config, plan_col)
        .withColumn(copy_col, F.explode(copies))
        .drop(plan_col, copy_col)
    )


def _apply_plan(docs: DataFrame, config: MixtureConfig, plan_col: str) -> DataFrame:
    """Add the plan by comparing each document's hash with the cutoff for its source and length.

    The rules table grows with the number of distinct lengths, not documents, so texts are shuffled
    only if there are so many sources that the table is too large to broadcast.
    """
    temp_cols = temp_column_names(
        docs, "draw", *_LENGTH_KEYS, "total", "target", "passes", "last", "ties"
    )
    (
        hash_col,
        name_col,
        size_col,
        total_col,
        target_col,
        passes_col,
        cutoff_col,
        ties_col,
    ) = temp_cols
    keyed = docs.withColumns(
        {
            hash_col: F.xxhash64(F.lit(config.seed), "doc_id", "text"),
            # Encode the source as a non-null join key that sorts the null source last.
            name_col: F.coalesce(F.concat(F.lit("+"), "source"), F.lit("null")),
            size_col: word_count(),
        }
    )
    hashes = spool(keyed.select(hash_col, name_col, size_col))
    rules = spool(_rules(hashes.toDF("draw", *_LENGTH_KEYS), config))
    rules = rules.toDF(
        name_col, size_col, total_col, target_col, passes_col, cutoff_col, ties_col
    )
    joined = lookup_join(
        keyed, rules, [name_col, size_col], spread_by=[hash_col], key_profile=hashes
    )

    def with_plan(df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = (F.col(passes_col) + F.when(is_sampled, 1).otherwise(0)).cast("int")
        schema = "struct<size: long, source_size: long, target: double, copies: int>"
        return df.withColumn(
            plan_col, F.struct(size_col, total_col, target_col, copies).cast(schema)
        )

    is_within_cutoff = F.col(hash_col) <= F.col(cutoff_col)
    if rules.where(F.isnotnull(ties_col)).isEmpty():
        return with_plan(joined, is_within_cutoff).drop(*temp_cols)
    is_tied = F.isnotnull(ties_col) & (F.col(hash_col) == F.col(cutoff_col))
    (row_number_col,) = temp_column_names(joined, "number")
    tied = add_salted_row_number(
        joined.where(is_tied), [name_col, size_col], row_number_col
    )
    tied = with_plan(tied, F.col(row_number_col) <= F.col(ties_col)).drop(
        row_number_col
    )
    return (
        with_plan(joined.where(~is_tied), is_within_cutoff).union(tied).drop(*temp_cols)
    )


def _rules(hashes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute full `passes` and the cutoff hash (`last`) for an extra copy, per source and length.

    Duplicate rows share a hash. If only some rows at the cutoff are sampled, `ties` says how many.
    The bucket (`lane`) containing the cutoff is found from counts, so only its hashes are sorted.
    """
    hashes = hashes.withColumn("lane", F.shiftright("draw", 64 - SALT_BITS))
    bucket_counts = spool(hashes.groupBy(*_LENGTH_KEYS, "lane").count())
    quotas = spool(_compute_length_quotas(bucket_counts, config))
    cutoff_buckets = _find_quota_cutoffs(
        bucket_counts.join(quotas, _LENGTH_KEYS), "lane"
    ).drop("count")
    candidates = hashes.join(cutoff_buckets, [*_LENGTH_KEYS, "lane"])
    cutoff_hashes = _find_quota_cutoffs(
        candidates.groupBy(*_LENGTH_KEYS, "extra", "draw").count(), "draw"
    )
    ties = F.nullif("extra", "count").alias("ties")
    cutoffs = cutoff_hashes.select(*_LENGTH_KEYS, F.col("draw").alias("last"), ties)
    return quotas.drop("extra").join(cutoffs, _LENGTH_KEYS, "left")


def _find_quota_cutoffs(counts: DataFrame, order_col: str) -> DataFrame:
    """Return the row per source and length where the cumulative `count` reaches the `extra` quota.

    In the result, `extra` is the quota remaining before that row.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy(_LENGTH_KEYS).orderBy(order_col)
    ) - F.col("count")
    remaining = counts.withColumn("extra", F.col("extra") - preceding_count)
    return remaining.where(F.col("extra").between(1, F.col("count")))


def _compute_length_quotas(
    bucket_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute the number of full `passes` and `extra` documents for each source and length.

    A task holds one source's distinct lengths, at most sqrt(2n) for a source with n words.
    """

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        target = group["target"][0].as_py()
        total = group["source_size"][0].as_py()
        passes, remainder = divmod(round(target), max(total, 1))
        rng = np.random.default_rng([config.seed, total])
        extra = fit_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), remainder, rng
        )
        quotas = group.select(["name", "size", "source_size", "target"])
        quotas = quotas.append_column("passes", [np.full(len(group), passes)])
        return quotas.append_column("extra", [extra])

    length_counts = bucket_counts.groupBy("name", "size").agg(
        F.sum("count").alias("count")
    )
    return (
        length_counts.join(_compute_source_targets(bucket_counts, config), "name")
        .groupBy("name")
        .applyInArrow(fit_source, _QUOTAS_SCHEMA)
    )


def _compute_source_targets(
    bucket_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's `source_size` and allocate its `target` by water-filling.

    As words per unit of weight increase, sources reach their caps in order of size / weight.
    Capping too few or too many sources underestimates that rate, so the maximum is correct.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sources = bucket_counts.groupBy("name").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    if isinstance(config.weights, Mapping):
        weights_by_name = {
            f"+{source}": float(value) for source, value in config.weights.items()
        }
        sources = sources.withColumn(
            "weight", F.zeroifnull(look_up(F.col("name"), weights_by_name))
        )
    else:
        weight_cycle = F.lit([float(value) for value in config.weights])
        weight_index = ((F.col("place") - 1) % len(config.weights)).cast("int")
        sources = running_totals(sources, ["name"], {"place": F.lit(1)})
        sources = sources.withColumn("weight", F.get(weight_cycle, weight_index))

    order = [F.try_divide(size, weight).asc_nulls_last(), "name"]
    cumulative = running_totals(sources, order, {"words": size, "weights": weight})
    capped_words = config.max_passes * (F.col("words") - size)
    remaining_words = config.budget * F.col("words_overall") - capped_words
    remaining_weight = F.col("weights_overall") - F.col("weights") + weight
    words_per_weight = (
        cumulative.where(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(weight * words_per_weight, size * float(config.max_passes))
    return cumulative.select("name", "source_size", target.alias("target"))
