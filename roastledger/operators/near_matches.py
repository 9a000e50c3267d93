"""Exact search for strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.operators.sizing import repartition_for_expansion

BLOCK_LENGTH = 256
_DIGEST_LENGTH = 64


def nearest_within_one_edit(
    probes: DataFrame, entries: DataFrame, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """For each probe, aggregate the entries at its minimum edit distance, if that is 0 or 1.

    `probes` has distinct `text`. `entries` has distinct `text`, a `weight` to sum and a
    sortable `best` to minimise. The result has `text`, `distance`, `weight` and `best`.

    A deletion variant is a string with one character removed, together with that position (`gap`);
    gap 0 is the unmodified string. Strings are one edit apart exactly when their variants match as
    a substitution, deletion or insertion. Entries are aggregated per variant before the join, so
    each probe variant matches at most one row, however many entries are similar.

    A variant stores only the block of `block_length` characters containing its gap, plus the
    remainder (hashed with SHA-256 if long), so long strings are not copied once per character.
    Variants are generated only for strings within one character in length of one on the other side.
    """
    probes, entries = _filter_by_similar_length(
        probes, entries
    ), _filter_by_similar_length(entries, probes)
    probes = probes.withColumn("probe", _hash_if_long(F.col("text")))
    gap, original, variant, starts_run = map(
        F.col, ("gap", "whole", "cut", "starts_run")
    )
    variant_index = (
        _with_deletion_variants(entries, block_length, past_end=0)
        .groupBy(
            "start", "gap", F.when(gap == 0, original).otherwise(variant).alias("rest")
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(starts_run, F.col("weight"))).alias("weight_as_insertion"),
            F.min("best").alias("best"),
        )
    )

    def build_lookup(
        edit: str, condition: Column, position: Column, remainder: Column
    ) -> Column:
        return F.struct(
            F.when(condition, edit).alias("edit"),
            position.alias("gap"),
            remainder.alias("rest"),
        )

    in_block = gap.between(1, F.length("block"))
    no_gap = F.lit(0)
    lookups = F.array(
        build_lookup("none", (gap == 0) & (F.col("start") == 0), no_gap, original),
        build_lookup("replace", in_block, gap, variant),
        build_lookup("delete", in_block & starts_run, no_gap, variant),
        build_lookup("insert", gap > 0, gap, original),
    )
    edit = F.col("edit")
    weight = F.when(edit == "insert", F.col("weight_as_insertion")).otherwise(
        F.col("weight")
    )
    nearest = (
        _with_deletion_variants(probes, block_length, past_end=1)
        .select("probe", "start", F.inline(lookups))
        .where(edit.isNotNull())
        .join(variant_index.hint("merge"), ["start", "gap", "rest"])
        .groupBy("probe")
        .agg(
            F.min((edit != "none").cast("int")).alias("distance"),
            F.coalesce(F.sum(F.when(edit == "none", weight)), F.sum(weight)).alias(
                "weight"
            ),
            F.coalesce(
                F.min(F.when(edit == "none", F.col("best"))), F.min("best")
            ).alias("best"),
        )
    )
    return probes.select("probe", "text").join(nearest, "probe").drop("probe")


def _filter_by_similar_length(df: DataFrame, other: DataFrame) -> DataFrame:
    length = F.length("text")
    other_lengths = other.agg(F.collect_set(length)).scalar()
    return df.where(
        F.arrays_overlap(other_lengths, F.array(length - 1, length, length + 1))
    )


def _hash_if_long(text: Column) -> Column:
    """Return the string's SHA-256 digest, or the string itself if it is shorter."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def _with_deletion_variants(
    df: DataFrame, block_length: int, past_end: int
) -> DataFrame:
    """Emit a row per block `start` and `gap`, with the original (`whole`) and its variant (`cut`).

    Each `block` includes one extra character, which shifts into the block after a deletion.
    """
    start, gap = F.col("start"), F.col("gap")
    prefix = F.left("text", start)

    def encode_remainder(length: int) -> Column:
        return _hash_if_long(F.concat(prefix, F.substr("text", start + length + 1)))

    starts = F.sequence(F.lit(0), F.length("text"), F.lit(block_length))
    blocks = df.withColumn("start", F.explode(starts)).withColumns(
        {
            "previous": F.right(prefix, F.lit(1)),
            "block": F.substring("text", start + 1, block_length + 1),
            "around_whole": encode_remainder(block_length),
            "around_cut": encode_remainder(block_length + 1),
        }
    )
    gaps = F.sequence(
        F.lit(0), F.least(F.length("block") + past_end, F.lit(block_length))
    )
    original = F.left("block", F.lit(block_length))
    variant = F.concat(F.left("block", gap - 1), F.substr("block", gap + 1))
    previous_char = F.when(gap == 1, F.col("previous")).otherwise(
        F.substring("block", gap - 1, 1)
    )
    return (
        repartition_for_expansion(
            blocks.drop("text"), F.xxhash64("start", "block", "around_whole")
        )
        .withColumn("gap", F.explode(gaps))
        .withColumns(
            {
                "whole": F.struct(
                    original.alias("near"), F.col("around_whole").alias("far")
                ),
                "cut": F.struct(
                    variant.alias("near"), F.col("around_cut").alias("far")
                ),
                # Deletions within a run of equal characters are equivalent; count only the first.
                "starts_run": F.substring("block", gap, 1) != previous_char,
            }
        )
    )
