"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r only if some variant lies within ceil(r / 2) of
both. Each fingerprint therefore emits every variant in its Hamming ball, and equal variants collide.

A ball of radius 2 has 2,081 variants, so they are shuffled in factored form. The shuffle key is a
variant's low-bit prefix (the `stem` column), and one row represents all of a fingerprint's variants
with that prefix; the receiving task expands them. Hot prefixes with too many variants for one task,
as around a large cluster of near-duplicates, are extended until they fit.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.llm import arrays
from roastledger.llm.columns import (
    join_key,
    map_text_to_number,
    temp_column_names,
    text_or_empty,
)
from roastledger.llm.components import connected_components, local_roots
from roastledger.llm.sieve import bloom_filter_join
from roastledger.operators.sizing import shuffle_partitions, repartition_for_expansion
from roastledger.sources.scratch import spool

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
VARIANTS_PER_PREFIX = 2_000_000
PREFIXES_PER_TASK = 8
PREFIX_GROWTH = 16


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a whole text as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle of `shingle_words` words,
    including duplicates, is joined by spaces and hashed with XXH64. A bit is set if more than half
    of the hashes have it. A shorter text is one shingle; null text or text with no words gives zero.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    return map_text_to_number(
        text_or_empty(text), partial(_compute_fingerprints, shingle_words), "long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document: `doc_id`, `fingerprint` and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest `doc_id` in the connected component. Texts without words share
    the fingerprint zero. Duplicate rows are preserved, `component_id` is null only if all ids in
    the component are null, other columns are ignored, and empty input returns no rows. Even a very
    long text is hashed by a single task, using about thirty times its size in memory.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    with_roots = spool(_with_component_roots(fingerprints, max_distance))
    component_ids = spool(
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component of `find_near_duplicates`, with all its columns.

    The row with the smallest `doc_id` is kept; null ids sort last. Rows are selected using ids and
    hashes, and only the duplicate keys are joined back to the texts.
    """
    key_col, keep_col, row_col = temp_column_names(docs, "key", "stays", "row")
    key_fields = (F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    docs = docs.withColumn(
        key_col, join_key("no_id boolean, id long, text long", *key_fields)
    )
    fingerprints = docs.select(key_col, fingerprint("text", shingle_words)).toDF(
        "key", "fingerprint"
    )
    duplicate_keys = spool(
        _find_duplicate_keys(_with_component_roots(fingerprints, max_distance))
    ).toDF(key_col, keep_col)
    flagged = bloom_filter_join(docs, duplicate_keys, key_col)
    deduplicated = flagged.where(F.isnull(keep_col))
    if not duplicate_keys.where(keep_col).isEmpty():
        representatives = (
            flagged.where(keep_col)
            .groupBy(key_col)
            .agg(F.any_value(F.struct("*")).alias(row_col))
        )
        deduplicated = deduplicated.union(representatives.select(f"{row_col}.*"))
    return deduplicated.drop(key_col, keep_col)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_prefix: int = VARIANTS_PER_PREFIX,
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges with the same connected components as all close pairs.

    A cluster of close fingerprints yields about one edge per member rather than one per pair.
    `variants_per_prefix` bounds task memory and does not affect the components.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            f"Ball hashing is feasible for 0 to 8 bits, not {max_distance}"
        )
    radius = math.ceil(max_distance / 2)
    distinct_fingerprints = spool(fingerprints.select("fingerprint").distinct())
    prefixes = _partition_by_prefix(distinct_fingerprints, radius, variants_per_prefix)

    def link_group(group: pa.Table) -> pa.Table:
        return _link_within_prefix(group, max_distance)

    return (
        repartition_for_expansion(prefixes, "length", "stem")
        .groupBy("length", "stem")
        .applyInArrow(link_group, "fingerprint long, other long")
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the representative fingerprint of the row's connected component."""
    fingerprints = spool(fingerprints)
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _find_duplicate_keys(with_roots: DataFrame) -> DataFrame:
    """Return each `key` with rows to drop; `stays` marks a component's first key, which keeps one."""
    with_roots = spool(with_roots.select("root", "key"))
    components = with_roots.groupBy("root").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    members = with_roots.join(spool(components.where(F.col("size") > 1)), "root")
    key_counts = members.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    return key_counts.where(~F.col("stays") | (F.col("count") > 1)).drop("count")


def _partition_by_prefix(
    distinct_fingerprints: DataFrame, radius: int, capacity: int
) -> DataFrame:
    """Return rows of `fingerprint`, prefix (`stem`), its `length` and remaining bit flips (`spare`)."""
    n_variants = distinct_fingerprints.count() * _hamming_ball_size(
        FINGERPRINT_BITS, radius
    )
    min_prefixes = PREFIXES_PER_TASK * shuffle_partitions(
        distinct_fingerprints.sparkSession
    )
    start, length = 0, min(
        FINGERPRINT_BITS, max(min_prefixes, 2 * n_variants // capacity).bit_length()
    )
    pending = distinct_fingerprints.withColumns(
        {"stem": F.lit(0).cast("long"), "spare": F.lit(radius)}
    )
    completed = []
    while True:
        pending = _extend_prefixes(
            repartition_for_expansion(pending, "fingerprint"), start, length, radius
        )
        ball_sizes = F.lit(
            [
                _hamming_ball_size(FINGERPRINT_BITS - length, budget)
                for budget in range(radius + 1)
            ]
        )
        loads = pending.groupBy("stem").agg(
            F.sum(F.get(ball_sizes, "spare")).alias("load")
        )
        hot_prefixes = spool(loads.where(F.col("load") > capacity).select("stem"))
        if length == FINGERPRINT_BITS or hot_prefixes.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        completed.append(pending.join(hot_prefixes, "stem", "left_anti"))
        pending = spool(pending.join(hot_prefixes, "stem", "left_semi"))
        start, length = length, min(FINGERPRINT_BITS, length + PREFIX_GROWTH)


def _extend_prefixes(
    prefixes: DataFrame, start: int, stop: int, radius: int
) -> DataFrame:
    """Extend each prefix with every variant of bits [`start`, `stop`) its remaining flips allow."""
    masks_by_budget = [
        _bit_flip_masks(start, stop, budget).view(np.int64).tolist()
        for budget in range(radius + 1)
    ]
    flip_masks = F.get(
        F.from_json(F.lit(str(masks_by_budget)), "array<array<long>>"), "spare"
    )
    range_mask = F.shiftleft(
        F.shiftrightunsigned(F.lit(-1).cast("long"), FINGERPRINT_BITS - stop + start),
        start,
    )
    new_bits = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(range_mask)
    return prefixes.withColumn("flip", F.explode(flip_masks)).select(
        "fingerprint",
        F.col("stem").bitwiseOR(new_bits).alias("stem"),
        F.lit(stop).alias("length"),
        (F.col("spare") - F.bit_count("flip")).alias("spare"),
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _bit_flip_masks(start: int, stop: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most `max_flips` bits set in the range [`start`, `stop`)."""
    bits = [1 << bit for bit in range(start, stop)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64)


def _link_within_prefix(rows: pa.Table, max_distance: int) -> pa.Table:
    """Expand one prefix's variants, verify colliding pairs and reduce them to a spanning forest."""
    rows = rows.sort_by("fingerprint")
    signed = rows["fingerprint"].to_numpy()
    flip_budgets = rows["spare"].to_numpy()
    fingerprints = signed.view(np.uint64)
    length = rows["length"][0].as_py()
    base_variants = fingerprints >> length << length | rows["stem"].to_numpy().view(
        np.uint64
    )
    variants, source_rows = [], []
    for budget in np.unique(flip_budgets):
        indices = np.flatnonzero(flip_budgets == budget)
        flip_masks = _bit_flip_masks(length, FINGERPRINT_BITS, budget)
        variants.append(
            np.bitwise_xor.outer(base_variants[indices], flip_masks).ravel()
        )
        source_rows.append(np.repeat(indices, len(flip_masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)

    order = np.argsort(variants)
    order = order[arrays.is_in_duplicate_run(arrays.is_run_start(variants[order]))]
    variants = variants[order]
    source_rows = source_rows[order]
    collision_offsets = arrays.run_offsets(arrays.is_run_start(variants))
    # If two fingerprints are close via a variant, both are close to that variant's nearest fingerprint.
    distances = np.bitwise_count(variants ^ fingerprints[source_rows]).astype(np.int64)
    nearest = np.minimum.reduceat(
        distances * len(rows) + source_rows, collision_offsets[:-1]
    ) % len(rows)
    pairs = np.unique(
        np.repeat(nearest, np.diff(collision_offsets)) * len(rows) + source_rows
    )
    left, right = np.divmod(pairs, len(rows))
    is_close = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )

    roots = signed[local_roots(len(rows), left[is_close], right[is_close])]
    return pa.table({"fingerprint": signed, "other": roots}).filter(signed != roots)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    data, offsets = _collapse_whitespace(*arrays.to_byte_buffer(pc.ascii_lower(texts)))
    words = arrays.find_words(data, offsets)
    word_counts = np.diff(words.offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_words = arrays.ranges(words.offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(widths - 1, shingle_counts)
    spans = map(
        slice, words.starts[first_words].tolist(), words.ends[last_words].tolist()
    )
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(shingle_counts)
    starts = arrays.lengths_to_offsets(shingle_counts)[nonempty_rows]
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[
            nonempty_rows[2 * votes > shingle_counts[nonempty_rows]]
        ] |= np.uint64(1 << bit)
    return fingerprints.view(np.int64)


def _collapse_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of whitespace with one space, so that a shingle is a contiguous slice."""
    is_space = arrays.is_space(data)
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    normalized = np.where(is_space, np.uint8(0x20), data)
    return np.delete(normalized, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )
