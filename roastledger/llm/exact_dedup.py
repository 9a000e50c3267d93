"""Exact deduplication: count fingerprints in quotient filters, then compare candidates bytewise.

Each partition counts its texts' fingerprints, using one filter per band of fingerprints. A band's
filters are merged and split into finer bands, over as many levels as the fixed fan-out requires.
A text whose fingerprint occurs once is unique. Only the remaining texts are grouped by their
bytes, so a fingerprint collision never drops a document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastledger.llm import arrays
from roastledger.llm.columns import temp_column_names, text_or_empty
from roastledger.llm.quotient_filter import QuotientFilter
from roastledger.llm.sieve import bloom_filter_join
from roastledger.operators.sizing import shuffle_partitions
from roastledger.sources.scratch import spool

MAX_FILTER_ENTRIES = 2_000_000
FAN_OUT = 32
DUPLICATES_PER_SALT = 64


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text` for each document.

    Texts are compared bytewise, with null treated as empty. Exactly one row per duplicate group
    is kept, even if rows are identical: the one with the largest `doc_id`, with null lowest.
    Other columns are ignored, and empty input gives empty output. Lowering `fingerprint_bits` only
    increases the number of texts compared. A very long text is hashed in place and shuffled only
    if it may be a duplicate.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    fingerprinted = _with_fingerprint_counts(
        texts, "fingerprint", "count", fingerprint_bits
    )
    unique = fingerprinted.where(F.isnull("count")).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )

    # Scale the number of salts with the fingerprint count so no task gets all of a large group.
    max_salts = F.lit(4 * shuffle_partitions(docs.sparkSession))
    num_salts = F.least(F.ceil(F.col("count") / DUPLICATES_PER_SALT), max_salts)
    # Salt by row position to spread identical rows too, and materialize to keep the salts stable.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
    candidates = spool(
        fingerprinted.where(F.isnotnull("count")).withColumn("lane", salt)
    )
    groups = (
        candidates.groupBy("fingerprint", "count", "text")
        .agg(
            F.max(F.struct("doc_id", "lane")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    join_keys = ["fingerprint", "lane", "text"]
    is_first = (
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(F.desc("doc_id")))
        == 1
    )
    is_kept = is_first & (F.col("lane") == F.col("keeper.lane"))
    verified = candidates.join(
        groups.drop("count").hint("merge"), join_keys
    ).withColumns({"keep_id": F.col("keeper.doc_id"), "kept": is_kept})
    columns = ["doc_id", "keep_id", "group_size", "kept", "text"]
    return unique.select(*columns).unionByName(verified.select(*columns))


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns unchanged."""
    row_col, fingerprint_col, count_col = temp_column_names(
        docs, "row", "fingerprint", "count"
    )
    fingerprinted = _with_fingerprint_counts(
        docs, fingerprint_col, count_col, fingerprint_bits
    )
    unique = fingerprinted.where(F.isnull(count_col)).drop(fingerprint_col, count_col)
    candidates = fingerprinted.where(F.isnotnull(count_col)).drop(
        fingerprint_col, count_col
    )
    max_id_row = F.max_by(F.struct("*"), F.struct("doc_id")).alias(row_col)
    return unique.union(
        candidates.groupBy(text_or_empty()).agg(max_id_row).select(f"{row_col}.*")
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, entries: int = MAX_FILTER_ENTRIES
) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its exact `count`.

    A band with more than `entries` fingerprints is salted (`lane`), so each merge reads only some
    of the partitions. Each level uses fewer salts and finer bands, until each band is one filter.
    """
    num_bands = FAN_OUT
    num_salts = math.ceil(fingerprints.count() / (entries * FAN_OUT))

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            num_buffered += len(batch)
            if num_buffered >= entries:
                yield _build_band_filters(np.concatenate(buffer), FAN_OUT)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _build_band_filters(np.concatenate(buffer), FAN_OUT)

    filters = fingerprints.mapInArrow(build_filters, "band long, filter binary")
    filters = filters.withColumn("lane", F.spark_partition_id().cast("long"))
    while num_salts > 1:
        grouped = filters.withColumn("lane", F.col("lane") % num_salts).groupBy(
            "band", "lane"
        )
        num_bands = num_bands * min(num_salts, FAN_OUT)
        num_salts = math.ceil(num_salts / FAN_OUT)
        filters = grouped.applyInArrow(
            _make_band_refiner(num_bands), "band long, filter binary, lane long"
        )
    return filters.groupBy("band").applyInArrow(
        _merge_band, "fingerprint long, count long"
    )


def _with_fingerprint_counts(
    rows: DataFrame, fingerprint: str, count: str, bits: int
) -> DataFrame:
    """Add each text's fingerprint and that fingerprint's count, which is null if it occurs once."""
    if not 1 <= bits <= 64:
        raise ValueError(f"A fingerprint has 1 to 64 bits, not {bits}")
    rows = rows.withColumn(
        fingerprint, F.shiftright(F.xxhash64(text_or_empty()), 64 - bits)
    )
    duplicates = spool(
        find_duplicate_fingerprints(
            rows.select(F.col(fingerprint).alias("fingerprint"))
        )
    )
    return bloom_filter_join(rows, duplicates.toDF(fingerprint, count), fingerprint)


def _build_band_filters(
    fingerprints: np.ndarray, num_bands: int, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    order = np.argsort(band_ids := fingerprints % num_bands)
    band_starts = np.flatnonzero(arrays.is_run_start(band_ids[order]))
    counts = np.ones_like(fingerprints) if counts is None else counts
    parts = np.split(
        np.stack([fingerprints, counts]).view(np.uint64)[:, order],
        band_starts[1:],
        axis=1,
    )
    filters = [QuotientFilter.of(*part).to_bytes() for part in parts]
    return pa.record_batch({"band": band_ids[order[band_starts]], "filter": filters})


def _merge_filter_counts(filters: pa.Table) -> list[np.ndarray]:
    merged = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    )
    return [column.view(np.int64) for column in merged.counts()]


def _make_band_refiner(num_bands: int) -> Callable[[pa.Table], pa.Table]:
    def refine_band(group: pa.Table) -> pa.Table:
        fingerprints, counts = _merge_filter_counts(group)
        refined = pa.table(_build_band_filters(fingerprints, num_bands, counts))
        return refined.append_column("lane", pa.repeat(group["lane"][0], len(refined)))

    return refine_band


def _merge_band(band: pa.Table) -> pa.Table:
    fingerprints, counts = _merge_filter_counts(band)
    return pa.table({"fingerprint": fingerprints, "count": counts}).filter(counts > 1)
