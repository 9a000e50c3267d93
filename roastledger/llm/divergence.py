"""Audit how term distributions diverge between the sources of a corpus.

A term is a run of letters, where every non-ASCII byte counts as a letter and only A to Z are
lowercased. A single `bytes.translate` lowercases letters and replaces other bytes with spaces,
`bytes.split` tokenizes the result, and a Counter per document gives both term frequencies and,
through its keys, document frequencies. Counts stay sparse throughout: a source has no row for a
term it lacks, and all such terms are handled at once using the source's smoothed minimum share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from roastledger.llm import arrays
from roastledger.llm.columns import PORTION_SIZE, text_or_empty
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import top_per_group
from roastledger.operators.sizing import shuffle_partitions, repartition_for_expansion
from roastledger.sources.scratch import spool

# Counts a task buffers before aggregating or flushing, and the target shares per term block.
HELD_COUNTS, BLOCK_SHARES = 1 << 20, 1 << 21
# Maximum number of sources along each side of a distance matrix tile.
SOURCES_PER_TILE = 1 << 10

_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else 0x20 for byte in range(256)
).lower()
_GROUP = ["lang", "source"]
_TERM = ["lang", "term"]
_TILE_KEYS = ["lang", "block", "down", "across"]
_DISTANCES_SCHEMA = "lang string, source string, first_slot int, distances array<long>"
_SPARSE_ROWS_SCHEMA = (
    "lang string, term binary, documents long, lang_count long, "
    "sources array<string>, counts array<long>"
)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for a source audit.

    A language's vocabulary is the terms found in at least `min_documents` of its documents.
    A term's share is the integer 1 + floor(`scale` * (count + `smoothing`) / total), where total
    is the sum of smoothed counts over the vocabulary. Each source reports its `top_terms` most
    overrepresented terms.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50

    def __post_init__(self) -> None:
        if min(self.min_documents, self.smoothing, self.scale, self.top_terms) < 1:
            raise ValueError(f"Every figure of an audit must be at least 1: {self}")

    def share(self, count: Column, total_col: str) -> Column:
        """Return a term's smoothed, scaled share, or 0 if the vocabulary is empty.

        Decimal arithmetic keeps the product exact for counts above ten billion.
        """
        scaled = (count + self.smoothing).cast("decimal(19)") * self.scale
        denominator = F.nullifzero(
            F.col(total_col) + self.smoothing * F.col("kept_terms")
        )
        return F.zeroifnull(F.call_function("div", scaled, denominator) + 1)


def audit_sources(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    tile_size: int = SOURCES_PER_TILE,
) -> DataFrame:
    """Compute pairwise distances and overrepresented terms for the sources of each language.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Where `part` is `pair`, `item` is
    another source in the language and `value` is the L1 distance between their shares over the
    vocabulary. Where `part` is `term`, `item` is one of the source's terms whose share exceeds its
    language-wide share, and `value` is the excess. Rows are ranked by descending value, with ties
    broken by the item's bytes.

    A null text, language or source is treated as empty. A source with no terms still gets pair
    rows, with value 0 if the vocabulary is empty. Duplicate rows are each counted, other columns
    are ignored, and empty input gives empty output. A very long text needs memory for three times
    its bytes plus its distinct terms. The output is quadratic in the sources per language, but a
    task holds only one tile, with `tile_size` sources per side. Tile size does not affect results.
    """
    if tile_size < 1:
        raise ValueError(f"A tile holds at least one source, not {tile_size}")
    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP, "text"))
    )
    counts = spool(count_frequent_terms(texts, config.min_documents))
    source_stats = spool(_compute_source_stats(texts, counts, config))
    source_stats = source_stats.withColumn(
        "blocks", _blocks_per_language(source_stats, tile_size)
    )
    shares = lookup_join(counts, source_stats, _GROUP, "inner", spread_by=["term"])
    shares = shares.withColumn("share", config.share(F.col("count"), "total"))

    excess = (F.col("share") - config.share(F.col("lang_count"), "lang_total")).alias(
        "value"
    )
    terms = shares.select(*_GROUP, F.col("term").cast("string").alias("item"), excess)
    order = [F.desc("value"), "item"]
    top_terms = top_per_group(
        terms.where(F.col("value") > 0), _GROUP, order, config.top_terms
    )
    pair_rank = F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order))
    pairs = _compute_pairwise_distances(shares, source_stats, tile_size).withColumn(
        "place", pair_rank
    )

    def format_output(df: DataFrame, part: str) -> DataFrame:
        rank = F.col("place").alias("rank")
        return df.select(*_GROUP, F.lit(part).alias("part"), "item", "value", rank)

    return format_output(pairs, "pair").union(format_output(top_terms, "term"))


def count_terms(text: bytes) -> Counter[bytes]:
    """Count occurrences of each term. Long texts are tokenized in chunks, at term boundaries."""
    normalized = text.translate(_LETTERS_ONLY)
    counts = Counter()
    start = 0
    while (stop := normalized.find(b" ", start + PORTION_SIZE)) >= 0:
        counts.update(normalized[start:stop].split())
        start = stop
    counts.update(normalized[start:].split())
    return counts


def count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each vocabulary `term`'s `count` per source that contains it, and its `lang_count`.

    Tasks emit one sparse row per term, so hot sources and terms are aggregated before the shuffle.
    """
    binary_texts = texts.select(*_GROUP, F.col("text").cast("binary"))
    term_window = Window.partitionBy(_TERM)
    return (
        binary_texts.mapInArrow(_count_terms_in_partition, _SPARSE_ROWS_SCHEMA)
        .withColumns(
            {
                name: F.sum(name).over(term_window)
                for name in ("documents", "lang_count")
            }
        )
        .where(F.col("documents") >= min_documents)
        .select(*_TERM, "lang_count", F.inline(F.arrays_zip("sources", "counts")))
        .groupBy(*_TERM, F.col("sources").alias("source"), "lang_count")
        .agg(F.sum("counts").alias("count"))
    )


def _count_terms_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for chunk in arrays.iter_chunks(
            arrays.get_offsets(batch["text"]), PORTION_SIZE
        ):
            buffer.append(_count_terms_by_document(batch[chunk]))
            if sum(map(len, buffer)) >= HELD_COUNTS:
                buffer = [_sum_counts(buffer)]
                if len(buffer[0]) >= HELD_COUNTS * 2 / 3:
                    yield from _to_sparse_rows(buffer.pop())
                pa.default_memory_pool().release_unused()
    if buffer:
        yield from _to_sparse_rows(_sum_counts(buffer))


def _count_terms_by_document(documents: pa.RecordBatch) -> pa.Table:
    terms, counts, terms_per_doc = [], [], []
    for counter in map(count_terms, documents["text"].to_pylist()):
        terms += counter
        counts += counter.values()
        terms_per_doc.append(len(counter))
    doc_indices = np.repeat(np.arange(len(terms_per_doc)), terms_per_doc)
    return pa.table(
        {
            **{name: documents[name].take(doc_indices) for name in _GROUP},
            "term": pa.array(terms, pa.binary()),
            "count": np.array(counts, np.int64),
            "documents": np.ones(len(terms), np.int64),
        }
    )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by([*_GROUP, "term"], use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns(
        {"count_sum": "count", "documents_sum": "documents"}
    ).select(tables[0].column_names)


def _to_sparse_rows(term_counts: pa.Table) -> list[pa.RecordBatch]:
    aggregations = {
        "documents": ("documents", "sum"),
        "lang_count": ("count", "sum"),
        "sources": ("source", "list"),
        "counts": ("count", "list"),
    }
    rows = term_counts.group_by(_TERM, use_threads=False).aggregate(
        list(aggregations.values())
    )
    rows = rows.select([*_TERM, *map("_".join, aggregations.values())])
    return rows.rename_columns([*_TERM, *aggregations]).to_batches()


def _compute_source_stats(
    texts: DataFrame, counts: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute each source's `total`, index in its language (`slot`) and minimum share (`least`)."""
    totals = counts.groupBy(_GROUP).agg(F.sum("count").alias("total"))
    vocab_sizes = counts.groupBy("lang").agg(
        F.count_distinct("term").alias("kept_terms")
    )
    lang_window = Window.partitionBy("lang")
    return (
        texts.select(_GROUP)
        .distinct()
        .join(totals, _GROUP, "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
        .withColumns(
            {
                "slot": F.row_number().over(lang_window.orderBy("source")) - 1,
                "slots": F.count("*").over(lang_window),
                "lang_total": F.sum("total").over(lang_window),
                "least": config.share(F.lit(0), "total"),
            }
        )
    )


def _blocks_per_language(source_stats: DataFrame, tile_size: int) -> Column:
    """Choose enough term blocks to bound memory per block and give each task several blocks."""
    num_shares = source_stats.agg(F.zeroifnull(F.sum("kept_terms"))).first()[0]
    block_size = min(
        BLOCK_SHARES, num_shares / (4 * shuffle_partitions(source_stats.sparkSession))
    )
    # Each block outputs a side x side matrix, so give it at least `side` terms.
    side = F.least("slots", F.lit(tile_size))
    return F.greatest(
        F.ceil(F.col("kept_terms") / F.greatest(block_size / side, side)), F.lit(1)
    )


def _compute_pairwise_distances(
    shares: DataFrame, source_stats: DataFrame, tile_size: int
) -> DataFrame:
    """Compute the L1 distance (`value`) from each source to every other source (`item`).

    Sources are split into bands, and each tile compares a row band (`down`) with a column band
    (`across`). A source's shares are replicated to every tile in its band's row and column.
    Partial distances are then summed over term blocks.
    """
    band = F.floor(F.col("slot") / tile_size)
    num_bands = F.ceil(F.col("slots") / tile_size)
    step = F.explode(F.sequence(1 - num_bands, num_bands - 1)).alias("step")
    row_band, col_band = (
        F.pmod(band + clamp("step", F.lit(0)), num_bands)
        for clamp in (F.least, F.greatest)
    )

    def group_by_tile(df: DataFrame, block: Column, *columns: str) -> GroupedData:
        replicated = (
            df.withColumn("band", band).withColumn("block", block).select("*", step)
        )
        keyed = replicated.select("lang", "block", row_band, col_band, *columns).toDF(
            *_TILE_KEYS, *columns
        )
        return repartition_for_expansion(keyed, *_TILE_KEYS).groupBy(_TILE_KEYS)

    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    distances = (
        group_by_tile(
            shares, F.pmod(F.xxhash64("term"), "blocks"), "term", "slot", "share"
        )
        .cogroup(
            group_by_tile(
                source_stats,
                all_blocks,
                "source",
                "slot",
                "band",
                "least",
                "kept_terms",
            )
        )
        .applyInArrow(_compute_tile_distances, _DISTANCES_SCHEMA)
        .groupBy(*_GROUP, "first_slot")
        .applyInArrow(_sum_partial_distances, _DISTANCES_SCHEMA)
        .select(*_GROUP, "first_slot", F.posexplode("distances").alias("slot", "value"))
        .withColumn("slot", F.col("first_slot") + F.col("slot"))
    )
    source_names = source_stats.select("lang", "slot", "source").toDF(
        "lang", "slot", "item"
    )
    return distances.join(source_names, ["lang", "slot"]).where(
        F.col("item") != F.col("source")
    )


class _Band(NamedTuple):
    """The sources on one axis of a tile. `shares` and the mask `has` are indexed [term, source]."""

    sources: pa.Table
    least: np.ndarray
    shares: np.ndarray
    has: np.ndarray

    @classmethod
    def of(cls, cells: pa.Table, terms: pa.DictionaryArray, sources: pa.Table) -> _Band:
        sources = sources.sort_by("slot")
        min_shares = sources["least"].to_numpy()
        source_indices = cells["slot"].to_numpy() - _first_slot(sources)
        in_band = (source_indices >= 0) & (source_indices < len(sources))
        shares = np.tile(min_shares, (len(terms.dictionary), 1))
        has_term = np.zeros(shares.shape, bool, "F")
        coords = (terms.indices.to_numpy()[in_band], source_indices[in_band])
        shares[coords], has_term[coords] = cells["share"].to_numpy()[in_band], True
        return cls(sources, min_shares, shares, has_term)

    def terms_by_source(self) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (i, np.flatnonzero(self.has[:, i])) for i in np.flatnonzero(self.has.any(0))
        )


def _compute_tile_distances(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute one term block's contribution to a tile's distances.

    Starts from a baseline in which every term is absent from every source, then corrects it for
    each cell present. Only the first block includes the baseline, for the whole vocabulary.
    """
    terms = cells["term"].combine_chunks().dictionary_encode()
    row_band, col_band = (
        _Band.of(cells, terms, sources.filter(pc.equal(sources["band"], sources[side])))
        for side in ("down", "across")
    )
    baseline = np.abs(row_band.least[:, None] - col_band.least)
    distances = baseline * (
        0 if sources["block"][0].as_py() else sources["kept_terms"][0].as_py()
    )
    for i, term_indices in row_band.terms_by_source():
        shares = row_band.shares[term_indices, i, None]
        other_shares = col_band.shares[term_indices]
        distances[i] += (
            np.abs(shares - other_shares) - np.abs(row_band.least[i] - other_shares)
        ).sum(axis=0)
    for i, term_indices in col_band.terms_by_source():
        shares = col_band.shares[term_indices, i, None]
        distances[:, i] += (np.abs(shares - row_band.least) - baseline[:, i]).sum(
            axis=0
        )
    first_slot = pa.array(
        np.full(len(distances), _first_slot(col_band.sources), np.int32)
    )
    return _with_distances(
        row_band.sources.append_column("first_slot", first_slot), distances
    )


def _first_slot(sources: pa.Table) -> int:
    return sources["slot"][0].as_py()


def _sum_partial_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the partial distances between one source and one band over all term blocks."""
    total = 0
    for batch in batches:
        total += (
            batch["distances"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        )
    yield from _with_distances(pa.table(batch[:1]), total[None]).to_batches()


def _with_distances(sources: pa.Table, distances: np.ndarray) -> pa.Table:
    offsets = np.arange(len(sources) + 1) * distances.shape[1]
    distance_lists = arrays.as_lists(distances.ravel(), offsets)
    return sources.select([*_GROUP, "first_slot"]).append_column(
        "distances", distance_lists
    )
