"""Exact substring deduplication across documents using a distributed suffix sort.

Suffixes are radix-sorted on their first `length` bytes only (their window), so the final groups
are exactly the duplicate windows. To distribute the sort, each window is keyed by an anchor, or
minimizer: the smallest hash among its substrings of about half its length. Equal windows have
equal anchors, and adjacent windows usually do, so they are shuffled as one contiguous piece.

1. Documents are partitioned into packs of a few megabytes. Each pack emits its anchors, once per
   distinct piece of surrounding text.
2. Each anchor bucket reports to the packs which of their anchors also occur in another pack.
   Windows with any other anchor cannot recur outside their pack and are never shuffled. It also
   flags hot anchors, which have many distinct pieces, as at both ends of a boilerplate line.
3. Each pack sorts the windows that may recur within it and forwards only first occurrences, so a
   bucket receives a passage from one document per pack, however many documents contain it. The
   windows of a hot anchor are redistributed over all buckets by a hash of the full window.
4. Each bucket sorts the windows of its pieces and reports the later occurrences.
5. Each pack removes those occurrences from its documents.

In a large corpus, data is routed from packs to buckets through relays (see `routes`). A relay acts
as a bucket to the previous level and a pack to the next, so it also forwards only first occurrences.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roastledger.llm import arrays
from roastledger.llm.columns import text_or_empty
from roastledger.llm.crowds import scatter
from roastledger.llm.routes import RoutingTopology
from roastledger.llm.suffix_sort import is_later_duplicate, to_uint64_digits
from roastledger.operators.sizing import repartition_for_expansion
from roastledger.sources.scratch import spool

MIN_PARTS = 32
WINDOWS_PER_SORT = 1 << 20
# An anchor is hot if its distinct pieces could fill this fraction of a bucket.
CROWDED_SHARE = 1 / 8
_CACHED_WINDOWS = 1 << 14
_MAX_ID = 2**63 - 1
_ROW_BYTES = 8

# `bucket` is a block's next hop. `buckets` holds the final destination of each anchor or piece.
_ANCHORS_SCHEMA = "bucket long, pack long, buckets array<int>, tags array<int>"
_SHARED_ANCHORS_SCHEMA = f"{_ANCHORS_SCHEMA}, is_crowded array<boolean>"
_DUPLICATES_SCHEMA = "pack long, starts array<int>, counts array<int>"
_PIECES_SCHEMA = f"bucket long, {_DUPLICATES_SCHEMA}, packs array<int>, buckets array<int>, ids array<long>, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    pack_bytes: int = 8 << 20,
    bucket_windows: int = 2 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes.

    A byte is removed if it lies in a substring of `length` bytes that also occurs in a document
    with a smaller `doc_id`. Spans are maximal half-open ranges [`start`, `end`) of UTF-8 bytes, so
    a removal may split a character. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, null ids sort last, other columns are ignored, and empty input
    returns no rows.

    The last three parameters control task size and do not affect the result. Heavily duplicated
    rows are salted across packs. A text is never split, so one longer than `pack_bytes` increases
    its pack's size and that task's memory use proportionally.
    """
    if length < 1:
        raise ValueError(f"A repeat is at least one byte long, not {length}")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.withColumn("pack", F.xxhash64("doc_id", "text"))
    size = F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes")
    key_stats = spool(texts.groupBy("pack").agg(size, F.count("*").alias("rows")))
    total_bytes = key_stats.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    n_packs = max(MIN_PARTS, math.ceil(total_bytes / pack_bytes))
    n_buckets = max(MIN_PARTS, math.ceil(total_bytes / bucket_windows))
    routes = RoutingTopology.between(n_packs, n_buckets, fan_out)
    steps = _TaskSteps(
        length, n_buckets, int(CROWDED_SHARE * bucket_windows / length), routes
    )
    hot_keys = key_stats.where((F.col("rows") > 1) & (F.col("bytes") > pack_bytes / 2))
    texts = scatter(texts, "pack", hot_keys).withColumn(
        "pack", F.pmod("pack", F.lit(n_packs))
    )

    # All three passes over the packs reuse the same shuffle of the texts.
    packs = _repartition_and_group(texts, "pack")
    anchors = packs.applyInArrow(lambda pack: steps.list_anchors(pack), _ANCHORS_SCHEMA)
    pieces = packs.cogroup(
        _repartition_and_group(_resolve_shared_anchors(anchors, steps), "pack")
    ).applyInArrow(
        lambda pack, shared_anchors: steps.cut_pieces(pack, shared_anchors),
        _PIECES_SCHEMA,
    )
    for level in range(1, routes.levels):
        pieces = _relay_pieces(pieces, steps, level)
    duplicates = _repartition_and_group(pieces, "bucket").applyInArrow(
        lambda blocks: steps.sort_bucket(blocks), _DUPLICATES_SCHEMA
    )
    return packs.cogroup(_repartition_and_group(duplicates, "pack")).applyInArrow(
        lambda pack, pack_duplicates: steps.cut_out(pack, pack_duplicates),
        _RESULT_SCHEMA,
    )


def _repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    return repartition_for_expansion(rows, key).groupBy(key)


def _resolve_shared_anchors(
    anchors: DataFrame, steps: _TaskSteps, level: int = 1
) -> DataFrame:
    """Return the shared anchors of each sender to this level, resolving later levels recursively."""
    nodes = _repartition_and_group(anchors, "bucket")
    if level == steps.routes.levels:
        return nodes.applyInArrow(
            lambda node: steps.keep_shared(node), _SHARED_ANCHORS_SCHEMA
        )
    forwarded = nodes.applyInArrow(
        lambda node: steps.relay_anchors(node, level), _ANCHORS_SCHEMA
    )
    return nodes.cogroup(
        _repartition_and_group(
            _resolve_shared_anchors(forwarded, steps, level + 1), "pack"
        )
    ).applyInArrow(
        lambda node, downstream: steps.keep_shared(node, downstream),
        _SHARED_ANCHORS_SCHEMA,
    )


def _relay_pieces(pieces: DataFrame, steps: _TaskSteps, level: int) -> DataFrame:
    nodes = _repartition_and_group(pieces, "bucket")
    return nodes.applyInArrow(
        lambda node: steps.relay_pieces(node, level), _PIECES_SCHEMA
    )


class _DocumentPack:
    """Documents concatenated in id order, so byte offsets are the same in every pass."""

    def __init__(self, documents: pa.Table) -> None:
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = documents["pack"][0].as_py()
        self.doc_ids = documents["doc_id"]
        self.ids = self.doc_ids.fill_null(_MAX_ID).to_numpy()
        self.data, self.offsets = arrays.to_byte_buffer(
            documents["text"].combine_chunks()
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _WindowRuns(NamedTuple):
    """Run-length encoded windows: `counts` consecutive windows from `starts`, one label per run."""

    starts: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, labels: np.ndarray) -> _WindowRuns:
        is_start = arrays.is_run_start(
            windows - np.arange(len(windows))
        ) | arrays.is_run_start(labels)
        return cls(
            windows[is_start], np.diff(arrays.run_offsets(is_start)), labels[is_start]
        )

    def pick(self, selection: np.ndarray | slice) -> _WindowRuns:
        return _WindowRuns(*(column[selection] for column in self))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the runs into window positions and labels; the inverse of `of`."""
        return arrays.ranges(self.starts, self.counts), np.repeat(
            self.labels, self.counts
        )

    def as_lists(self, offsets: np.ndarray) -> dict[str, pa.Array]:
        return {
            "starts": arrays.as_lists(self.starts.astype(np.int32), offsets),
            "counts": arrays.as_lists(self.counts.astype(np.int32), offsets),
        }


class _Pieces(NamedTuple):
    """Runs of `counts` windows, with their local buffer offset (`at`), source and destination."""

    at: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    packs: np.ndarray
    buckets: np.ndarray
    ids: np.ndarray

    def pick(self, selection: np.ndarray) -> _Pieces:
        return _Pieces(*(column[selection] for column in self))

    def cut_to(self, runs: _WindowRuns) -> _Pieces:
        """Slice the pieces to the given runs, each labelled with the index of its piece."""
        parents = self.pick(runs.labels)
        starts = parents.starts + runs.starts - parents.at
        return parents._replace(at=runs.starts, starts=starts, counts=runs.counts)


@dataclass(frozen=True)
class _TaskSteps:
    """Per-task processing steps. An anchor is encoded as its bucket id followed by a 32-bit tag.

    An anchor is hot if it has more than `crowd` distinct pieces, excluding the first in each pack.
    """

    length: int
    buckets: int
    crowd: int
    routes: RoutingTopology = RoutingTopology()

    def list_anchors(self, documents: pa.Table) -> pa.Table:
        pack = _DocumentPack(documents)
        runs = self._anchored_runs(pack)
        digits = to_uint64_digits(pack.data)
        is_repeated = _is_duplicate(runs.labels)
        starts, counts, anchors = runs.pick(is_repeated)
        first_hashes, last_hashes = (
            _hash_windows(digits, pos, self.length)
            for pos in (starts, starts + counts - 1)
        )
        piece_hashes = arrays.mix_bits(first_hashes) + last_hashes
        order = np.argsort(piece_hashes)
        distinct = order[
            arrays.is_run_start(piece_hashes[order])
            | arrays.is_run_start(anchors[order])
        ]
        return self._lists(
            np.append(runs.labels[~is_repeated], anchors[distinct]), pack.number, 0
        )

    def relay_anchors(self, blocks: pa.Table, level: int) -> pa.Table:
        """Forward each anchor once, plus once per extra piece until it exceeds the hot threshold."""
        anchors, _, is_first = _flatten_anchor_lists(blocks)
        repeated, piece_counts = np.unique(anchors[~is_first], return_counts=True)
        sorted_anchors = np.sort(anchors[is_first])
        capped_counts = np.minimum(piece_counts, self.crowd + 1)
        forwarded = np.append(
            sorted_anchors[arrays.is_run_start(sorted_anchors)],
            np.repeat(repeated, capped_counts),
        )
        return self._lists(forwarded, blocks["bucket"][0].as_py(), level)

    def keep_shared(
        self, blocks: pa.Table, downstream: pa.Table | None = None
    ) -> pa.Table:
        """Filter a node's anchor lists to anchors shared with other senders, and flag hot ones."""
        anchors, block_indices, is_first = _flatten_anchor_lists(blocks)
        repeated, piece_counts = np.unique(anchors[~is_first], return_counts=True)
        anchors = anchors[is_first]
        block_indices = block_indices[is_first]
        hot_anchors = repeated[piece_counts > self.crowd]
        is_shared = _is_duplicate(anchors)
        if downstream is not None:
            is_shared |= _is_in(anchors, _decode_anchors(downstream))
            hot_anchors = np.append(hot_anchors, _get_hot_anchors(downstream))
        anchors, (rows, offsets) = anchors[is_shared], _group_sorted_keys(
            block_indices[is_shared]
        )
        endpoints = {name: blocks[name].take(rows) for name in ("bucket", "pack")}
        is_hot = arrays.as_lists(_is_in(anchors, hot_anchors), offsets)
        return pa.table(
            {**endpoints, **_as_anchor_lists(anchors, offsets), "is_crowded": is_hot}
        )

    def cut_pieces(self, documents: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Emit one row of pieces per receiver, plus a null-text row for duplicates within the pack."""
        pack = _DocumentPack(documents)
        runs = self._anchored_runs(pack)
        digits = to_uint64_digits(pack.data)
        windows, _ = runs.pick(_is_duplicate(runs.labels)).windows()
        doc_offsets = pack.offsets[arrays.run_offsets(arrays.is_run_start(pack.ids))]
        duplicates = windows[self._find_copies(digits, doc_offsets, windows)]
        is_candidate = np.ones(len(pack.data), bool)
        is_candidate[duplicates] = False
        duplicate_runs = _WindowRuns.of(duplicates, pack.document_at(duplicates))
        duplicates_row = {
            "pack": [pack.number],
            **duplicate_runs.as_lists(np.array([0, len(duplicate_runs.starts)])),
        }

        windows, anchors = runs.pick(
            _is_in(runs.labels, _decode_anchors(shared_anchors))
        ).windows()
        windows, anchors = (
            windows[is_candidate[windows]],
            anchors[is_candidate[windows]],
        )
        is_hot = _is_in(anchors, _get_hot_anchors(shared_anchors))
        anchors[is_hot] = self._as_anchors(
            _hash_windows(digits, windows[is_hot], self.length)
        )
        starts, counts, anchors = _WindowRuns.of(windows, anchors)
        packs = np.full_like(starts, pack.number)
        ids = pack.ids[pack.document_at(starts)]
        pieces = _Pieces(starts, starts, counts, packs, anchors >> 32, ids)
        return self._send(pack.data, pieces, pa.table(duplicates_row), pack.number, 0)

    def relay_pieces(self, blocks: pa.Table, level: int) -> pa.Table:
        return self._send(*self._sort(blocks), blocks["bucket"][0].as_py(), level)

    def sort_bucket(self, blocks: pa.Table) -> pa.Table:
        return self._sort(blocks)[-1]

    def _sort(self, blocks: pa.Table) -> tuple[np.ndarray, _Pieces, pa.Table]:
        """Return a node's byte buffer, its first occurrences and all duplicates found so far."""
        upstream_duplicates = blocks.filter(blocks["text"].is_null()).select(
            ["pack", "starts", "counts"]
        )
        blocks = blocks.filter(blocks["text"].is_valid())
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(map(decompress, blocks["text"].to_pylist())), np.uint8
        )
        sizes = _flatten_list_column(blocks, "counts") + self.length - 1
        positions = arrays.lengths_to_offsets(sizes)[:-1]
        pieces = _Pieces(
            positions,
            *(_flatten_list_column(blocks, name) for name in _Pieces._fields[1:]),
        )

        order = np.argsort(pieces.ids)
        data = arrays.gather(data, positions[order], sizes[order])
        offsets = arrays.lengths_to_offsets(sizes[order])
        pieces = pieces.pick(order)._replace(at=offsets[:-1])
        doc_offsets = offsets[arrays.run_offsets(arrays.is_run_start(pieces.ids))]
        windows, piece_indices = _WindowRuns(
            pieces.at, pieces.counts, np.arange(len(order))
        ).windows()
        is_duplicate = self._find_copies(to_uint64_digits(data), doc_offsets, windows)

        originals, duplicates = (
            pieces.cut_to(_WindowRuns.of(windows[mask], piece_indices[mask]))
            for mask in (~is_duplicate, is_duplicate)
        )
        duplicates = duplicates.pick(
            np.argsort(duplicates.packs << 32 | duplicates.starts)
        )
        packs, pack_offsets = _group_sorted_keys(duplicates.packs)
        list_columns = _WindowRuns(
            duplicates.starts, duplicates.counts, duplicates.packs
        ).as_lists(pack_offsets)
        new_duplicates = pa.table({"pack": packs, **list_columns})
        return (
            data,
            originals,
            pa.concat_tables(
                [new_duplicates, upstream_duplicates.cast(new_duplicates.schema)]
            ),
        )

    def cut_out(self, documents: pa.Table, duplicates: pa.Table) -> pa.Table:
        pack = _DocumentPack(documents)
        starts = _flatten_list_column(duplicates, "starts")
        ends = np.sort(
            starts + _flatten_list_column(duplicates, "counts") + self.length - 1
        )
        starts = np.sort(starts)
        is_span_start = arrays.is_run_start(pack.document_at(starts)) | (
            starts > np.roll(ends, 1)
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        doc_starts = pack.offsets[pack.document_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, pack.offsets)
        kept_starts = np.append(0, ends)
        kept_bytes = arrays.gather(
            pack.data, kept_starts, np.append(starts, len(pack.data)) - kept_starts
        )
        kept_offsets = (
            pack.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": pack.doc_ids,
                "n_bytes": np.diff(pack.offsets),
                "spans": arrays.as_lists(spans, span_offsets),
                "kept": arrays.from_byte_buffer(kept_bytes, kept_offsets, pa.binary()),
            }
        )

    def _find_copies(
        self, digits: np.ndarray, doc_offsets: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Flag duplicate windows by sorting each batch together with earlier first occurrences."""
        is_duplicate = np.zeros(len(windows), bool)
        originals = windows[:0]
        offset = 0
        while offset < len(windows):
            batch = slice(offset, offset + max(WINDOWS_PER_SORT, 2 * len(originals)))
            candidates = np.append(originals, windows[batch])
            mask = is_later_duplicate(digits, doc_offsets, candidates, self.length)
            is_duplicate[batch], originals, offset = (
                mask[len(originals) :],
                candidates[~mask],
                batch.stop,
            )
        return is_duplicate

    def _anchored_runs(self, pack: _DocumentPack) -> _WindowRuns:
        """Return runs of all windows that lie within a single document, labelled by anchor."""
        minimizers = _compute_minimizers(pack.data, self.length)
        stops = np.maximum(pack.offsets[:-1], pack.offsets[1:] - self.length + 1)
        is_boundary = np.append(arrays.is_run_start(minimizers), True)
        is_boundary[pack.offsets] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        in_document = boundaries[:-1] < stops[pack.document_at(boundaries[:-1])]
        starts = boundaries[:-1][in_document]
        return _WindowRuns(
            starts,
            np.diff(boundaries)[in_document],
            self._as_anchors(minimizers[starts]),
        )

    def _as_anchors(self, hashes: np.ndarray) -> np.ndarray:
        return (arrays.mix_bits(hashes) % np.uint64(self.buckets << 32)).view(np.int64)

    def _lists(self, anchors: np.ndarray, sender: int, level: int) -> pa.Table:
        anchors = np.sort(anchors)
        next_hops, offsets = _group_sorted_keys(
            self.routes.next_stops(level + 1, sender, anchors >> 32)
        )
        endpoints = {"bucket": next_hops, "pack": np.full_like(next_hops, sender)}
        return pa.table({**endpoints, **_as_anchor_lists(anchors, offsets)})

    def _send(
        self,
        data: np.ndarray,
        pieces: _Pieces,
        duplicates: pa.Table,
        sender: int,
        level: int,
    ) -> pa.Table:
        """Build blocks of pieces for the next level, appending known duplicates as null-text rows."""
        next_hops = self.routes.next_stops(level + 1, sender, pieces.buckets)
        order = np.argsort(next_hops << 32 | pieces.at)
        pieces, (next_hops, offsets) = pieces.pick(order), _group_sorted_keys(
            next_hops[order]
        )
        sizes = pieces.counts + self.length - 1
        data = arrays.gather(data, pieces.at, sizes)
        bounds = arrays.lengths_to_offsets(sizes)[offsets]
        compress = zstandard.ZstdCompressor(1).compress
        texts = [compress(data[start:stop]) for start, stop in zip(bounds, bounds[1:])]
        blocks = {"bucket": next_hops, "pack": np.full_like(next_hops, sender)}
        for name, values in zip(pieces._fields[1:], pieces[1:]):
            downcast = values if name == "ids" else values.astype(np.int32)
            blocks[name] = arrays.as_lists(downcast, offsets)
        blocks["text"] = pa.array(texts, pa.binary())
        duplicate_hops = self.routes.next_stops(
            level + 1, sender, duplicates["pack"].to_numpy() % self.buckets
        )
        routed_duplicates = duplicates.append_column("bucket", pa.array(duplicate_hops))
        return pa.concat_tables(
            [pa.table(blocks), routed_duplicates], promote_options="default"
        )


def _hash_windows(digits: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Hash the full contents of each window."""
    hashes = np.zeros(len(windows), np.uint64)
    for offset in range(0, length, 8):
        excess_bytes = max(0, offset + 8 - length)
        hashes = arrays.mix_bits(
            hashes + (digits[windows + offset] >> 8 * excess_bytes)
        )
    return hashes


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash over the fixed-width substrings of the window at each position."""
    width = min(length, max(8, length // 16 * 8))
    n_substrings = length - width + 1
    digits = to_uint64_digits(data)
    minimizers = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - length + 1, _CACHED_WINDOWS):
        chunk = digits[start : start + _CACHED_WINDOWS + length - 1] >> 8 * max(
            0, 8 - width
        )
        hashes = np.zeros(len(chunk) - width + 1, np.uint64)
        for shift in range(0, width, 8):
            hashes = arrays.mix_bits(hashes + chunk[shift : shift + len(hashes)])
        covered = 1
        while covered < n_substrings:
            step = min(covered, n_substrings - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_repeated = np.empty(len(values), bool)
    is_repeated[order] = arrays.is_in_duplicate_run(arrays.is_run_start(values[order]))
    return is_repeated


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _as_anchor_lists(anchors: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    columns = {"buckets": anchors >> 32, "tags": anchors}
    return {
        name: arrays.as_lists(values.astype(np.int32), offsets)
        for name, values in columns.items()
    }


def _decode_anchors(blocks: pa.Table) -> np.ndarray:
    return (
        _flatten_list_column(blocks, "buckets") << 32
        | _flatten_list_column(blocks, "tags") & 0xFFFFFFFF
    )


def _get_hot_anchors(shared_anchors: pa.Table) -> np.ndarray:
    return _decode_anchors(shared_anchors)[
        _flatten_list_column(shared_anchors, "is_crowded") == 1
    ]


def _flatten_anchor_lists(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a node's anchors, their block indices and a mask of first occurrences per block."""
    anchors = _decode_anchors(blocks)
    block_indices = pc.list_parent_indices(blocks["tags"]).to_numpy()
    return (
        anchors,
        block_indices,
        arrays.is_run_start(anchors) | arrays.is_run_start(block_indices),
    )


def _group_sorted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of sorted keys and the offsets of their runs."""
    is_start = arrays.is_run_start(keys)
    return keys[is_start], arrays.run_offsets(is_start)


def _flatten_list_column(blocks: pa.Table, column: str) -> np.ndarray:
    return blocks[column].combine_chunks().flatten().cast(pa.int64()).to_numpy()
