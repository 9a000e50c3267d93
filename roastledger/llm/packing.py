"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (a sequence's remaining
capacity) that fits it (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). This
implementation assigns pieces in parallel, in supersteps:

1. Open new sequences, using a lower bound on the number that the longest pending pieces need.
2. Range-partition and sort pieces and gaps together by descending size.
3. Scan the sorted rows as a stack: each gap is pushed, and each piece pops the smallest free gap
   that fits it. The scan is implemented as a distributed running total of the stack height.
4. Use the height as a rank. When pieces compete for a gap, the first gets it and the next gets
   the one below, so a piece's gap is the preceding row with the same rank.
5. Subtract the assigned lengths from the gaps and carry unmatched pieces to the next superstep.

Each height is crossed at most once per size and direction, and a sequence holds at most `capacity`
pieces, so window partitions stay bounded even when document lengths are heavily skewed. The
supersteps process only sizes and keys, and about a dozen are usually enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from roastledger.llm import arrays, bpe
from roastledger.llm.columns import convert_column, temp_column_names, sanitize_utf8
from roastledger.llm.vocabulary import Vocabulary
from roastledger.llm.word_memo import TEXT_CHUNK_SIZE
from roastledger.operators.ordering import running_totals
from roastledger.sources.scratch import spool

ID_TYPE = np.dtype("<u4")

# Each state row is a pending piece or a gap. For gaps, `key` and `tie` both hold the sequence ID.
_STATE_COLUMNS = ("is_piece", "size", "tie", "key")


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize `text` and explode each document into one row per piece.

    Replaces `text` with `piece` (zero-based), `start`, `length` and `ids`. Existing columns with
    those names are overwritten, and all others are preserved. `ids` holds little-endian uint32
    values, the layout that training data loaders memory-map.

    `end_id` is appended to every document, so null or empty text yields only that ID. Documents
    longer than `capacity` are split into full pieces plus a remainder. Duplicate rows are split
    independently. No shuffle is needed; each text is encoded by a single task, which uses about
    ten times the text's size in memory.
    """
    if capacity < 1:
        raise ValueError(f"A sequence holds at least one token, not {capacity}")
    encode = bpe.make_encoder(vocabulary)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = encode(texts)
        offsets = arrays.get_offsets(encoded)
        ids = np.insert(encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * arrays.ranges(
            0 * counts, counts
        )
        byte_offsets = np.append(starts, len(ids)) * ID_TYPE.itemsize
        pieces = arrays.from_byte_buffer(ids.view(np.uint8), byte_offsets, pa.binary())
        return arrays.as_lists(pieces, arrays.lengths_to_offsets(counts))

    temp_cols = pieces_col, index_col, ids_col = temp_column_names(
        docs, "pieces", "number", "ids"
    )
    sanitized_df = docs.withColumn("text", sanitize_utf8())
    split_df = convert_column(
        sanitized_df,
        "text",
        pieces_col,
        ArrayType(BinaryType()),
        encode_and_split,
        TEXT_CHUNK_SIZE,
    )
    output_cols = {
        "piece": F.col(index_col),
        "start": F.col(index_col).cast("long") * capacity,
        "length": (F.octet_length(ids_col) / ID_TYPE.itemsize).cast("long"),
        "ids": F.col(ids_col),
    }
    exploded_df = split_df.select(
        "*", F.posexplode(pieces_col).alias(index_col, ids_col)
    )
    return exploded_df.withColumns(output_cols).drop(*temp_cols)


def pack_best_fit(
    pieces: DataFrame, capacity: int, tiebreak_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a token `offset` within that sequence.

    Every `length` must be between 1 and `capacity`. Pieces are contiguous within a sequence. Ties
    on length are broken by a hash of `tiebreak_cols`, which may contain nulls, so the packing is
    independent of partitioning and row order. Duplicate rows are placed separately, and empty
    input returns no rows. Existing `sequence_id` and `offset` columns are overwritten, and all
    others are preserved.
    """
    temp_cols = key_col, sequence_id_col, offset_col = temp_column_names(
        pieces, "key", "sequence_id", "offset"
    )
    keyed_df = spool(pieces.withColumn(key_col, F.monotonically_increasing_id()))
    pending_df = keyed_df.select(
        F.lit(True), F.col("length").cast("long"), F.xxhash64(*tiebreak_cols), key_col
    )
    placements_df = _place_pieces(pending_df.toDF(*_STATE_COLUMNS), capacity).toDF(
        *temp_cols
    )
    packed_df = keyed_df.join(placements_df.hint("merge"), key_col)
    output_cols = {"sequence_id": F.col(sequence_id_col), "offset": F.col(offset_col)}
    return packed_df.withColumns(output_cols).drop(*temp_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and `pieces` metadata for attention masks."""
    piece_metadata = F.struct("offset", "length", "doc_id", "piece")
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(piece_metadata)).alias("pieces"),
    )


def estimate_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return the number of sequences to open, given size histograms of pending pieces and gaps.

    Pieces of a given length or longer cannot use smaller gaps, which gives lower bounds by both
    token count and piece count, so no unnecessary sequence is opened. Only the longest pieces
    are considered, since shorter ones should fill the remaining space. The fewer of them fit in
    one sequence, the narrower the range of lengths considered.
    """
    capacity = len(piece_counts) - 1
    lengths = np.flatnonzero(piece_counts)
    max_length = int(lengths[-1])
    min_length = (
        max(capacity // (1 + 2 ** (capacity // max_length - 1)), max_length // 3) + 1
    )
    histograms = (
        piece_counts,
        gap_counts,
        (piece_counts - gap_counts) * np.arange(capacity + 1),
    )
    piece_suffix_sums, gap_suffix_sums, excess_suffix_sums = (
        np.cumsum(hist[::-1])[::-1] for hist in histograms
    )
    num_sequences = 0
    for length in lengths[lengths >= min_length]:
        excess_pieces = (
            piece_suffix_sums[length] - gap_suffix_sums[length::length].sum()
        )
        count_bound = -(-excess_pieces // (capacity // length))
        num_sequences = max(
            num_sequences, count_bound, -(-excess_suffix_sums[length] // capacity)
        )
    return int(num_sequences)


def _place_pieces(state_df: DataFrame, capacity: int) -> DataFrame:
    """Run supersteps until all pieces are placed; return each `key`'s sequence ID and offset."""
    spark, num_opened = state_df.sparkSession, 0
    placement_dfs = [state_df.select("key", "tie", "size").limit(0)]
    while True:
        piece_counts, gap_counts = _count_by_size(state_df, capacity)
        lengths = np.flatnonzero(piece_counts).tolist()
        if not lengths:
            return reduce(DataFrame.union, placement_dfs)
        gap_counts[capacity] += (
            num_new := estimate_sequences_needed(piece_counts, gap_counts)
        )
        new_sequences_df = spark.range(num_opened, num_opened := num_opened + num_new)
        state_df = state_df.where(F.col("size") >= lengths[0]).union(
            new_sequences_df.select(F.lit(False), F.lit(capacity), "id", "id")
        )
        max_height = gap_counts @ (np.arange(capacity + 1) // lengths[-1])
        matched = _match_pieces_to_gaps(
            state_df, lengths[-1], lowest=int(max_height - piece_counts.sum() + 1)
        )
        step_df = spool(_fill_gaps(matched, capacity))
        placement_dfs.append(
            step_df.where(F.isnotnull("offset")).select("key", "sequence_id", "offset")
        )
        state_df = step_df.where(F.isnull("offset") & (F.col("size") > 0)).select(
            *_STATE_COLUMNS
        )


def _count_by_size(state_df: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return size histograms of pending pieces and gaps, the only state collected to the driver."""
    size_bucket = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in (
        state_df.groupBy("is_piece", size_bucket).count().collect()
    ):
        (piece_counts if is_piece else gap_counts)[size] = count
    if piece_counts[0]:
        raise ValueError(
            f"{piece_counts[0]} pieces do not have a length of 1 to {capacity}"
        )
    return piece_counts, gap_counts


def _match_pieces_to_gaps(
    state_df: DataFrame, max_length: int, lowest: int
) -> DataFrame:
    """Match pieces to gaps, adding `sequence_id` and `room`, the sequence's remaining capacity.

    Gaps get their own values; pieces get those of their matched gap, or null if unmatched. A gap
    is pushed onto the stack once for each piece of `max_length` it can hold. Ranks below `lowest`
    are unreachable by any piece, so they are not expanded.
    """
    is_piece = F.col("is_piece")
    height = F.col("height")
    num_slots = F.greatest(F.floor(F.col("size") / max_length), F.lit(1))
    sort_keys = [F.desc("size"), "is_piece", "tie", "key"]
    heights_df = running_totals(
        state_df, sort_keys, {"height": F.when(is_piece, -1).otherwise(num_slots)}
    )
    min_rank = F.least(height, F.greatest(height - num_slots + 1, F.lit(lowest)))
    ranks = F.when(is_piece, F.array(height + 1)).otherwise(
        F.sequence(min_rank, height)
    )
    rank_window = Window.partitionBy("rank").orderBy(*sort_keys)
    gap_cols = {
        name: F.when(is_piece, F.lag(source_col).over(rank_window)).otherwise(
            F.col(source_col)
        )
        for name, source_col in (("sequence_id", "key"), ("room", "size"))
    }
    ranked_df = heights_df.select(
        *_STATE_COLUMNS, height, F.explode(ranks).alias("rank")
    ).withColumns(gap_cols)
    return ranked_df.where(is_piece | (F.col("rank") == height)).select(
        *_STATE_COLUMNS, *gap_cols
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the `offset` of each matched piece and the remaining `size` of each gap."""
    is_piece, size = F.col("is_piece"), F.col("size")
    # Salt unmatched pieces so that null sequence IDs don't all land in one window partition.
    null_salt = F.when(F.isnull("sequence_id"), F.col("key"))
    sequence_window = Window.partitionBy("sequence_id", null_salt).orderBy(
        ~is_piece, -size, "tie", "key"
    )
    remaining = F.col("room") - F.sum(F.when(is_piece, size).otherwise(0)).over(
        sequence_window
    )
    return matched.select(
        "is_piece",
        F.when(is_piece, size).otherwise(remaining).alias("size"),
        *("tie", "key", "sequence_id"),
        F.when(is_piece, capacity - remaining - size).alias("offset"),
    )
