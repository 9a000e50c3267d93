"""Vectorized fast path for parsing CSV records within the task that scans their split.

A record takes the fast path if it is well-formed, lies within its split, has as many fields as its
header, and uses plain decimal numbers and ISO dates. All other records fall back to
`deliveries.classify_records` as raw text. Both paths produce the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext

from roastledger.functions.evaluation import register_pickle_by_value
from roastledger.functions.text import NULL_MARKERS
from roastledger.sources.csv_splits import SCAN_SCHEMA, settle_splits

register_pickle_by_value(__name__)

ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "date": pa.date32()}
# The record validation regex grows with the column count, and Arrow rejects very long patterns.
MAX_COLUMNS = 512

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_PLAIN_VALUE_PATTERNS = {
    "double": r"^-?\d{1,20}(?:\.\d{1,20})?\z",
    "date": r"^(?:19|2\d)\d\d-\d\d-\d\d\z",
}


@dataclass(frozen=True)
class Layout:
    """A header's column count (`width`) and each field's type and index (None if absent)."""

    width: int
    fields: tuple[tuple[str, int | None], ...]

    @property
    def schema(self) -> pa.Schema:
        """Output schema: each row is either a raw `piece` (`SCAN_SCHEMA`) or a parsed record.

        `rank` is the record's position assuming the split starts on a record boundary. `shift` is
        the offset to add if the split starts mid-record.
        """
        value_types = {
            f"field_{n}": ARROW_TYPES[dtype] for n, (dtype, _) in enumerate(self.fields)
        }
        position_types = dict.fromkeys(("split_id", "rank", "shift"), pa.int64())
        return pa.schema(
            {**position_types, **value_types, "piece": pa.struct(SCAN_SCHEMA)}
        )

    def type_splits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run `settle_splits` and parse the fast-path records into typed columns."""
        split_id = TaskContext.get().partitionId() << 32
        for batch in settle_splits(batches):
            parsed_indices, columns = self._typed(batch)
            unparsed = batch.take(np.delete(np.arange(len(batch)), parsed_indices))
            if len(parsed_indices):
                yield self._as_batch(columns, split_id, len(parsed_indices))
            if len(unparsed):
                yield self._as_batch(
                    {"piece": unparsed.to_struct_array()}, split_id, len(unparsed)
                )
            split_id += batch["summary"][-1].is_valid

    def _typed(self, batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        """Return the indices and parsed columns of the batch's fast-path records."""
        if not len(indices := self._full_records(batch)):
            return indices, {}
        raw_table = self._split(batch["text"].take(indices))
        rank_fresh, rank_continued = (
            batch[name].take(indices) for name in ("rank_fresh", "rank_continued")
        )
        columns = {"rank": rank_fresh, "shift": pc.subtract(rank_continued, rank_fresh)}
        is_parsed = np.ones(len(indices), bool)
        for field_index, (dtype, column_index) in enumerate(self.fields):
            if column_index is not None:
                values = text = raw_table[column_index].combine_chunks()
                if dtype != "string":
                    values = _parse_plain_values(text, dtype)
                    is_parsed &= _to_numpy_mask(values.is_valid()) | _to_numpy_mask(
                        text.is_null()
                    )
                columns[f"field_{field_index}"] = values
        if not is_parsed.all():
            columns = {
                name: values.filter(is_parsed) for name, values in columns.items()
            }
        return indices[is_parsed], columns

    def _full_records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the indices of complete, well-formed, non-header records with `width` fields.

        Text with invalid UTF-8 or NUL bytes is never passed to Arrow's parser.
        """
        text = batch["text"]
        if text.null_count or not _is_utf8(text):
            return np.empty(0, np.int64)
        offsets = np.frombuffer(
            text.buffers()[1], np.int32, len(text) + 1, 4 * text.offset
        )
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8, offsets[-1])
        comma_counts, quote_counts, cr_counts, lf_counts, nul_counts = (
            np.diff(np.searchsorted(np.flatnonzero(data == byte), offsets))
            for byte in b',"\r\n\0'
        )
        is_well_formed = comma_counts == self.width - 1
        indices_to_check = np.flatnonzero(
            quote_counts + cr_counts + lf_counts
            > _to_numpy_mask(pc.ends_with(text, "\r"))
        )
        pattern = rf"^{_FIELD_PATTERN}{f',{_FIELD_PATTERN}' * (self.width - 1)}\r?\z"
        is_well_formed[indices_to_check] = _to_numpy_mask(
            pc.match_substring_regex(text.take(indices_to_check), pattern)
        )
        is_header = (batch["split"].to_numpy() == 0) & (
            batch["split_line"].to_numpy() == 1
        )
        return np.flatnonzero(
            is_well_formed
            & (nul_counts == 0)
            & ~is_header
            & ~_to_numpy_mask(batch["unsettled"])
        )

    def _split(self, records: pa.Array) -> pa.Table:
        """Parse complete records into unquoted string columns, converting null markers to null."""
        names = [str(index) for index in range(self.width)]
        lines = pa.concat_arrays([pa.array([",".join(names)]), records, pa.array([""])])
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
            0
        ].as_buffer()
        return csv.read_csv(
            pa.BufferReader(data),
            csv.ReadOptions(use_threads=False, block_size=len(data) + 1),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                check_utf8=False,
                column_types=dict.fromkeys(names, pa.string()),
                null_values=NULL_MARKERS,
                strings_can_be_null=True,
            ),
        )

    def _as_batch(self, columns: dict, split_id: int, num_rows: int) -> pa.RecordBatch:
        columns, schema = (
            columns | {"split_id": np.full(num_rows, split_id)},
            self.schema,
        )
        arrays = [
            columns[f.name] if f.name in columns else pa.nulls(num_rows, f.type)
            for f in schema
        ]
        return pa.record_batch(arrays, schema=schema)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _is_utf8(text: pa.Array) -> bool:
    try:
        text.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


def _parse_plain_values(text: pa.Array, dtype: str) -> pa.Array:
    """Parse numbers such as `-1.5` or dates such as `2016-03-05`; other values become null."""
    encoded = text.dictionary_encode()
    distinct = encoded.dictionary
    values = pc.if_else(
        pc.match_substring_regex(distinct, _PLAIN_VALUE_PATTERNS[dtype]), distinct, None
    )
    if dtype == "date":
        # Arrow rolls an invalid day over into the next month, so check that each date round-trips.
        dates = pc.strptime(values, "%Y-%m-%d", "s", error_is_null=True).cast(
            pa.date32()
        )
        values = pc.if_else(pc.equal(dates.cast(pa.string()), values), dates, None)
    return values.cast(ARROW_TYPES[dtype]).take(encoded.indices)
