"""Assemble lines into records while a task scans its split of a CSV file.

A task cannot know whether its split starts a new record or continues one from the previous split,
so it evaluates both cases at once. They converge at the first line that determines the quote state,
as nearly every line with a quote does, so only rows at split boundaries remain `unsettled`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roastledger.functions.evaluation import register_pickle_by_value

register_pickle_by_value(__name__)

CASES = ("fresh", "continued")

# Metadata for linking adjacent splits. `tail_lines` counts lines after the last non-null `closes`.
_SUMMARY = pa.struct(
    {
        "lines": pa.int64(),
        "tail_lines": pa.int64(),
        "first_closes": pa.bool_(),
        **{f"records_{case}": pa.int64() for case in CASES},
        **{f"ends_open_{case}": pa.bool_() for case in CASES},
    }
)
# One row per record or fragment, with its first line number and its `rank` among the records that
# start in the split. The last row of each split holds only the summary.
SCAN_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "split": pa.int64(),
        "split_line": pa.int64(),
        "text": pa.string(),
        **{f"rank_{case}": pa.int64() for case in CASES},
        **{f"is_part_{case}": pa.bool_() for case in CASES},
        "unsettled": pa.bool_(),
        "summary": _SUMMARY,
    }
)


def settle_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each split's ordered lines, with `opens` and `closes` flags, to `SCAN_SCHEMA` rows.

    A line with a non-null `closes` is a quote state transition. Only such lines can open a quote.
    """
    for (file_name, start), split_batches in groupby(
        _slice_batches_by_split(batches), key=_split_key
    ):
        yield from _SplitState(file_name, start).settle(split_batches)


def _split_key(lines: pa.RecordBatch) -> tuple[pa.Scalar, pa.Scalar]:
    return lines["file_name"][0], lines["split"][0]


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1])
            for key in ("file_name", "split")
        )
        boundaries = np.flatnonzero(_to_numpy_mask(pc.or_(*changes))) + 1
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _by_case(name: str, values: Iterable) -> dict:
    return {f"{name}_{case}": value for case, value in zip(CASES, values)}


class _SplitState:
    """Parser state for one split. Arrays have one row per entry in `CASES`."""

    def __init__(self, file_name: pa.Scalar, start: pa.Scalar) -> None:
        self._key = {"file_name": file_name, "split": start}
        self._lines = 0
        self._last_decisive = None
        self._first_closes = None
        self._records = np.zeros(2, np.int64)
        self._is_open = np.array([False, True])

    def settle(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the split's records and fragments, followed by its summary.

        Lines are buffered only from an opening quote to the next quote state transition.
        """
        buffered: list[pa.RecordBatch] = []
        for lines in batches:
            transitions = np.flatnonzero(_to_numpy_mask(lines["closes"].is_valid()))
            if len(transitions) and lines["opens"][last := transitions[-1]].as_py():
                yield from self._join(
                    [*buffered, lines[:last]], lines["closes"][last].as_py()
                )
                buffered = [lines[last:]]
            elif len(transitions) or not buffered:
                yield from self._join([*buffered, lines], closes_next=True)
                buffered = []
            else:
                buffered.append(lines)
        yield from self._join(buffered, closes_next=False, may_run_on=True)
        summary = {
            "lines": self._lines,
            "tail_lines": self._lines - (self._last_decisive or self._lines),
            "first_closes": self._first_closes,
            **_by_case("records", self._records.tolist()),
            **_by_case("ends_open", self._is_open.tolist()),
        }
        yield self._as_batch({"summary": [summary]}, 1)

    def _join(
        self, batches: list[pa.RecordBatch], closes_next: bool, may_run_on: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate lines that share a record in both cases, using `closes_next` as lookahead."""
        if not sum(map(len, batches)):
            return
        lines = pa.concat_batches(batches)
        is_continuation = self._follow_quotes(lines, closes_next)
        inner_starts = np.flatnonzero(~is_continuation[:, 1:-1].all(axis=0)) + 1
        offsets = np.concatenate([[0], inner_starts, [len(lines)]])
        ranks = self._records[:, None] + np.cumsum(
            ~is_continuation[:, offsets[:-1]], axis=1
        )
        is_partial = is_continuation[:, offsets[:-1]] | is_continuation[:, offsets[1:]]
        columns = {
            "split_line": self._lines + offsets[:-1] + 1,
            "text": pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["text"]), "\n"
            ),
            **_by_case("rank", ranks),
            **_by_case("is_part", is_partial),
            "unsettled": is_partial.any(axis=0) | may_run_on,
        }
        self._lines, self._records = self._lines + len(lines), ranks[:, -1]
        yield self._as_batch(columns, len(offsets) - 1)

    def _follow_quotes(self, lines: pa.RecordBatch, closes_next: bool) -> np.ndarray:
        """Return whether each line, plus the line after the batch, continues the previous record.

        A line that can both close and open a quote toggles the state. Other transitions set it.
        """
        transitions = np.flatnonzero(_to_numpy_mask(lines["closes"].is_valid()))
        opens, closes = (
            _to_numpy_mask(lines[name].take(transitions))
            for name in ("opens", "closes")
        )
        steps = np.arange(len(transitions))
        last_reset = np.maximum.accumulate(np.where(opens & closes, -1, steps))
        reset_state = np.where(
            last_reset >= 0, opens[last_reset], self._is_open[:, None]
        )
        is_open = np.column_stack(
            [self._is_open, reset_state ^ ((steps - last_reset) % 2 == 1)]
        )
        if len(transitions):
            if self._first_closes is None:
                self._first_closes = bool(closes[0])
            self._last_decisive = self._lines + int(transitions[-1]) + 1
        self._is_open = is_open[:, -1]
        will_close = is_open & np.append(closes, closes_next)
        return will_close[:, np.searchsorted(transitions, np.arange(len(lines) + 1))]

    def _as_batch(self, columns: dict, num_rows: int) -> pa.RecordBatch:
        columns |= {
            name: pa.repeat(value, num_rows) for name, value in self._key.items()
        }
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in SCAN_SCHEMA
        ]
        return pa.record_batch(arrays, schema=SCAN_SCHEMA)
