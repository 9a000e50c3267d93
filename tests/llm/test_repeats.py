from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roastledger.llm import queries, repeats
from roastledger.llm.repeats import remove_duplicate_substrings
from roastledger.llm.routes import RoutingTopology
from roastledger.llm.suffix_sort import sort_suffixes, to_uint64_digits
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_test_data_dir


def reference_repeat_removal(rows: list[tuple], length: int) -> list[tuple]:
    """Remove duplicate substrings by looking up the first document containing each byte window."""
    docs = [
        (float("inf") if id is None else id, id, (text or "").encode())
        for id, text in rows
    ]
    first_seen, results = {}, []
    for sort_key, doc_id, data in sorted(docs, key=lambda doc: doc[0]):
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_seen.setdefault(data[pos : pos + length], sort_key) < sort_key:
                mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped))
    return results


def assert_repeats_removed(result_df, rows: list[tuple], length: int) -> None:
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert_rows_equal(actual, reference_repeat_removal(rows, length))


def group_by_key(tables: Iterable[pa.Table], key: str) -> list[pa.Table]:
    """Simulate a shuffle on `key`, returning one table per value in key order."""
    combined = pa.concat_tables(tables)
    return [
        combined.filter(pc.field(key) == value) for value in np.unique(combined[key])
    ]


def build_shuffle_blocks(steps: repeats._TaskSteps, packs: list[pa.Table]) -> pa.Table:
    shared_anchors = map(
        steps.keep_shared, group_by_key(map(steps.list_anchors, packs), "bucket")
    )
    return pa.concat_tables(
        map(steps.cut_pieces, packs, group_by_key(shared_anchors, "pack"))
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abcabcab"])).map(b"".join),
    st.integers(1, 30),
)
def test_sort_suffixes_groups_duplicate_windows_in_order(data, depth):
    starts = np.arange(len(data) - depth + 1)
    suffixes, bounds = sort_suffixes(
        to_uint64_digits(np.frombuffer(data, np.uint8)), starts, depth
    )
    groups = [suffixes[start:stop] for start, stop in zip(bounds, bounds[1:])]
    counts = Counter(data[pos : pos + depth] for pos in starts)
    expected = [
        [window] * count for window, count in sorted(counts.items()) if count > 1
    ]
    assert [[data[pos : pos + depth] for pos in group] for group in groups] == expected


def test_repeated_passages_matches_reference(spark):
    data_dir = get_test_data_dir("sf0.001")
    rows = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in reference_repeat_removal(rows, 50)
    ]
    report_df = queries.repeated_passages(spark, data_dir)
    assert_rows_equal(report_df, expected)
    assert get_executed_plan(report_df).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    ("length", "crowded_share", "fan_out"),
    [
        (3, 1, 32),
        (13, 1, 32),
        (50, 1, 32),
        (13, 0, 32),
        (50, 0, 32),
        (50, 1, 6),
        (13, 1e-5, 3),
    ],
)
def test_removes_random_shared_substrings(
    spark, monkeypatch, length, crowded_share, fan_out
):
    monkeypatch.setattr(repeats, "CROWDED_SHARE", crowded_share)
    rng = random.Random(length)
    source_text = prose(0, 300) + "ab" * 90 + "\0" * 120

    def sample_fragment() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(1, 2 * length)] + rng.choice(
            ["", "#", "%"]
        )

    ids = rng.sample(range(-100, 100), 150)
    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 5))))
        for doc_id in ids
    ]
    assert_repeats_removed(
        remove_duplicate_substrings(documents(spark, rows), length, fan_out=fan_out),
        rows,
        length,
    )


def test_handles_edge_case_rows(spark):
    passage = "0123456789" * 4 + "abcdefghij"
    long_text = prose(1, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (4, passage[:49]),
        (5, passage[49:] + passage + passage),
    ]
    rows += [
        (6, long_text),
        (7, "é" + long_text[7:]),
        (8, "z" * 70_000),
        (9, "z" * 51),
        (None, passage),
    ]
    rows += (
        [(10, prose(2, 30))] * 2 + [(None, prose(3, 30))] * 2 + [(11, prose(4, 30) * 3)]
    )
    assert_repeats_removed(
        remove_duplicate_substrings(with_conflicting_columns(documents(spark, rows))),
        rows,
        50,
    )


def test_common_passage_is_shuffled_once_per_pack(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SORT", 500)
    passage = prose(5, 60).encode()
    steps = repeats._TaskSteps(length=50, buckets=4, crowd=0)
    pack = pa.table({"doc_id": range(200), "text": [passage] * 200, "pack": [0] * 200})
    duplicate_pack = pack.set_column(2, "pack", [[1] * 200])
    blocks = group_by_key(
        [build_shuffle_blocks(steps, [pack, duplicate_pack])], "pack"
    )[0].to_pylist()
    num_sent = sum(sum(block["counts"]) for block in blocks if block["text"])
    num_resolved_locally = sum(
        sum(block["counts"]) for block in blocks if not block["text"]
    )
    assert (num_sent, num_resolved_locally) == (
        len(passage) - 49,
        199 * (len(passage) - 49),
    )


def test_blocks_per_pack_stay_bounded_at_100_tb_scale():
    num_packs = 10**14 >> 23
    num_buckets = 10**14 >> 21
    steps = repeats._TaskSteps(
        50,
        num_buckets,
        crowd=99,
        routes=RoutingTopology.between(num_packs, num_buckets, 4096),
    )
    pack = pa.table(
        {"doc_id": [1], "text": [prose(7, 40_000).encode()], "pack": [num_packs - 1]}
    )
    anchor_blocks = steps.list_anchors(pack)
    assert (
        len(pc.list_flatten(anchor_blocks["tags"])) > 10_000
        and len(anchor_blocks) < 400
    )


def test_common_passage_is_deduplicated_at_each_routing_level():
    passage = prose(8, 30).encode()
    topology = RoutingTopology.between(packs=27, buckets=27, fan_out=3)
    steps = repeats._TaskSteps(length=50, buckets=27, crowd=99, routes=topology)
    packs = [
        pa.table({"doc_id": [n], "text": [passage], "pack": [n]}) for n in range(27)
    ]
    anchors_by_level = [group_by_key(map(steps.list_anchors, packs), "bucket")]
    for level in (1, 2):
        anchors_by_level.append(
            group_by_key(
                (steps.relay_anchors(node, level) for node in anchors_by_level[-1]),
                "bucket",
            )
        )
    assert {len(node) for nodes in anchors_by_level for node in nodes} == {3}

    blocks = map(
        steps.cut_pieces,
        packs,
        group_by_key(map(steps.keep_shared, anchors_by_level[0]), "pack"),
    )
    for level, expected_copies in ((1, 9), (2, 3)):
        blocks = [
            steps.relay_pieces(node, level) for node in group_by_key(blocks, "bucket")
        ]
        text_blocks = pa.concat_tables(blocks).filter(pc.field("text").is_valid())
        assert pc.sum(
            pc.list_flatten(text_blocks["counts"])
        ).as_py() == expected_copies * (len(passage) - 49)


def test_skew_at_common_line_boundaries_is_spread_across_buckets():
    line, ids = prose(6, 12), np.arange(4_000)
    texts = [
        f"{prose(2 * n, 9)}\n{line}\n{prose(2 * n + 1, 9)}".encode()
        for n in ids.tolist()
    ]
    packs = group_by_key(
        [pa.table({"doc_id": ids, "text": texts, "pack": ids % 4})], "pack"
    )

    def count_windows_by_bucket(skew_threshold: int) -> list[int]:
        blocks = build_shuffle_blocks(
            repeats._TaskSteps(length=50, buckets=64, crowd=skew_threshold), packs
        )
        buckets = group_by_key([blocks.filter(blocks["text"].is_valid())], "bucket")
        return [pc.sum(pc.list_flatten(bucket["counts"])).as_py() for bucket in buckets]

    skewed = count_windows_by_bucket(skew_threshold=len(ids))
    balanced = count_windows_by_bucket(
        skew_threshold=int(repeats.CROWDED_SHARE * np.mean(skewed) / 50)
    )
    assert sum(skewed) == sum(balanced)
    assert max(skewed) > 5 * np.mean(skewed) and max(balanced) < 1.5 * np.mean(balanced)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
