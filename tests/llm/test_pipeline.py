from __future__ import annotations

import os
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roastledger.llm import queries
from roastledger.sources.scratch import spool
from tests.llm.corpus import documents, get_executed_plan, with_conflicting_columns
from tests.support import get_test_data_dir, create_df


def test_each_stage_drops_expected_rows(spark):
    data_dir = get_test_data_dir("sf0.01")
    labelled_df = queries.read_table(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels").where("quality = 1"), "doc_id"
    )
    texts = {row.text[:20]: row.text for row in labelled_df.orderBy("doc_id").collect()}
    clean = [text for text in texts.values() if len(text) > 1_000][:40]
    long_text = "\n".join(clean[20:])
    # Synthetic rows based on clean sample texts: low-quality text, an exact duplicate,
    # a near-duplicate and edge cases.
    injected = [
        (50, clean[0].replace(" ", "### ")),
        (51, clean[1]),
        (52, long_text),
        (53, long_text + " end"),
    ]
    injected += [(54, None), (55, ""), (2, clean[2]), (None, clean[3])]
    rows = [
        (doc_id, text, "abc"[len(text) % 3]) for doc_id, text in enumerate(clean[:20])
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + injected))

    columns = docs_df.columns
    id_counts = [Counter(row[0] for row in rows + injected)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = spool(stage(spark, docs_df, data_dir))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    dropped = [dict(before - after) for before, after in zip(id_counts, id_counts[1:])]
    assert dropped[:3] == [{50: 1}, {1: 1, 54: 1, 2: 1, None: 1}, {53: 1}]
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and max(id_counts[4].values()) == 2
        and id_counts[5] == id_counts[4]
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    input_texts = {row[0]: row[1] or "" for row in rows + injected}
    for row in docs_df.collect():
        expected = tokenizer.encode(
            input_texts[row.doc_id], add_special_tokens=False
        ).ids
        assert (row.ids, row.n_tokens) == (expected, len(expected))


def test_encode_tokens_overwrites_existing_output_columns(spark):
    docs_df = documents(spark, [(1, None)]).withColumns(
        {"ids": F.lit("x"), "n_tokens": F.lit(9)}
    )
    (row,) = corpus_pipeline.encode_tokens(spark, docs_df, "").collect()
    assert row.asDict() == {"doc_id": 1, "source": None, "ids": [], "n_tokens": 0}


def test_pipeline_runs_on_sample_corpus(spark):
    encoded = corpus_pipeline.run(spark, get_test_data_dir("sf0.001")).collect()
    id_counts = Counter(row.doc_id for row in encoded)
    assert 100 < len(id_counts) < 200 and set(id_counts.values()) == {1, 2}


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "source", "ids", "n_tokens"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("stage", ["remove_near_copies", "mix_to_weights"])
def test_stage_uses_single_shuffle_join_with_no_downstream_exchange(
    spark, as_if_large, stage
):
    data_dir = get_test_data_dir("sf0.001")
    result_df = getattr(corpus_pipeline, stage)(
        spark, queries.read_table(spark, data_dir), data_dir
    )
    downstream_plan, *join_plans = re.split(
        "SortMergeJoin|ShuffledHashJoin", get_executed_plan(result_df)
    )
    assert len(join_plans) == 1 and "Exchange" not in downstream_plan
