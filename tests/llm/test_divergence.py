from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastledger.llm import divergence, queries
from roastledger.llm.divergence import AuditConfig, audit_sources, count_terms
from tests.llm.corpus import get_executed_plan, prose, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_test_data_dir,
    create_df,
)

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def reference_terms(text: str) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall("[a-z\x80-\U0010ffff]+", lowercased)


def reference_audit(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for lang, source, text in ([value or "" for value in row] for row in rows):
        counts[lang][source].update(reference_terms(text))
        doc_freqs[lang].update(set(reference_terms(text)))

    def compute_distribution(freqs: Counter, lang: str) -> dict[str, int]:
        vocabulary = [
            term for term, n in doc_freqs[lang].items() if n >= config.min_documents
        ]
        weights = {term: freqs[term] + config.smoothing for term in vocabulary}
        total = sum(weights.values())
        return {
            term: 1 + config.scale * weight // total for term, weight in weights.items()
        }

    for lang, sources in counts.items():
        overall = compute_distribution(sum(sources.values(), Counter()), lang)
        distributions = {
            source: compute_distribution(freqs, lang)
            for source, freqs in sources.items()
        }
        for source, p in distributions.items():
            others = {
                name: other for name, other in distributions.items() if name != source
            }
            distances = {
                name: sum(abs(p[t] - q[t]) for t in p) for name, q in others.items()
            }
            terms = {
                t: p[t] - q
                for t, q in overall.items()
                if sources[source][t] and p[t] > q
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return result


@given(st.text())
def test_count_terms_matches_regex_reference(text):
    assert count_terms(text.encode()) == Counter(
        term.encode() for term in reference_terms(text)
    )


def test_sample_report_matches_sql_and_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    report_df = queries.source_divergence(spark, data_dir)
    docs = (
        queries.read_table(spark, data_dir).select("lang", "source", "text").collect()
    )
    assert_matches_sql(report_df, queries.SOURCE_DIVERGENCE_SQL, data_dir)
    assert_rows_equal(report_df, reference_audit(docs, queries.AUDIT_CONFIG))
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(report_df))


def test_edge_cases_match_reference_without_broadcast(spark, as_if_large):
    rows = [("en", "web", prose(seed, 40)) for seed in range(30)]
    rows += [("en", "tied", "Zed ÉÉ éé 😀 ｚ a_b\x00c9d")] * 3 + [
        ("en", "silent", "1 + 2")
    ]
    rows += [
        ("en", "long", prose(0, 250_000) + " " + "x" * 2_000_000),
        ("en", None, None),
    ]
    rows += [
        (None, "a", "one"),
        ("", "b", "two"),
        ("", "", ""),
        ("solo", "a", "so so"),
    ] * 2
    rows += [("rare", "a", "once"), ("rare", "b", "only")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )
    config = AuditConfig(min_documents=2, top_terms=6)
    assert_rows_equal(
        audit_sources(docs_df.withColumn("term", F.lit(0)), config),
        reference_audit(rows, config),
    )


@pytest.mark.parametrize("tile_sources", [1, 4])
def test_distances_match_reference_when_sources_exceed_tile_size(spark, tile_sources):
    rows = [("en", f"site {n}", f"{prose(n, 5 * n)} {'q' * n}") for n in range(11)] * 2
    rows += [("de", "a", "eins zwei"), ("de", "b", "zwei drei"), ("rare", "a", "once")]
    rows = [*rows, ("rare", None, None)]
    config = AuditConfig(min_documents=2, top_terms=3)
    report_df = audit_sources(
        create_df(spark, DOCUMENTS_SCHEMA, rows), config, tile_sources
    )
    assert_rows_equal(report_df, reference_audit(rows, config))


def test_flushes_full_buffer_without_losing_term_counts(monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 300)
    monkeypatch.setattr(divergence, "PORTION_SIZE", 500)
    texts = [prose(seed, 200) for seed in range(20)]
    batch = {
        "lang": ["en"] * 20,
        "source": ["a", "b"] * 10,
        "text": [t.encode() for t in texts],
    }
    output_batches = list(
        divergence._count_terms_in_partition([pa.record_batch(batch)])
    )
    actual = Counter()
    for row in pa.Table.from_batches(output_batches).to_pylist():
        for source, count in zip(row["sources"], row["counts"]):
            actual[source, row["term"].decode()] += count
    expected = (
        ("ab"[n % 2], term)
        for n, text in enumerate(texts)
        for term in reference_terms(text)
    )
    assert len(output_batches) > 3 and actual == Counter(expected)


def test_shares_stay_exact_for_trillions_of_words(spark):
    count, total = 3 * 10**12 + 1, 7 * 10**13 + 3
    df = create_df(
        spark, "count bigint, total bigint, kept_terms bigint", [(count, total, 10**8)]
    )
    share = df.select(AuditConfig().share(F.col("count"), "total")).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 5 * 10**8)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
