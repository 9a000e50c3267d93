"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve the input schema, including extra columns. Null text is treated as empty, and
empty input yields empty output; see each operator for how it handles ties and duplicate rows.
Documents are never chunked, so a worker needs memory of up to 30x the size of the longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.llm import bpe, queries
from roastledger.llm.exact_dedup import drop_exact_duplicates
from roastledger.llm.mixing import mix_sources
from roastledger.llm.quality import filter_by_quality_score
from roastledger.llm.simhash import drop_near_copies
from roastledger.llm.vocabulary import Vocabulary
from roastledger.sources.scratch import release, spool


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`.

    Null and empty texts score 0.5 and pass; the next stage deduplicates them to one row.
    """
    return filter_by_quality_score(
        docs, queries.fit_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash distance, keeping the smallest id in each cluster."""
    return drop_near_copies(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return mix_sources(docs, queries.MIXTURE_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids` and token count, `n_tokens`.

    Existing columns with either name are overwritten.
    """
    encoded = bpe.encode(docs, Vocabulary.load(queries.VOCABULARY_FILE))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging each as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
