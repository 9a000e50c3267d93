"""Predefined corpus reports using the production settings, with SQL equivalents where possible.

Each report takes a SparkSession and a folder containing the Parquet tables `documents`, `labels`,
`embeddings` and `conversations`, and processes its entire input table.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.llm import bpe, vector_codes
from roastledger.llm.chat import rotate_perspectives
from roastledger.llm.columns import text_or_empty
from roastledger.llm.divergence import AuditConfig, audit_sources
from roastledger.llm.exact_dedup import find_exact_duplicates
from roastledger.llm.mixing import MixtureConfig, plan_mix
from roastledger.llm.packing import pack_best_fit, split_into_pieces
from roastledger.llm.quality import QualityModel, train_quality_model
from roastledger.llm.repeats import remove_duplicate_substrings
from roastledger.llm.search import quantize, top_inner_products
from roastledger.llm.sharding import shuffle_into_shards
from roastledger.llm.simhash import find_near_duplicates
from roastledger.llm.token_counts import token_count
from roastledger.llm.vocabulary import Vocabulary
from roastledger.operators.lookup import lookup_join

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
QUERY_EVERY, NEIGHBOURS = 50, 5
FOLDS, QUALITY_THRESHOLD = 5, 0.3
VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_REPEAT_BYTES = 50
SHARDS, RECORD_OVERHEAD = 40, 16
MIXTURE_CONFIG = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_passes=2)
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
AUDIT_CONFIG = AuditConfig(min_documents=30, smoothing=5, scale=10**9, top_terms=50)
CODE_SCALE = 4096
CODE_PARTS = 8
CODE_ENTRIES = 16
CODE_PASSES = 6


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the fold held out for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the classifier on the folder's quality labels, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(read_table(spark, folder), labels)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = fit_quality_model(spark, folder).score("text").alias("score")
    scored_df = read_table(spark, folder).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    encoded_df = bpe.encode(
        read_table(spark, folder).select("doc_id", "text"), vocabulary
    )
    ids_string = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(ids_string, 256),
    }
    decoded_df = bpe.decode(encoded_df.withColumns(summary_cols), vocabulary)
    return decoded_df.select(
        "doc_id", *summary_cols, F.sha2("text", 256).alias("decoded_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the document to retain."""
    groups = find_exact_duplicates(read_table(spark, folder))
    return groups.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with loss masks."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, folder), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 40 shards of equal row count."""
    metadata_cols = {
        "size": F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD,
        "text_crc32": F.crc32(text_or_empty()),
    }
    sharded_df = shuffle_into_shards(
        read_table(spark, folder).withColumns(metadata_cols), SHARDS
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", *metadata_cols, strategy, "shard", "slot", grown_shard
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = read_table(spark, folder).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count("text", Vocabulary.load(VOCABULARY_FILE)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = plan_mix(read_table(spark, folder), MIXTURE_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token ID checksum."""
    docs = read_table(spark, folder).select("doc_id", "text")
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    pieces = split_into_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source divergence and each source's overrepresented terms, per language."""
    return audit_sources(read_table(spark, folder), AUDIT_CONFIG)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's code, quantization error, label-level total error and codebook hash."""
    vector = quantize("embedding", CODE_SCALE).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", vector)
    codebooks, encoded_df = vector_codes.compress(
        vectors, CODE_PARTS, CODE_ENTRIES, CODE_PASSES
    )
    label_errors_df = encoded_df.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return lookup_join(
        encoded_df, label_errors_df, ["label"], spread_by=["vec_id"], match_nulls=True
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        *("error", "label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT
    asked.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY asked.vec_id
        ORDER BY list_inner_product(asked.vector, other.vector) DESC, other.vec_id
    )::INTEGER AS rank,
    other.vec_id,
    list_inner_product(asked.vector, other.vector)::BIGINT AS score
FROM vectors AS asked JOIN vectors AS other ON other.vec_id <> asked.vec_id
WHERE asked.vec_id % 50 = 0
QUALIFY rank <= 5
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) + 5 AS weight FROM words
    GROUP BY ALL HAVING count(DISTINCT document) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, coalesce(n, 0) AS found,
           1 + 1000000000::HUGEINT * (found + 5) // sum(found + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * weight // sum(weight) OVER own AS q
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL)
    USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM shares AS a JOIN shares AS b USING (lang, term) GROUP BY ALL
), valued AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE found > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 50
"""

_ASSIGNMENT_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((cells.x - book.x) * (cells.x - book.x)) AS error
    FROM cells JOIN book_{0} AS book USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
)"""
_MEANS_SQL = """
book_{1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, x) AS x
    FROM book_{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM cells JOIN assigned_{0} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""
COMPRESSED_VECTORS_SQL = f"""
WITH vectors AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), cells AS MATERIALIZED (
    SELECT vec_id, place, place * 8 // len(embedding) AS part,
           floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM vectors, unnest(range(len(embedding))) AS places(place)
), book_0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x
    FROM cells QUALIFY entry < 16
), {",".join(f"{_ASSIGNMENT_SQL},{_MEANS_SQL}".format(n, n + 1) for n in range(CODE_PASSES))},
{_ASSIGNMENT_SQL.format(CODE_PASSES)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(error)::BIGINT AS error,
       sum(sum(error)) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(x::VARCHAR, ',' ORDER BY part, entry, place))
        FROM book_{CODE_PASSES}) AS codebooks_sha256
FROM assigned_{CODE_PASSES} JOIN vectors USING (vec_id) GROUP BY vec_id, label
"""
