"""Queries that run each operator on a data directory with production settings, plus equivalent SQL where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from wattledger.llm import bpe, pair_index
from wattledger.llm.alignment import Alignment
from wattledger.llm.bytenet import Network
from wattledger.llm.embedding_dedup import near_duplicate_vectors
from wattledger.llm.jaccard import jaccard_join
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.mixing import SourceMix, assign_cyclic_weights
from wattledger.llm.quality import fit_quality_classifier, score_quality
from wattledger.llm.sharding import assign_shards
from wattledger.llm.substrings import remove_duplicate_spans
from wattledger.llm.tokenizer_files import read_piece_model, read_vocabulary
from wattledger.llm.top_k import quantize_vectors, top_k
from wattledger.llm.url_filter import apply_url_rules

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all matches with their passages."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.select("doc_id", "license", "family", "dice", "matches")


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus size, with cyclic source weights and at most two epochs per source."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target."""
    return build_production_mix(read_table(spark, data_dir, "documents")).account()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.read_ranks(spark)
    )
    # Serialising to JSON avoids creating a separate string for every id.
    ids_string = replace(btrim(to_json("token_ids"), lit("[]")), lit(","), lit(" "))
    return round_trip_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard manifest, with each document's stored size, checksum, shard and slot.

    ``law`` names the balance guarantee: shard row counts differ by at most one. With bounded loads the
    assignment depends on more than the key, so ``grown_shard`` (the assignment after adding one shard)
    cannot be guaranteed and is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching rule and verdict. Unmatched pages are allowed."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("verdict", "host", "path")
    )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def fit_production_classifier(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout fold."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", col("quality").alias("label"))
    )
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it is in the holdout fold."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"),
        fit_production_classifier(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in earlier documents, returning the remaining text and the removed spans."""
    deduped_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "removed_words", "removed_spans", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for each vector whose id is divisible by 20."""
    candidates_df = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_k(candidates_df.filter("vec_id % 20 = 0"), candidates_df, k=20)


NEAREST_VECTORS_SQL = """
WITH candidates AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM candidates q JOIN candidates c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component, edge count and keep flag at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def indexed_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document with the pair-index encoder, returning its token count and id and text digests."""
    docs = read_table(spark, data_dir, "documents")
    return pair_index.encode(
        docs, read_vocabulary(spark), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two default tokenizers on each document, with a digest of its alignment groups if it has any."""

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise(groups)

    docs = read_table(spark, data_dir, "documents")
    alignment = Alignment(
        docs, read_vocabulary(spark), read_piece_model(spark), keep=hash_groups
    )
    return alignment.documents().withColumnRenamed("groups", "groups_sha256")
