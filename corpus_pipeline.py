"""Five-stage pipeline from raw documents to training tokens. Each stage reads the previous stage's full output.

Every stage takes the Spark session, the current documents and the input table directory. All but the
last preserve the document columns, including any extra ones.

Null text is scored and tokenised as an empty string, is never a duplicate, and adds no words to the mix.
A null source is treated as a regular source, and null ids sort last. The second stage deduplicates
identical rows. For duplicate documents and repeated passages, the one with the smallest id is kept.
No stage truncates long texts. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from wattledger.llm import bpe
from wattledger.llm.jaccard import drop_near_duplicates
from wattledger.llm.quality import drop_low_quality
from wattledger.llm.queries import (
    fit_production_classifier,
    build_production_mix,
    read_table,
)
from wattledger.llm.substrings import deduplicate_substrings
from wattledger.session import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, fit_production_classifier(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents left empty as a result."""
    return deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. Returns one row per document and epoch, with the sampled words."""
    return build_production_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with its token ids and token count, verifying that the ids decode to the original."""
    encoded = bpe.encode(docs, bpe.read_ranks(spark), verify=True)
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
