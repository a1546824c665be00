"""End-to-end tests that check the effect of each pipeline stage on sample and injected documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    with_conflicting_columns,
    documents,
    replace_words,
    table,
)
from wattledger.llm import bpe, queries
from wattledger.session import written

PLANTED_ID_OFFSET = 10**9


def staged(docs: DataFrame, data_dir: str) -> list[DataFrame]:
    """Run the pipeline and return ``docs`` followed by the output of each stage."""
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(docs.sparkSession, results[-1], data_dir)))
    return results


def test_filters_deduplicates_mixes_and_tokenizes_injected_documents(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    high_quality_df = docs.join(
        queries.read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    ).orderBy("doc_id")
    # Build synthetic documents by reversing the words of high-quality ones, then copying, editing, quoting and garbling them.
    diverse_texts = dict.fromkeys(
        row.text
        for row in high_quality_df.collect()
        if len(set(row.text.split())) > 400
    )
    original, base_text = (
        " ".join(text.split()[::-1]) for text in list(diverse_texts)[:2]
    )
    quoting_text = " ".join(
        [*base_text.split()[:100], *original.split()[50:110], *base_text.split()[100:]]
    )
    injected = [
        original,
        original,
        replace_words(original, 3, 0),
        quoting_text,
        base_text.upper().replace(" ", "!! "),
    ]
    rows = [(PLANTED_ID_OFFSET + i, text) for i, text in enumerate(injected)] + [
        (PLANTED_ID_OFFSET, original),
        (None, None),
        (-1, ""),
    ]

    results = staged(
        with_conflicting_columns(
            docs.unionByName(
                table(spark, rows, DOCUMENT_SCHEMA), allowMissingColumns=True
            )
        ),
        data_dir,
    )
    assert all(
        result.dtypes == with_conflicting_columns(docs).dtypes
        for result in results[:-1]
    )
    raw, filtered, doc_deduped, span_deduped, mixed = (
        result.select("doc_id", "text").collect() for result in results[:-1]
    )

    def get_injected_texts(stage_rows: list) -> dict[int, str]:
        return {
            doc_id - PLANTED_ID_OFFSET: text
            for doc_id, text in stage_rows
            if (doc_id or 0) >= PLANTED_ID_OFFSET
        }

    assert 0.8 * len(raw) < len(filtered) < 0.95 * len(raw)
    assert get_injected_texts(filtered) == dict(enumerate(injected[:4]))
    assert get_injected_texts(doc_deduped) == {0: original, 3: quoting_text}
    assert get_injected_texts(span_deduped) == {0: original, 3: base_text}

    words_before, words_after = (
        sum(len((text or "").split()) for _, text in stage)
        for stage in (span_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20)
    assert max(Counter(doc_id for doc_id, _ in mixed).values()) == 2

    decoded_df = bpe.decode(results[-1], bpe.read_ranks(spark)).select(
        "doc_id", col("decoded").cast("string")
    )
    assert sorted(decoded_df.collect()) == sorted(mixed)


def test_every_stage_handles_empty_table(spark, data_dir):
    tokens_df = staged(documents(spark, []), data_dir)[-1]
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "source",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
