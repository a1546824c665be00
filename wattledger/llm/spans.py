"""Word spans within a document, as half-open ranges from ``start`` (inclusive) to ``stop`` (exclusive)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattledger.llm.expressions import let
from wattledger.llm.rows import ROW_KEY

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def merge_spans(spans_df: DataFrame, min_words: int = 1) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into sorted ``spans``, keeping those of at least ``min_words``."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", coalesce(col("start") > previous_max_stop, lit(True))
        )
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .filter(col("stop") - col("start") >= min_words)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from ``text``, preserving the line break if a removed span ended a line."""

    def join_remaining_words(words: Column) -> Column:
        def join_range(start: Column, stop: Column) -> Column:
            return array_join(
                F.slice(words, start + 1, coalesce(stop, size(words)) - start), ""
            )

        def is_line_boundary(offset: Column) -> Column:
            return coalesce(get(words, offset - 1).contains("\n"), lit(True))

        def text_after_span(span: Column, index: Column) -> Column:
            line_break = when(
                is_line_boundary(span["stop"]) & ~is_line_boundary(span["start"]), "\n"
            ).otherwise("")
            return concat(
                line_break, join_range(span["stop"], get(spans, index + 1)["start"])
            )

        return concat(
            join_range(lit(0), spans[0]["start"]),
            array_join(transform(spans, text_after_span), ""),
        )

    remaining_text = let(
        regexp_extract_all(text, lit(r"\S+\s*"), 0), join_remaining_words
    )
    return when(size(spans) > 0, remaining_text).otherwise(text)
