"""Detect licences in text using the Dice coefficient of word bigrams against known templates.

A notice is usually a small part of its document, so sentences, lines and paragraphs are compared both
individually and in consecutive runs. Two prefilters prune candidates without false negatives: a passage of ``n``
bigrams can only reach a coefficient ``t`` with templates of ``n * t / (2 - t)`` to ``n * (2 - t) / t`` bigrams,
and it must contain one of a few keywords. The scan is a single per-row expression and needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_sort,
    array_union,
    arrays_overlap,
    btrim,
    col,
    concat,
    element_at,
    exists,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.expressions import let
from wattledger.llm.license_runs import find_improving_runs
from wattledger.llm.license_templates import RESERVED, TEMPLATES, Template
from wattledger.operators.scaling import evaluate_once

# Capped because the templates are shipped to every task. The full SPDX licence list takes about half of this limit.
MAX_TEMPLATE_CHARACTERS = 2**23

_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.[0-9]+){0,3}"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
_SENTENCE_START_PATTERN = r"(?<=[.!?]\s|\n)"
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/]*\n\s*"
_COPYRIGHT_HOLDER_PATTERN = r"(?:copyright|\(c\)|©)(?: ?(?:\(c\)|©))? ?[0-9]{4}[^.\n]{0,80}?(?=[.\n]|all rights|$)"
_COMPILED_TEMPLATES_SCHEMA = (
    "array<struct<license: string, family: string, bigrams: array<string>>>"
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, family: string, dice: double, passage: string>>"
)

# Prevents floating-point error from pruning a template whose size is exactly at the bound.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add columns describing the licences detected in each ``text``.

    ``matches`` lists each licence once, best first, with its ``family``, ``dice`` coefficient and matching
    ``passage``. ``license``, ``family`` and ``dice`` come from the first match, or are null if there is none.
    An "all rights reserved" notice is ranked last, since it often precedes a licence that grants rights.

    Matching ignores case, punctuation, the licence/license spelling and copyright holders. A passage matches
    only its closest template. Ties are broken by the most shared bigrams, then by identifier in ascending order.
    When runs of lines or sentences overlap, only the best is kept, so a fragment of one licence is not
    mistaken for another.

    Null and empty texts have no matches, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows are preserved and empty input gives empty output.
    """
    if (
        not 0 < threshold <= 1
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ConfigurationError(
            f"a scan needs a threshold in (0, 1] and at most {MAX_TEMPLATE_CHARACTERS} characters"
        )
    compiled = _compile_templates(docs.sparkSession, templates)
    templates_col = from_json(lit(json.dumps(compiled)), _COMPILED_TEMPLATES_SCHEMA)
    min_overlap = threshold / (2 - threshold) - _EPSILON
    keywords = lit(
        sorted(
            {
                word
                for template in compiled
                for word in _prefilter_keywords(template["bigrams"], min_overlap)
            }
        )
    )

    def has_keyword(text: Column) -> Column:
        return arrays_overlap(_tokenize(text), keywords.cast("array<string>"))

    def match_passage(passage: Column) -> Column:
        return let(
            _text_bigrams(passage),
            lambda bigrams: _closest_template(
                passage, bigrams, templates_col, min_overlap
            ),
        )

    run_matches = _matching_runs(col("text"), templates_col, min_overlap, threshold)
    scored = concat(
        transform(F.filter(_split_passages(col("text")), has_keyword), match_passage),
        run_matches,
    )
    best_matches = let(
        array_sort(F.filter(scored, lambda match: -match["minus_dice"] >= threshold)),
        _best_per_license,
    )
    matches = when(has_keyword(col("text")), best_matches).otherwise(
        array().cast(_MATCHES_SCHEMA)
    )

    scanned_df = evaluate_once(
        docs.select(struct("*").alias("row"), "text"), matches=matches
    )
    row = col("row")
    for name in ("license", "family", "dice"):
        row = row.withField(name, get("matches", 0)[name])
    return scanned_df.select(
        row.withField("matches", col("matches")).alias("row")
    ).select("row.*")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(_WORD_PATTERN), 0
    )


def _normalized_words(text: Column) -> Column:
    """Tokenize ``text`` after stripping copyright holders."""
    return _tokenize(regexp_replace(lower(text), _COPYRIGHT_HOLDER_PATTERN, " "))


def _text_bigrams(text: Column) -> Column:
    """Return the distinct word bigrams of the normalised ``text``."""
    return _word_bigrams(_normalized_words(text))


def _word_bigrams(tokens: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return array_compact(
            zip_with(
                words,
                next_words,
                lambda word, next_word: concat(word, lit(" "), next_word),
            )
        )

    return array_distinct(let(tokens, to_bigrams))


def _split_passages(text: Column) -> Column:
    """Return the distinct candidate passages: the full text and its lines, sentences and paragraphs."""
    parts = (
        split(text, pattern)
        for pattern in ("\n", _SENTENCE_BREAK_PATTERN, _PARAGRAPH_BREAK_PATTERN)
    )
    return array_distinct(concat(array(text), *parts))


def _matching_runs(
    text: Column, templates: Column, min_overlap: float, threshold: float
) -> Column:
    """Return the matches for multi-sentence runs, treating line breaks as sentence boundaries."""

    def match_sentences(sentences: Column) -> Column:
        def find_matches(non_empty: Column) -> Column:
            def to_match(run: Column) -> Column:
                first, last = (
                    non_empty[run[bound]]["place"] for bound in ("first", "last")
                )
                passage = array_join(
                    F.slice(sentences, first + 1, last - first + 1), ""
                )
                sort_keys = [
                    run[name].alias(name)
                    for name in ("minus_dice", "minus_shared", "license", "family")
                ]
                return struct(
                    *sort_keys, btrim(passage, lit(" \t\r\n")).alias("passage")
                )

            runs = let(
                non_empty["words"],
                lambda words: find_improving_runs(
                    words, templates, min_overlap, threshold
                ),
            )
            disjoint_runs = let(sort_array(runs), _without_overlaps)
            return transform(
                F.filter(disjoint_runs, lambda run: run["first"] < run["last"]),
                to_match,
            )

        tokenized = transform(
            sentences,
            lambda sentence, pos: struct(
                pos.alias("place"), _normalized_words(sentence).alias("words")
            ),
        )
        return let(
            F.filter(tokenized, lambda sentence: size(sentence["words"]) > 0),
            find_matches,
        )

    return let(split(text, _SENTENCE_START_PATTERN), match_sentences)


def _without_overlaps(ranked: Column) -> Column:
    """Greedily select runs in ``ranked`` order, skipping any that share a sentence with one already selected."""

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        overlaps = exists(
            acc,
            lambda other: (other["first"] <= run["last"])
            & (run["first"] <= other["last"]),
        )
        return when(overlaps, acc).otherwise(concat(acc, array(run)))

    return aggregate(ranked, F.slice(ranked, 1, 0), append_if_disjoint)


def _closest_template(
    passage: Column, bigrams: Column, templates: Column, min_overlap: float
) -> Column:
    """Return the best match among templates within the size bounds, as a struct that sorts best first."""
    passage_size = size(bigrams)

    def within_size_bounds(template: Column) -> Column:
        template_size = size(template["bigrams"])
        return (
            least(passage_size, template_size)
            >= greatest(passage_size, template_size) * min_overlap
        )

    def score_template(template: Column) -> Column:
        def to_match(shared_count: Column) -> Column:
            dice = 2 * shared_count / (passage_size + size(template["bigrams"]))
            sort_keys = (-dice).alias("minus_dice"), (-shared_count).alias(
                "minus_shared"
            )
            labels = [template[name].alias(name) for name in ("license", "family")]
            return struct(*sort_keys, *labels, passage.alias("passage"))

        return let(size(array_intersect(bigrams, template["bigrams"])), to_match)

    return array_min(transform(F.filter(templates, within_size_bounds), score_template))


def _best_per_license(ranked: Column) -> Column:
    def get_best_match(license: Column) -> Column:
        match = element_at(
            ranked, array_position(ranked["license"], license).cast("int")
        )
        return struct(license, match["family"], -match["minus_dice"], match["passage"])

    non_reserved = F.filter(ranked, lambda match: match["family"] != RESERVED)
    return transform(
        array_union(non_reserved["license"], ranked["license"]), get_best_match
    ).cast(_MATCHES_SCHEMA)


def _compile_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions used for passages."""
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                templates_json,
                "array<struct<license: string, family: string, text: string>>",
            )
        )
    )
    compiled_df = templates_df.select(
        "license", "family", _text_bigrams(col("text")).alias("bigrams")
    )
    return [template.asDict() for template in compiled_df.collect() if template.bigrams]


def _prefilter_keywords(bigrams: Sequence[str], min_overlap: float) -> list[str]:
    """Return keywords such that every matching passage contains at least one.

    A match can miss at most ``max_missing`` bigrams, so one word from each of ``max_missing + 1``
    bigrams is enough. The longest words are chosen, since they tend to be the rarest.
    """
    max_missing = len(bigrams) - math.ceil(min_overlap * len(bigrams))
    longer_words = [max(bigram.split(" "), key=len) for bigram in bigrams]
    return sorted(longer_words, key=len, reverse=True)[: max_missing + 1]
