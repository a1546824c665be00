"""Tests for substring deduplication against a brute-force comparison of all paragraphs and sliding windows."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql.functions import from_json, lit

from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    shingles,
    similar_pairs,
    reference_components,
)
from wattledger.llm.spans import SPANS_SCHEMA, remove_spans
from wattledger.llm.substrings import deduplicate_substrings, remove_duplicate_spans


def duplicate_word_positions(texts: list[str | None]) -> list[set[int]]:
    """Return the positions of the words that should be removed from each text."""
    paragraphs = []
    for doc_id, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if line.split()]
        stops = accumulate(len(line.split()) for line in lines)
        paragraphs += [
            (doc_id, range(stop - len(line.split()), stop), line)
            for line, stop in zip(lines, stops)
        ]
    roots = reference_components(
        range(len(paragraphs)),
        similar_pairs([shingles(line) for *_, line in paragraphs]),
    )

    removed = [set() for _ in texts]
    flagged = [
        (doc_id, paragraphs[roots[i]][0] < doc_id, words)
        for i, (doc_id, words, _) in enumerate(paragraphs)
    ]
    for (doc_id, is_duplicate), run in groupby(
        flagged, key=lambda paragraph: paragraph[:2]
    ):
        words = {word for *_, span in run for word in span}
        if is_duplicate and len(words) >= 50:
            removed[doc_id] |= words

    first_doc_by_window = {}
    for doc_id, text in enumerate(texts):
        words, paragraph_removals = (text or "").lower().split(), set(removed[doc_id])
        for start in range(len(words) - 49):
            window = set(range(start, start + 50))
            if (
                window - paragraph_removals
                and first_doc_by_window.setdefault(
                    tuple(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                removed[doc_id] |= window
    return removed


def test_removed_spans_match_brute_force(spark, split_early):
    frequent = random_text(120, "hot")
    quoted = random_text(50, "quoted")
    footer = random_text(12, "footer")
    long_text = random_text(40_000, "long")
    short_lines = "\n".join(random_text(15, seed) for seed in "abcd")
    chain_words = random_text(200, "chain").split()
    texts = [
        f"{random_text(30, i)}\n{replace_words(frequent, i % 5, i)}\n{footer}"
        for i in range(110)
    ]
    texts += [
        f"{random_text(i, -i)} {quoted.upper() if i % 2 else quoted} {random_text(70, i + 0.5)}"
        for i in range(30, 60)
    ]
    texts += [
        f"{random_text(60, f'v{i}')}{sep}{short_lines}{sep}{random_text(9, f'w{i}')}"
        for i, sep in enumerate("\n\n ")
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        long_text,
        f"{replace_words(long_text, 40, 0)}\n\n{random_text(5, 'tail')}",
        None,
        "",
        " \n",
    ]
    unchanged = [
        f"{random_text(20, seed)} {random_text(49, 'short')} {random_text(20, seed * 2)}"
        for seed in "xy"
    ] + ["la la\n" * 90]
    texts += unchanged
    expected = duplicate_word_positions(texts)

    rows = sorted(
        remove_duplicate_spans(documents(spark, list(enumerate(texts)))).collect()
    )
    assert [
        {word for span in row.removed_spans for word in range(*span)} for row in rows
    ] == expected
    for row, text, removed in zip(rows, texts, expected, strict=True):
        assert row.removed_words == len(removed)
        if removed:
            assert row.text.split() == [
                word for i, word in enumerate(text.split()) if i not in removed
            ]
        else:
            assert row.text == text
    assert [row.removed_words for row in rows[110:143]] == [0, *[50] * 29, 0, 60, 60]
    assert [row.text for row in rows[-3:]] == unchanged


def test_preserves_line_break_when_end_of_line_is_removed(spark):
    cases = {
        '[{"start": 1, "stop": 2}]': "a c\nd e\nf",
        '[{"start": 1, "stop": 3}]': "a \nd e\nf",
        '[{"start": 3, "stop": 5}]': "a b c\nf",
        '[{"start": 0, "stop": 3}, {"start": 5, "stop": 6}]': "d e\n",
        '[{"start": 0, "stop": 6}]': "",
        "[]": "a b c\nd e\nf",
    }
    result_columns = [
        remove_spans(lit("a b c\nd e\nf"), from_json(lit(spans), SPANS_SCHEMA))
        for spans in cases
    ]
    assert list(spark.range(1).select(*result_columns).first()) == list(cases.values())


def test_drops_emptied_documents_and_handles_null_and_duplicate_ids(spark):
    a, b = random_text(60, "a"), random_text(60, "b")
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, f"{a}\nown"),
        (None, b),
        (None, b),
        (3, ""),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    conflicting_columns = ("removed_words", "removed_spans", "spans", "remainder")
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, lit("mine")))
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert set(deduped_df.select(*conflicting_columns).collect()) == {("mine",) * 4}
    expected = [
        (1, a, -1),
        (1, a, -1),
        (None, "own", 3),
        (None, b, -1),
        (None, b, -1),
        (3, "", -1),
        (4, None, -1),
    ]
    assert Counter(deduped_df.select("doc_id", "text", "n_chars").collect()) == Counter(
        expected
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
