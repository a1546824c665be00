"""Tests for license scanning, using known examples and a brute-force reference."""

from __future__ import annotations

import random
import textwrap
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    random_text,
    has_python_operator,
)
from wattledger.errors import ConfigurationError
from wattledger.llm import queries
from wattledger.llm.license_templates import TEMPLATES, Template
from wattledger.llm.licenses import scan_licenses

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def found(spark, texts, **options) -> list:
    return sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    )


def test_detects_every_template_in_longer_document(spark):
    rows = found(
        spark,
        [
            f"{random_text(300, 1)}\n\n{template.text}\n\n{random_text(300, 2)}"
            for template in TEMPLATES
        ],
    )
    assert [(row.license, row.family, row.dice) for row in rows] == [
        (*template[:2], 1.0) for template in TEMPLATES
    ]


def test_detects_every_template_without_surrounding_blank_lines(spark):
    def make_layouts(text: str) -> list[str]:
        paragraphs = [" ".join(paragraph.split()) for paragraph in text.split("\n\n")]
        wrapped = textwrap.fill(" ".join(paragraphs), 30, break_long_words=False)
        return [
            "\n".join(["", *paragraphs, ""]),
            f"\n{wrapped}\n",
            f". {' '.join(paragraphs)}. ",
        ]

    cases = [
        (template, layout)
        for template in TEMPLATES
        for layout in make_layouts(template.text)
    ]
    rows = found(
        spark,
        [random_text(300, 1) + layout + random_text(300, 2) for _, layout in cases],
    )
    for row, (template, _) in zip(rows, cases, strict=True):
        assert (template.license, 1.0) in [
            (match.license, match.dice) for match in row.matches
        ]


def test_fragment_of_wrapped_license_does_not_match_similar_license(spark):
    header = max(
        (template.text for template in TEMPLATES if template.license == "GPL-3.0"),
        key=len,
    )
    passages = [textwrap.fill(text, 40) for text in (MIT, header)]
    (row,) = found(
        spark, ["\n".join([random_text(300, 1), *passages, random_text(300, 2)])]
    )
    assert [(match.license, match.passage) for match in row.matches] == list(
        zip(("MIT", "GPL-3.0"), passages)
    )


def test_finds_highest_scoring_line_span(spark):
    rng = random.Random(1)
    templates = [
        Template(f"L{size:02}", "made-up", random_text(size, size))
        for size in (4, 7, 16, 40)
    ]
    texts = []
    for seed in range(200):
        notice = replace_words(rng.choice(templates).text, rng.randint(0, 3), seed)
        words = (
            f"{random_text(9, (seed, 1))} {notice} {random_text(9, (seed, 2))}".split()
        )
        lines = "".join(word + rng.choice("  \n") for word in words).split("\n")
        texts.append(
            "\n".join(
                line for line in lines for _ in range(rng.choice([1, 1, 1, 1, 5]))
            )
        )

    def reference_dice(text: str) -> float | None:
        lines = text.split("\n")
        template_bigrams = [
            set(pairwise(template.text.split())) for template in templates
        ]
        spans = combinations(range(len(lines) + 1), 2)
        span_bigrams = [
            set(pairwise(" ".join(lines[start:stop]).split())) for start, stop in spans
        ]
        dice = max(
            2 * len(a & b) / (len(a) + len(b))
            for a in span_bigrams
            for b in template_bigrams
        )
        return dice if dice >= 0.8 else None

    rows = found(spark, texts, templates=templates)
    assert [row.dice for row in rows] == [reference_dice(text) for text in texts]
    assert 20 < sum(row.dice is not None for row in rows) < 180


def test_detects_notices_despite_formatting_and_wording_changes(spark):
    commented = "\n".join(
        f"# {line}" for line in f"Copyright (c) 2021 Made-up Ltd\n\n{MIT}".split("\n")
    )
    cases = {
        f"{random_text(40, 1)}. RELEASED UNDER THE *MIT* LICENCE! {random_text(40, 2)}": "MIT",
        f"{commented}\n\n{random_text(500, 3)}": "MIT",
        replace_words(MIT, 8, 0): "MIT",
        "Copyright 2020 Made-up Ltd, all rights reserved": "LicenseRef-All-Rights-Reserved",
        "This text is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        f"{random_text(150_000, 4)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "The pub was licensed under the old law, and all tables were reserved.": None,
        replace_words(MIT, 60, 0): None,
    }
    assert [row.license for row in found(spark, cases)] == list(cases.values())


def test_license_grant_takes_precedence_over_all_rights_reserved_header(spark):
    bsd = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    header = "Copyright (c) 2020 Made-up Ltd. All rights reserved."
    rows = found(
        spark, [f"{header}\n\n{text}" for text in (MIT, replace_words(bsd, 9, 0))]
    )
    assert [(row.license, row.family, row.matches[-1].family) for row in rows] == [
        ("MIT", "permissive", "reserved"),
        ("BSD-3-Clause", "permissive", "reserved"),
    ]


def test_scans_long_license_and_repeated_notice_without_truncation(spark):
    long_text = "\n\n".join(
        textwrap.fill(random_text(48, paragraph), 72) for paragraph in range(100)
    )
    templates = [
        Template("Long", "made-up", long_text),
        Template("Short", "made-up", random_text(8, "notice")),
    ]
    texts = [
        f"{random_text(50, 'a')}\n{long_text}\n{random_text(50, 'b')}",
        f"{textwrap.fill(templates[1].text, 30)}\n" * 1500,
    ]
    rows = found(spark, texts, templates=templates)
    assert [(row.license, row.dice) for row in rows] == [("Long", 1.0), ("Short", 1.0)]
    assert rows[0].matches[0].passage == long_text


def test_deduplicates_matches_by_license_and_breaks_ties_by_name(spark):
    lines = [
        f"Licensed under the {name}."
        for name in ("MIT License", "ISC License", "MIT License too")
    ]
    (row,) = found(spark, ["\n".join(lines)])
    assert [tuple(match) for match in row.matches] == [
        ("ISC", "permissive", 1.0, lines[1]),
        ("MIT", "permissive", 1.0, lines[0]),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_pruning_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [
        Template(f"L{size:02}", "made-up", random_text(size, size))
        for size in (3, 5, 7, 10, 16, 31, 60)
    ]
    texts = []
    for seed in range(400):
        words = replace_words(
            rng.choice(templates).text, rng.randint(0, 2), seed
        ).split(" ")
        texts.append(
            " ".join(
                words[rng.randint(0, len(words) // 2) :]
                + random_text(rng.randint(0, 6), -seed).split()
            )
        )

    def reference_match(text: str) -> tuple:
        bigrams = set(pairwise(text.split()))
        template_bigrams = {
            template.license: set(pairwise(template.text.split()))
            for template in templates
        }
        dice = {
            name: 2 * len(bigrams & other) / (len(bigrams) + len(other))
            for name, other in template_bigrams.items()
        }
        name = max(dice, key=dice.get)
        return (name, dice[name]) if dice[name] >= threshold else (None, None)

    rows = found(spark, texts, templates=templates, threshold=threshold)
    assert [(row.license, row.dice) for row in rows] == [
        reference_match(text) for text in texts
    ]
    assert 30 < sum(row.license is not None for row in rows) < 370


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved."),
        (3, "reserved"),
        (3, "reserved"),
    ]
    scanned_df = scan_licenses(documents(spark, rows).withColumn("license", lit(7)))
    assert scanned_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "license",
        "family",
        "dice",
        "matches",
    ]
    assert sorted(
        (row.doc_id or 0, len(row.matches)) for row in scanned_df.collect()
    ) == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
    ]
    assert found(spark, []) == []
    assert found(spark, ["All rights reserved."], templates=[])[0].license is None
    with pytest.raises(ConfigurationError):
        found(spark, [], threshold=0)


def test_scans_sample_documents_without_python_udfs(spark, data_dir):
    scanned_df = queries.license_scan(spark, data_dir)
    docs = queries.read_table(spark, data_dir, "documents")
    mit_docs = docs.filter("text RLIKE '(?m)^Released under the MIT License.$'")
    assert not has_python_operator(scanned_df)
    rows = scanned_df.join(mit_docs, "doc_id").collect()
    assert rows and all(
        "MIT" in [match.license for match in row.matches] for row in rows
    )
