"""Test tree-reduced BPE for parity with tiktoken and for lossless round trips."""

from __future__ import annotations

import hashlib
import random
import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, random_text
from wattledger.errors import ConfigurationError
from wattledger.llm import bpe, queries
from wattledger.llm.splitting import SPLIT_PATTERN

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "'",
    "s",
    "re",
    "l",
    "a",
    "the",
    "1",
    "0",
    "=",
    ".",
    "é",
    "語",
    "🙂",
]

# A letter and a digit added after Unicode 16.
NEW_UNICODE_CHARS = ["\u088f", "\U00011de0"]


@pytest.fixture(scope="module")
def ranks(spark) -> dict[bytes, int]:
    return bpe.read_ranks(spark)


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.mark.parametrize(
    ("leaf_characters", "leaf_bytes"), [(1, 1), (2, 3), (5, 2), (9, 5), (512, 16)]
)
def test_encoding_is_independent_of_leaf_size(
    ranks, library, monkeypatch, leaf_characters, leaf_bytes
):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHARACTERS", 2000)
    encoder = bpe.TreeEncoder(ranks, leaf_characters, leaf_bytes)
    rng = random.Random(leaf_characters)
    for _ in range(20):
        fragment_sets = (TEXT_FRAGMENTS, TEXT_FRAGMENTS + NEW_UNICODE_CHARS)
        texts = [
            "".join(rng.choices(fragments, k=length))
            for length in range(60)
            for fragments in fragment_sets
        ]
        assert encoder.encode(texts).to_pylist() == [library(text) for text in texts]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=20, max_size=90),
)
def test_windows_expand_to_support_arbitrary_vocabularies(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    synthetic_ranks = {token: rank for rank, token in enumerate(vocabulary)}
    for leaf_bytes in (1, 100):
        assert bpe.TreeEncoder(synthetic_ranks, 3, leaf_bytes).encode(
            [text]
        ).to_pylist() == [make_tiktoken_encoder(synthetic_ranks)(text)]


def test_splitting_matches_tiktoken_for_all_assigned_characters(ranks, library):
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    texts = [f"{character}'s" for character in characters]
    encoded = bpe.TreeEncoder(ranks).encode(texts).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded, strict=True) if ids != library(text)
    ] == []


def test_round_trip_preserves_edge_case_texts(spark, ranks, library):
    texts = [None, "", " ", "<|endoftext|>", "\x00\x1c\x85"]
    texts += ["=" * 20_001, "語" * 5000, " " * 3000 + "x", random_text(200_000, 1)]
    rows = [*enumerate(texts), (None, "it's"), (None, "it's")]
    docs = documents(spark, rows).withColumn("token_ids", lit("replaced"))
    result = bpe.decode(bpe.encode(docs, ranks), ranks, leaf_ids=7).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == library(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_invalid_utf8_and_unknown_ids_become_replacement_characters(spark, ranks):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, ranks), ranks).first().decoded.decode()
        == "a\ufffdb"
    )
    token_ids_df = spark.sql(
        f"VALUES (array({ranks[b'a']}, NULL, -4, 9999999)), (NULL) AS t(token_ids)"
    )
    assert [
        row.decoded.decode() for row in bpe.decode(token_ids_df, ranks).collect()
    ] == ["a" + "\ufffd" * 3, ""]
    with pytest.raises(ConfigurationError):
        bpe.encode(invalid_utf8_df, {b"a": 0})


def test_round_trip_query_encodes_once_and_returns_expected_digests(
    spark, data_dir, library
):
    digests_df = queries.bpe_round_trip(spark, data_dir)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("token_ids(")
        == 1
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    docs = queries.read_table(spark, data_dir, "documents").collect()
    assert sorted(map(tuple, digests_df.collect())) == sorted(
        build_expected_row(row.doc_id, row.text or "") for row in docs
    )
