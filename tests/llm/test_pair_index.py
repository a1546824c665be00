"""Tests for the pair-index BPE encoder against the tokenizers library. All texts are synthetic."""

from __future__ import annotations

import hashlib
import json
import os
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as budget
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text
from wattledger.errors import ConfigurationError
from wattledger.llm import pair_index
from wattledger.llm.batches import to_list_array
from wattledger.llm.queries import indexed_bpe_round_trip
from wattledger.llm.tokenizer_files import DEFAULT_VOCABULARY, parse_vocabulary

TEXT_FRAGMENTS = [*"ast'1!é中 \n\t\xa0\u2003\x85\x1c\0", "re", "ll", "'ve", "  ", "😀"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "the", "...", "٣"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'LL we'd've ''s 's\n\n  x \n",
    "before <|endoftext|> after<|endoftext|><|endoftext|>'s",
    "a" * 20_001,
    "=" * 999 + "0" * 777 + " " * 333,
    "naïve 中文 😀👍🏽 \ufeff\ufffd",
    random_text(30_000, "long"),
    *["twice the same"] * 2,
]


@pytest.fixture(scope="module")
def definition() -> dict:
    return json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY).read_bytes()
    )


@pytest.fixture(scope="module")
def vocabulary(definition):
    return parse_vocabulary(definition)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(json.dumps(definition))


def encode_with_library(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_index(vocabulary, texts: list[str]) -> list[list[int]]:
    return to_list_array(
        *pair_index.PairIndexEncoder(vocabulary).encode(pa.array(texts, pa.string()))
    ).to_pylist()


@budget(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=8,
    )
)
def test_batched_texts_are_encoded_independently(vocabulary, library, texts):
    assert encode_with_index(vocabulary, texts) == encode_with_library(library, texts)


def test_encoding_matches_library_across_unicode_planes(vocabulary, library):
    code_points = [
        code for code in range(0, sys.maxunicode + 1, 53) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        f"a{chr(code)}'s 1{chr(code)}  {chr(code)}"
        for code in [*range(0x250), *code_points]
    ]
    assert encode_with_index(vocabulary, texts) == encode_with_library(library, texts)


def test_added_tokens_use_longest_match(definition):
    longer_token = definition["added_tokens"][0] | {
        "id": 50257,
        "content": "<|endoftext|> é",
    }
    extended = definition | {
        "added_tokens": [*definition["added_tokens"], longer_token]
    }
    texts = ["x <|endoftext|> é <|endoftext|> e"]
    assert encode_with_index(parse_vocabulary(extended), texts) == encode_with_library(
        Tokenizer.from_str(json.dumps(extended)), texts
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, library, packed):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    )
    rows = pair_index.decode(
        pair_index.encode(docs, vocabulary, packed), vocabulary
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row, ids in zip(
        rows, encode_with_library(library, [row.text for row in rows]), strict=True
    ):
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert row.decoded == (row.text or "")
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(300)
    ]
    id_lists += [[], None, [64, None, -5, 50_256]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    for row in pair_index.decode(tokens_df, vocabulary).collect():
        valid_ids = [
            token_id
            for token_id in row.token_ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == library.decode(valid_ids, skip_special_tokens=False)
    truncated_df = spark.createDataFrame(
        [(struct.pack("<2I", 64, 65)[:-1],), (None,)], "token_ids binary"
    )
    assert [
        row.decoded for row in pair_index.decode(truncated_df, vocabulary).collect()
    ] == ["a", ""]


def test_handles_invalid_utf8_and_empty_table(spark, vocabulary):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        pair_index.encode(invalid_df, vocabulary, round_trip=True).first().decoded
        == "a\ufffdb"
    )
    assert (
        pair_index.encode(documents(spark, []), vocabulary, round_trip=True).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_definitions(definition):
    model = definition["model"]
    for override in (
        {"normalizer": {"type": "NFC"}},
        {"pre_tokenizer": definition["pre_tokenizer"] | {"add_prefix_space": True}},
        {"added_tokens": [definition["added_tokens"][0] | {"lstrip": True}]},
        {"model": model | {"end_of_word_suffix": "</w>"}},
        {"model": model | {"merges": model["merges"][::-1]}},
    ):
        with pytest.raises(ConfigurationError):
            parse_vocabulary(definition | override)


def test_sample_documents_match_library(spark, data_dir, library):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    expected = {
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            texts, encode_with_library(library, list(texts.values())), strict=True
        )
    }
    assert (
        set(map(tuple, indexed_bpe_round_trip(spark, data_dir).collect())) == expected
    )
