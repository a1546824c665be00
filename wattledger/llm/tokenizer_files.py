"""Load tokenizer definition files.

Plain paths are read from the driver's local file system, and URIs from the file system they specify.
The contents are shipped with the tasks, so executors do not need a copy of the file.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wattledger.errors import ConfigurationError
from wattledger.llm.pair_index import MergeTable, Vocabulary
from wattledger.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# Capped because the vocabulary is shipped to every task. The largest public ones have a quarter as many ids.
MAX_IDS = 2**20

# Byte-level BPE files encode these bytes as their Latin-1 characters, and all others as code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Unsupported tokenizer options that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_piece_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a SentencePiece model. Defaults to ``DEFAULT_PIECE_MODEL`` in ``TOKENIZER_DIR``."""
    return _read_tokenizer_file(spark, path, DEFAULT_PIECE_MODEL)


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a Hugging Face ``tokenizers`` byte-level BPE file. Defaults to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    return parse_vocabulary(
        json.loads(_read_tokenizer_file(spark, path, DEFAULT_VOCABULARY))
    )


def parse_vocabulary(config: dict) -> Vocabulary:
    """Build a vocabulary from byte-level BPE tokenizer JSON, ignoring truncation, padding and the post-processor.

    Any other setting that would change the token ids raises ``ConfigurationError`` instead of being ignored.
    """
    if unsupported := _find_unsupported_features(config):
        raise ConfigurationError(
            f"not a plain byte-level BPE tokenizer: see its {', '.join(unsupported)}"
        )
    token_to_id = config["model"]["vocab"]
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    id_to_token = {
        token_id: token
        for token, token_id in [*token_to_id.items(), *added_tokens.items()]
    }
    if (
        not _CHAR_TO_BYTE.keys() <= token_to_id.keys()
        or min(id_to_token) < 0
        or max(id_to_token) >= MAX_IDS
    ):
        raise ConfigurationError(
            f"a vocabulary needs all 256 bytes, and ids from 0 to {MAX_IDS - 1}"
        )
    return Vocabulary(
        tokens=pa.array(
            [
                _token_to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [
                token_to_id[token]
                for token in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
            ],
            np.int32,
        ),
        merges=_merges(config["model"]["merges"], token_to_id),
        added={
            content.encode(): token_id for content, token_id in added_tokens.items()
        },
    )


def _read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return files.read_bytes(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_by_section = {
        "model": model.get("type") != "BPE" or any(map(model.get, _MODEL_OPTIONS)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            token.get(option) for token in added_tokens for option in _TOKEN_OPTIONS
        )
        or len({token.get("normalized") for token in added_tokens}) > 1,
    }
    return [
        section
        for section, is_unsupported in unsupported_by_section.items()
        if is_unsupported
    ]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _merges(raw_merges: list, token_to_id: dict[str, int]) -> MergeTable:
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge for merge in raw_merges
    ]
    rules = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    rank_by_merged_id = {
        merged_id: rank for rank, (_, _, merged_id) in enumerate(rules)
    }
    is_out_of_order = any(
        rank_by_merged_id.get(token_id, -1) >= rank
        for rank, rule in enumerate(rules)
        for token_id in rule[:2]
    )
    if is_out_of_order or len(set(rules)) < len(rules):
        raise ConfigurationError(
            "every merge must come once, and after those that make its two parts"
        )
    return MergeTable(np.array(rules, np.int32).reshape(-1, 3))
