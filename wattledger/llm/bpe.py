"""Byte-level BPE as a tree reduction over a monoid.

The encoding of ``a + b`` equals the encoding of ``a`` followed by that of ``b``, except near the
boundary. A text is therefore split in half recursively, the leaves are encoded directly, and adjacent
results are combined by re-encoding a window around their boundary. The window doubles until its outer
items are unchanged, which guarantees that everything outside it is correct at both encoding levels:

* Matches of the split pattern. The pattern has no lookbehind and looks at most two characters past
  a match, so nothing beyond two unchanged matches can be affected.
* Tokens within a match. A sequence is the encoding of its bytes if and only if every adjacent pair
  is, since the first merge across a token boundary would also occur in that pair alone. With the
  window's outer tokens unchanged, every pair comes from the left half, the window or the right half.

Decoding uses the same tree reduction with plain concatenation as the combine step.
"""

from __future__ import annotations

import base64
import operator
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from wattledger.errors import ConfigurationError
from wattledger.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_slices,
)
from wattledger.llm.merges import MergeTable, merge_by_rank
from wattledger.llm.rows import sanitize_text
from wattledger.llm.splitting import build_splitters
from wattledger.sources import files

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Capped because the vocabulary is sent to every task. The largest public ones have a quarter as many ids.
MAX_IDS = 2**20

# A task clears its cache of encoded matches once they exceed this many characters (about 80 MB).
_REMEMBERED_CHARACTERS = 2**22

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line.

    A plain path is read from the machine that submitted the job, and a URI from its file system. Defaults
    to ``DEFAULT_RANK_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("name a rank file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    fields = files.read_text(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], verify: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row into a ``token_ids`` column, without special tokens.

    Null or empty text yields no ids, and invalid UTF-8 bytes are treated as U+FFFD. Rows are encoded
    independently, in near-linear time even for a single very long word. Duplicate rows are preserved
    and empty input gives empty output. If ``verify`` is set, decode every result and fail on a mismatch.
    """
    _validate_ranks(ranks)
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(ranks)
        decoder = TreeDecoder(ranks)
        for texts in batches:
            for text_slice in text_slices(texts):
                ids = encoder.encode(texts[text_slice].to_pylist())
                if verify and decoder.decode(ids) != texts[text_slice].cast(
                    pa.binary()
                ):
                    raise ValueError("some token ids do not decode to their text")
                yield ids

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every reference to the column.
    return docs.withColumn(
        "token_ids", token_ids.asNondeterministic()(sanitize_text("text"))
    )


def decode(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], leaf_ids: int = 512
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null or empty list decodes to empty bytes, and a null or unknown id to the bytes of U+FFFD.
    """
    _validate_ranks(ranks)
    limit_arrow_batch_size(encoded_df.sparkSession)

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TreeDecoder(ranks, leaf_ids)
        for id_lists in batches:
            for start in range(0, len(id_lists), 256):
                yield decoder.decode(id_lists[start : start + 256])

    return encoded_df.withColumn(
        "decoded", decoded.asNondeterministic()(coalesce("token_ids", array()))
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    _validate_ranks(ranks)
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(ranks)
        decoder = TreeDecoder(ranks)
        for texts in batches:
            for text_slice in text_slices(texts):
                ids = encoder.encode(texts[text_slice].to_pylist())
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    result_df = docs.withColumn(
        "token_ids", token_ids.asNondeterministic()(sanitize_text("text"))
    )
    return result_df.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
    )


def _validate_ranks(ranks: Mapping[bytes, int]) -> None:
    ids = set(ranks.values())
    has_all_bytes = all(bytes([byte]) in ranks for byte in range(256))
    if (
        not has_all_bytes
        or len(ids) < len(ranks)
        or min(ids) < 0
        or max(ids) >= MAX_IDS
    ):
        raise ConfigurationError(
            f"a vocabulary needs all 256 bytes, and distinct ids from 0 to {MAX_IDS - 1}"
        )


def tree_reduce(items: Sequence, leaf_size: int, leaf_fn: Callable, combine: Callable):
    """Reduce ``items`` as a balanced tree: apply ``leaf_fn`` to short slices and ``combine`` adjacent results."""
    if len(items) <= leaf_size:
        return leaf_fn(items)
    mid = len(items) // 2
    return combine(
        tree_reduce(items[:mid], leaf_size, leaf_fn, combine),
        tree_reduce(items[mid:], leaf_size, leaf_fn, combine),
    )


def join_at_seam(
    redo: Callable[[list], list], margin: int, left: list, right: list
) -> list:
    """Concatenate two encodings, re-encoding a window around their boundary with ``redo``.

    The window doubles until its outermost ``margin`` items on each side are unchanged.
    """
    left_width = right_width = 2 * margin - 1
    while True:
        left_tail = left[-left_width:]
        right_head = right[:right_width]
        window = redo(left_tail + right_head)
        left_stable = left_width >= len(left) or window[:margin] == left_tail[:margin]
        right_stable = (
            right_width >= len(right) or window[-margin:] == right_head[-margin:]
        )
        if left_stable and right_stable:
            return left[:-left_width] + window + right[right_width:]
        if not left_stable:
            left_width *= 2
        if not right_stable:
            right_width *= 2


class TreeEncoder:
    """Per-task BPE encoder with a bounded cache of token ids by pattern match."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        leaf_characters: int = 1024,
        leaf_bytes: int = 16,
    ) -> None:
        self._ranks = ranks
        self._leaf_characters = leaf_characters
        self._leaf_bytes = leaf_bytes
        self._merge = merge = partial(merge_by_rank, ranks)
        self._join_tokens = partial(
            join_at_seam, lambda tokens: merge(b"".join(tokens)), 1
        )
        self._merge_table = MergeTable(ranks)
        self._packed_ids: dict[str, bytes] = {}
        self._remembered = 0

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        matches = list(map(self._matches, texts, build_splitters(texts)))
        self._learn(set(chain.from_iterable(matches)))
        packed_rows = [
            b"".join(map(self._packed_ids.__getitem__, text_matches))
            for text_matches in matches
        ]
        ids = np.frombuffer(b"".join(packed_rows), np.int32)
        return to_list_array(
            ids, lengths_to_offsets([len(row) for row in packed_rows]) // ids.itemsize
        )

    def _matches(self, text: str, split: Callable[[str], list[str]]) -> list[str]:
        combine = partial(join_at_seam, lambda matches: split("".join(matches)), 2)
        return tree_reduce(text, self._leaf_characters, split, combine)

    def _learn(self, matches: set[str]) -> None:
        """Encode and cache any uncached matches. Most fit in a single leaf and are merged as one batch."""
        if self._remembered > _REMEMBERED_CHARACTERS:
            self._packed_ids, self._remembered = {}, 0
        uncached = matches.difference(self._packed_ids)
        leaves = {}
        self._remembered += sum(map(len, uncached))
        for match in uncached:
            data = match.encode()
            if data in self._ranks:
                self._packed_ids[match] = self._pack([data])
            elif len(data) > self._leaf_bytes:
                self._packed_ids[match] = self._pack(
                    tree_reduce(data, self._leaf_bytes, self._merge, self._join_tokens)
                )
            else:
                leaves[match] = data
        self._packed_ids.update(
            zip(
                leaves, self._merge_table.packed_ids(list(leaves.values())), strict=True
            )
        )

    def _pack(self, tokens: list[bytes]) -> bytes:
        return np.array([self._ranks[token] for token in tokens], np.int32).tobytes()


class TreeDecoder:
    """Per-task decoder from token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_ids: int = 512) -> None:
        self._leaf_ids = leaf_ids
        self._tokens = np.full(max(ranks.values()) + 2, _REPLACEMENT_BYTES, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = np.clip(
            lists.flatten().fill_null(-1).to_numpy(), -1, len(self._tokens) - 1
        )
        rows = np.split(ids, lengths_to_offsets(lists.value_lengths().to_numpy())[1:-1])
        return pa.array(
            [
                tree_reduce(row, self._leaf_ids, self._spell, operator.add)
                for row in rows
            ],
            pa.binary(),
        )

    def _spell(self, ids: np.ndarray) -> bytes:
        return b"".join(self._tokens[ids].tolist())
