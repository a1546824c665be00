"""Byte-level BPE encoding using an inverted index of pair positions.

Each task processes a few megabytes of its partition at a time and concatenates the distinct words
into one linked list of symbols. The index maps the rank of each mergeable pair to all its positions.
Ranks are applied in ascending order, each at all its positions at once, and only the pairs adjacent
to a new symbol are added to the index. Stale positions are filtered out lazily when their rank is
processed, so entries never need to be deleted from a list.

A new symbol only takes part in later merges, so the result matches encoding each word separately.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, lit
from pyspark.sql.types import BinaryType

from wattledger.llm.batches import (
    to_list_array,
    to_binary_texts,
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_bytes,
    text_slices,
)
from wattledger.llm.boundaries import WordBoundaries
from wattledger.llm.rows import sanitize_text

# Approximate bytes of text per index. The index uses about 40 times as much memory.
INDEX_BYTES = 2**22

# Sentinel placed before and after each word, and at positions vacated by a merge.
_NO_SYMBOL = -1
_NO_RANK = -1

_PACKED_DTYPE = np.dtype("<u4")


class MergeTable:
    """BPE merge ``rules`` ordered by rank, with one (left id, right id, merged id) row per rule."""

    def __init__(self, rules: np.ndarray) -> None:
        self.rules = rules
        keys = self._key(rules[:, 0], rules[:, 1])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or a negative number if it has no merge rule."""
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary, as returned by ``tokenizer_files.read_vocabulary``.

    ``tokens`` maps ids to bytes and ``byte_ids`` maps bytes to ids. The ``added`` tokens, which
    include special tokens, are matched before the text is split into words.
    """

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    merges: MergeTable
    added: Mapping[bytes, int]


class TokenBatch(NamedTuple):
    """Concatenated token ``ids`` of several texts, with ``offsets`` marking each start and the final end."""

    ids: np.ndarray
    offsets: np.ndarray

    def spelt(self, tokens: pa.Array) -> pa.LargeBinaryArray:
        """Look up each id in ``tokens`` and concatenate the bytes per text."""
        data, token_offsets = text_bytes(tokens.take(self.ids))
        return to_binary_texts(data, token_offsets[self.offsets])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, also adding the ``decoded`` text if ``round_trip`` is set.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers as stored in training
    files. No special tokens are inserted, but any that appear in the text are mapped to their ids.

    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Overlapping occurrences
    of a pair merge leftmost first. Very long texts and words are indexed without splitting. There is no
    shuffle: duplicate rows and other columns are preserved, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    field_types = {"token_ids": "binary" if packed else "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    @arrow_udf(
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in field_types.items())}>"
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PairIndexEncoder(vocabulary)
        for texts in batches:
            for text_slice in text_slices(texts, INDEX_BYTES):
                tokens = encoder.encode(texts[text_slice])
                ids = _pack(tokens) if packed else to_list_array(*tokens)
                columns = (
                    [ids, decode_tokens(tokens, vocabulary)] if round_trip else [ids]
                )
                yield pa.StructArray.from_arrays(columns, list(field_types))

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every reference to the column.
    encoded_df = docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(sanitize_text("text"))
    )
    return encoded_df.withColumns(
        {name: col("token_ids")[name] for name in field_types}
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a ``decoded`` column, keeping special tokens as text.

    Null or empty ``token_ids`` decode to an empty string. Null, unknown and truncated ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    packed = isinstance(encoded_df.schema["token_ids"].dataType, BinaryType)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        if packed:
            data, offsets = text_bytes(ids)
            tokens = TokenBatch(
                data.view(_PACKED_DTYPE), offsets // _PACKED_DTYPE.itemsize
            )
        else:
            tokens = TokenBatch(
                ids.flatten().fill_null(_NO_SYMBOL).to_numpy(),
                lengths_to_offsets(ids.value_lengths().to_numpy()),
            )
        return decode_tokens(tokens, vocabulary)

    complete_ids = expr(
        f"substring(token_ids, 1, length(token_ids) - length(token_ids) % {_PACKED_DTYPE.itemsize})"
    )
    ids = coalesce(complete_ids, lit(b"")) if packed else coalesce("token_ids", array())
    return encoded_df.withColumn("decoded", decode_udf.asNondeterministic()(ids))


def decode_tokens(tokens: TokenBatch, vocabulary: Vocabulary) -> pa.StringArray:
    """Decode each sequence of ids to a string, skipping out-of-vocabulary ids."""
    in_vocab = (tokens.ids >= 0) & (tokens.ids < len(vocabulary.tokens))
    if not in_vocab.all():
        tokens = TokenBatch(
            tokens.ids[in_vocab], lengths_to_offsets(in_vocab)[tokens.offsets]
        )
    byte_strings = tokens.spelt(vocabulary.tokens).to_pylist()
    return pa.array(
        [data.decode(errors="replace") for data in byte_strings], pa.string()
    )


def encode_with_word_dedup(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_words: Callable[[pa.Array], TokenBatch],
) -> TokenBatch:
    """Encode the texts in ``data``, delimited by ``text_offsets``, encoding each distinct word only once."""
    word_starts = np.flatnonzero(is_word_start)
    words = to_binary_texts(data, word_starts).dictionary_encode()
    ids_per_word = to_list_array(*encode_words(words.dictionary)).take(words.indices)
    return TokenBatch(
        ids_per_word.values.to_numpy(),
        ids_per_word.offsets.to_numpy()[word_starts.searchsorted(text_offsets)],
    )


def _pack(tokens: TokenBatch) -> pa.BinaryArray:
    data = tokens.ids.astype(_PACKED_DTYPE).view(np.uint8)
    return to_binary_texts(
        data, tokens.offsets.astype(np.int64) * _PACKED_DTYPE.itemsize
    ).cast(pa.binary())


class PairIndexEncoder:
    """Per-task BPE encoder that processes one slice of texts at a time. ``tokens`` maps ids to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.tokens = vocabulary.tokens
        self._vocabulary = vocabulary
        self._boundaries = WordBoundaries()
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode ``texts``, which must be non-null, valid UTF-8."""
        data, text_offsets = text_bytes(texts)
        added_spans = (
            [match.span() for match in self._added.finditer(data)]
            if self._added
            else []
        )
        is_word_start = self._boundaries(
            data, np.append(text_offsets, np.array(added_spans, np.int64))
        )
        for start, stop in added_spans:
            is_word_start[start + 1 : stop] = False
        return encode_with_word_dedup(
            data, text_offsets, is_word_start, self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> TokenBatch:
        data, offsets = text_bytes(words)
        symbols = np.insert(self._vocabulary.byte_ids[data], offsets, _NO_SYMBOL)
        separator_positions = offsets + np.arange(len(offsets))
        is_added_token = pc.is_in(
            words, pa.array(list(self._vocabulary.added), words.type)
        )
        for word_index in np.flatnonzero(is_added_token).tolist():
            symbols[
                separator_positions[word_index] : separator_positions[word_index + 1]
            ] = _NO_SYMBOL
            symbols[separator_positions[word_index] + 1] = self._vocabulary.added[
                words[word_index].as_py()
            ]
        token_positions = PairIndex(symbols, self._vocabulary.merges).merge_all()
        return TokenBatch(
            symbols[token_positions], token_positions.searchsorted(separator_positions)
        )


class PairIndex:
    """Index of the positions of every mergeable pair in ``symbols``. Merging modifies ``symbols`` in place."""

    def __init__(self, symbols: np.ndarray, merges: MergeTable) -> None:
        self._symbols, self._merges = symbols, merges
        positions = np.arange(len(symbols))
        self._before = positions - 1
        self._after = positions + 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Apply all merges in ascending rank order and return the positions that still hold a symbol."""
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        while self._active_ranks:
            rank = heappop(self._active_ranks)
            left, right, merged = self._merges.rules[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _NO_SYMBOL
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            self._add(np.concatenate([prev_pos[positions], positions]))
        return np.flatnonzero(symbols != _NO_SYMBOL)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _add(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by rank."""
        ranks = self._merges.rank_of(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_RANK])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[group_starts].tolist(),
            pairwise([*group_starts, len(positions)]),
            strict=True,
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:stop])
