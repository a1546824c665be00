"""Vectorized hashing of the words and word n-grams in a batch of texts, within a task.

Words are delimited by ASCII whitespace, and hashing is case-insensitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.batches import lengths_to_offsets, concat_ranges, text_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


class HashedWords:
    """The ``hashes`` of all words in ``texts``, and the ``offsets`` at which each text's words start."""

    def __init__(self, texts: pa.Array) -> None:
        empty_string = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        self._data, text_offsets = text_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(texts), empty_string, newline)
        )
        is_space = (self._data == ord(" ")) | (
            (self._data >= ord("\t")) & (self._data <= ord("\r"))
        )
        word_boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self._starts = np.ascontiguousarray(word_boundaries[::2])
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.hashes = _hash_ranges(
            self._data, self._starts, word_boundaries[1::2] - self._starts
        )

    def line_offsets(self) -> np.ndarray:
        """Return the offsets at which each line's words start."""
        return np.concatenate(
            [
                [0],
                np.searchsorted(self._starts, np.flatnonzero(self._data == ord("\n"))),
            ]
        )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges, reading them in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mixed(
            (uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _GOLDEN
        )

    # Most words fit in a single chunk, so only the longer ones are split.
    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes


def _rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce every sliding window of ``window_size`` values, doubling the covered span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def rolling_hash(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of every sliding window of ``window_size`` hashes."""
    return _rolling_reduce(
        hashes, window_size, lambda left, right: mixed(left * _GOLDEN + right)
    )


def rolling_min(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``window_size`` hashes."""
    return _rolling_reduce(hashes, window_size, np.minimum)


class Shingles:
    """Hashed word shingles for every unit of ``texts`` with at least one word. A unit is a text or a line.

    Unit ``n`` belongs to text ``owners[n]``, spans words ``starts[n]`` to ``stops[n]`` (exclusive), and
    has ``hashes[offsets[n]:offsets[n + 1]]``. A unit with fewer than ``shingle_size`` words yields one shingle.
    """

    def __init__(self, texts: pa.Array, shingle_size: int, by_line: bool) -> None:
        words = HashedWords(texts)
        unit_offsets = np.unique(words.line_offsets() if by_line else words.offsets)
        word_counts = np.diff(unit_offsets)
        self.owners = (
            np.searchsorted(words.offsets, unit_offsets[:-1], side="right") - 1
        )
        self.starts = unit_offsets[:-1] - words.offsets[self.owners]
        self.stops = self.starts + word_counts

        padded_starts = unit_offsets[:-1] + np.arange(len(word_counts)) * (
            shingle_size - 1
        )
        padded_hashes = np.zeros(
            len(words.hashes) + len(word_counts) * (shingle_size - 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = words.hashes
        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        self.hashes = rolling_hash(padded_hashes, shingle_size)[
            concat_ranges(padded_starts, shingle_counts)
        ]
        self.offsets = lengths_to_offsets(shingle_counts)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per unit. Units with the same shingles have the same digest."""
        sums = [
            np.add.reduceat(hashes, self.offsets[:-1])
            for hashes in (self.hashes, mixed(self.hashes))
        ]
        return np.column_stack(sums)

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return ``num_perm`` 16-bit MinHash values per unit. Two units' match rate estimates their Jaccard similarity."""
        hashes32 = (self.hashes >> 32).astype(np.uint32) | 1
        multipliers = (mixed(np.arange(1, num_perm + 1, dtype=np.uint64)) >> 32).astype(
            np.uint32
        ) | 1
        min_hashes = np.empty((num_perm, len(self.owners)), np.uint32)
        permuted = np.empty_like(hashes32)
        for multiplier, min_hash_row in zip(multipliers, min_hashes, strict=True):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted),
                self.offsets[:-1],
                out=min_hash_row,
            )
        return (mixed(min_hashes.T.astype(np.uint64)) >> 48).astype(np.uint16)
