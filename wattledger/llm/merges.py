"""Direct BPE encoding of leaves and windows: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from wattledger.llm.batches import lengths_to_offsets

# Sentinel used both as the padding token id and as the rank of a pair that cannot be merged.
_NO_MERGE = 2**31 - 1


def merge_by_rank(ranks: Mapping[bytes, int], data: bytes) -> list[bytes]:
    """Split a single byte string of any length into BPE tokens."""
    size, get_rank = len(data), ranks.get
    token_stop = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(data[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = token_stop[start]
        if 0 < middle < stop and token_stop[middle] == stop:
            token_stop[start], token_stop[middle], prev_start[stop] = stop, 0, start
            if start and (rank := get_rank(data[prev_start[start] : stop])) is not None:
                heappush(heap, (rank, prev_start[start], stop))
            if (
                stop < size
                and (rank := get_rank(data[start : token_stop[stop]])) is not None
            ):
                heappush(heap, (rank, start, token_stop[stop]))
    return [data[start:stop] for start, stop in enumerate(token_stop) if stop]


class MergeTable:
    """Lookup table from token id pairs to merged ids, for vectorised encoding of many short byte strings."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        } | {_NO_MERGE << 32 | _NO_MERGE: _NO_MERGE}
        pairs = sorted(merges)
        self._pairs = np.array(pairs)
        self._merged = np.array([merges[pair] for pair in pairs], np.int32)
        self._of_byte = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), _NO_MERGE], np.int32
        )
        self._of_two_bytes = self._merge(self._of_byte[:, None], self._of_byte[None, :])

    def packed_ids(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Encode each chunk as packed 32-bit token ids. Each iteration applies one merge per unfinished chunk."""
        lengths = np.fromiter(map(len, chunks), int, len(chunks))
        columns = np.arange(lengths.max(initial=0) + 1)
        symbols = np.full((len(chunks), len(columns)), 256)
        symbols[columns < lengths[:, None]] = np.frombuffer(b"".join(chunks), np.uint8)
        ids, ranks = (
            self._of_byte[symbols],
            self._of_two_bytes[symbols, np.roll(symbols, -1, axis=1)],
        )

        result, active = np.empty_like(ids), np.arange(len(chunks))
        while len(active):
            merge_pos = ranks.argmin(1)
            can_merge = ranks[np.arange(len(merge_pos)), merge_pos] != _NO_MERGE
            result[active[~can_merge]] = ids[~can_merge]
            active, ids, ranks, merge_pos = (
                values[can_merge] for values in (active, ids, ranks, merge_pos)
            )
            rows = np.arange(len(merge_pos))
            shift_mask = columns[:-1] > merge_pos[:, None]
            ids[rows, merge_pos] = ranks[rows, merge_pos]
            for values in (ids, ranks):
                values[:, :-1] = np.where(shift_mask, values[:, 1:], values[:, :-1])
            # The last column is always padding, so index -1 can safely wrap around to it.
            for left in (merge_pos - 1, merge_pos):
                ranks[rows, left] = self._merge(ids[rows, left], ids[rows, left + 1])

        packed = result[result != _NO_MERGE].tobytes()
        sizes = (result != _NO_MERGE).sum(1) * result.itemsize
        return [
            packed[start:stop]
            for start, stop in pairwise(lengths_to_offsets(sizes).tolist())
        ]

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)
