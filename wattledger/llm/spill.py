"""Count id pairs across a corpus using sorted, compressed runs, then aggregate the counts per document.

A *spill* is a batch of a few megabytes of documents. Its (pair, document, frequency) records are sorted
and partitioned into runs by their *radix*, the low bits of the pair's major id. Each run has two zstd
frames: a ``tally`` with the counts of its distinct pairs, and ``postings`` listing the documents they occur in.

Tallies with the same radix are combined by a multi-pass, heap-based k-way merge, ``fan_in`` at a time.
They are sorted by major id first, so the final merge sees each id's pairs consecutively and flags the
most frequent. The runs are then streamed against these totals to compute each document's contribution.

A tally stores each pair once, so its size is bounded by the vocabularies, and a task processes ``fan_in``
runs regardless of how often a pair or id occurs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64

from wattledger.session import written

# Records are packed into 64-bit integers. High to low bits: major id radix, rest of the major id, minor id, document.
ID_BITS = 20
DOCUMENT_BITS = 23

_ID_MASK = 2**ID_BITS - 1

# A tally entry is (pair, occurrence count, document count).
# In the totals, the last field instead flags whether the pair has the highest count for its major id, ties included.
_Entry = tuple[int, int, int]
_ENTRY_BYTES = 24
_ENTRY_BATCH_SIZE = 4096

_RUNS_SCHEMA = pa.schema(
    {"radix": pa.int32(), "tally": pa.binary(), "postings": pa.binary()}
)


def build_sorted_runs(
    major_ids: np.ndarray,
    minor_ids: np.ndarray,
    doc_indices: np.ndarray,
    radix_bits: int,
) -> pa.RecordBatch:
    """Build the sorted runs of one spill from the ids and document index of each pair occurrence."""
    high_bits = ID_BITS - radix_bits
    records = (
        (major_ids & (2**radix_bits - 1)) << high_bits | major_ids >> radix_bits
    ).astype(np.int64)
    for bits, field in ((ID_BITS, minor_ids), (DOCUMENT_BITS, doc_indices)):
        records <<= bits
        records |= field
    records.sort()
    boundaries = _group_boundaries(records)
    records = records[boundaries[:-1]]
    frequencies = np.diff(boundaries)
    postings = np.stack([records & (2**DOCUMENT_BITS - 1), frequencies]).astype("<i4")

    boundaries = _group_boundaries(records >> DOCUMENT_BITS)
    rotated_pairs = records[boundaries[:-1]] >> DOCUMENT_BITS
    radix = rotated_pairs >> (ID_BITS + high_bits)
    pairs = (
        ((rotated_pairs >> ID_BITS << radix_bits) & _ID_MASK | radix) << ID_BITS
    ) | rotated_pairs & _ID_MASK
    tally = np.column_stack(
        [pairs, np.add.reduceat(frequencies, boundaries[:-1]), np.diff(boundaries)]
    ).astype("<i8")
    runs = [
        {
            "radix": radix[start],
            "tally": zstandard.compress(tally[start:stop].tobytes()),
            "postings": _pack_postings(
                postings[:, boundaries[start] : boundaries[stop]]
            ),
        }
        for start, stop in pairwise(_group_boundaries(radix).tolist())
    ]
    return pa.RecordBatch.from_pylist(runs, _RUNS_SCHEMA)


class PairCounts:
    """Corpus-wide pair counts from a materialized table of ``build_sorted_runs`` output with a ``spill`` column."""

    def __init__(self, runs: DataFrame, fan_in: int) -> None:
        self._runs = runs
        max_runs_per_radix = (
            runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 1
        )
        self._bundles = num_bundles = math.ceil(max_runs_per_radix / fan_in)

        tallies = runs.select("radix", self._bundle(), "tally")
        while num_bundles > 1:
            merged = tallies.groupBy("radix", "bundle").applyInArrow(
                _merge_bundle, tallies.schema
            )
            tallies = merged.withColumn("bundle", expr(f"bundle div {fan_in}"))
            num_bundles = math.ceil(num_bundles / fan_in)
        self._totals = written(
            tallies.groupBy("radix").applyInArrow(
                _merge_radix, "radix int, totals binary"
            )
        )

    def pairs(self) -> DataFrame:
        """Return each pair's ``major`` and ``minor`` id, ``count``, and ``is_best`` (highest count for its major id)."""
        return self._totals.mapInArrow(
            _decode_pair_counts, "major long, minor long, count long, is_best boolean"
        )

    def by_document(self) -> DataFrame:
        """Sum the pair counts (``count_sum``) and count the ``is_best`` pairs (``n_best``) per ``spill`` and ``document``."""
        replicated_totals = self._totals.withColumn(
            "bundle", explode(expr(f"sequence(0L, {self._bundles - 1}L)"))
        )
        grouped_runs = self._runs.select(
            "spill", "radix", self._bundle(), "tally", "postings"
        ).groupBy("radix", "bundle")
        contributions = grouped_runs.cogroup(
            replicated_totals.groupBy("radix", "bundle")
        ).applyInArrow(
            _compute_document_contributions,
            "spill long, document long, n_best long, count_sum long",
        )
        return contributions.groupBy("spill", "document").agg(
            *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
        )

    def _bundle(self) -> Column:
        return pmod(xxhash64("spill"), lit(self._bundles)).alias("bundle")


def _group_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of equal values, followed by the end index of the last group."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _pack_postings(postings: np.ndarray) -> bytes:
    """Delta-encode and compress postings. Deltas and frequencies are small, so they are stored as byte planes."""
    values = np.column_stack([np.diff(postings[0], prepend=0), postings[1]]).astype(
        "<i4"
    )
    return zstandard.compress(values.view(np.uint8).T.tobytes(), 1)


def _unpack_postings(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(8, -1)
    deltas, frequencies = np.ascontiguousarray(byte_planes.T).view("<i4").T
    return np.cumsum(deltas, dtype=np.int64), frequencies


def _iter_entry_blocks(frame: bytes) -> Iterator[np.ndarray]:
    """Decompress a tally incrementally, yielding its entries in blocks."""
    with zstandard.ZstdDecompressor().stream_reader(frame) as reader:
        while block := reader.read(_ENTRY_BATCH_SIZE * _ENTRY_BYTES):
            yield np.frombuffer(block, "<i8").reshape(-1, 3)


def _iter_entries(frame: bytes) -> Iterator[_Entry]:
    for block in _iter_entry_blocks(frame):
        yield from zip(*block.T.tolist(), strict=True)


def _compress_entries(entries: Iterable[_Entry]) -> pa.Array:
    compressor = zstandard.ZstdCompressor().compressobj()
    chunks = [
        compressor.compress(np.array(block, "<i8").tobytes())
        for block in batched(entries, _ENTRY_BATCH_SIZE)
    ]
    return pa.array([b"".join([*chunks, compressor.flush()])])


def _merged(tallies: pa.Table) -> Iterator[_Entry]:
    """Run a k-way merge of sorted tallies, summing the counts for each pair."""
    for pair, entries in groupby(
        heapq.merge(*map(_iter_entries, tallies["tally"].to_pylist())), itemgetter(0)
    ):
        _, counts, doc_counts = zip(*entries, strict=True)
        yield pair, sum(counts), sum(doc_counts)


def _with_group_max(entries: Iterable[_Entry]) -> Iterator[_Entry]:
    for _, group in groupby(entries, lambda entry: entry[0] >> ID_BITS):
        group_entries = list(group)
        max_count = max(count for _, count, _ in group_entries)
        yield from (
            (pair, count, count == max_count) for pair, count, _ in group_entries
        )


def _merge_bundle(tallies: pa.Table) -> pa.Table:
    return tallies.select(["radix", "bundle"])[:1].append_column(
        "tally", _compress_entries(_merged(tallies))
    )


def _merge_radix(tallies: pa.Table) -> pa.Table:
    return tallies.select(["radix"])[:1].append_column(
        "totals", _compress_entries(_with_group_max(_merged(tallies)))
    )


def _decode_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch["totals"]):
        for pair, count, is_best in (
            block.T for block in _iter_entry_blocks(frame.as_py())
        ):
            ids = {"major": pair >> ID_BITS, "minor": pair & _ID_MASK}
            yield pa.record_batch(ids | {"count": count, "is_best": is_best > 0})


def _compute_document_contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Compute per-document partial sums for one radix and bundle of spills, decompressing one run at a time."""
    all_pairs, counts, is_best = np.concatenate(
        list(_iter_entry_blocks(totals["totals"][0].as_py()))
    ).T.copy()
    contributions = [np.empty((4, 0), np.int64)]
    for spill, tally, postings in zip(
        runs["spill"], runs["tally"], runs["postings"], strict=True
    ):
        pairs, _, doc_counts = np.concatenate(list(_iter_entry_blocks(tally.as_py()))).T
        doc_indices, frequencies = _unpack_postings(postings.as_py())
        pair_indices = np.repeat(all_pairs.searchsorted(pairs), doc_counts)
        contribution = np.zeros((4, doc_indices.max() + 1), np.int64)
        contribution[0], contribution[1] = spill.as_py(), np.arange(
            contribution.shape[1]
        )
        np.add.at(contribution[2], doc_indices, frequencies * is_best[pair_indices])
        np.add.at(contribution[3], doc_indices, frequencies * counts[pair_indices])
        contributions.append(contribution[:, contribution[3] != 0])
    return pa.table(
        list(np.concatenate(contributions, axis=1)),
        ["spill", "document", "n_best", "count_sum"],
    )
