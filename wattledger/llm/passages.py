"""Detection of duplicate passages that start or end mid-paragraph, which paragraph-level deduplication misses.

Each fixed-size sliding window of words has one MinHash value, its anchor. Adjacent windows usually share
an anchor, so only about one row per fourteen words is shuffled. Identical windows always share one, so
there are no false negatives. Windows whose anchor occurs in two documents are then compared by a hash
of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    exists,
    explode,
    isnull,
)

from wattledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from wattledger.llm.rows import ROW_KEY, filter_duplicate_keys, prefilter_for_join
from wattledger.llm.words import HashedWords, rolling_hash, rolling_min
from wattledger.session import written


class _WordWindows:
    """All sliding windows of ``window_size`` words in ``texts``.

    For each window, ``owners`` holds the index of its text, ``starts`` its word offset within that
    text, ``places`` its word offset within the batch, and ``anchors`` its MinHash value.
    """

    def __init__(self, texts: pa.Array, window_size: int) -> None:
        self.words = HashedWords(texts)
        shingle_size = (window_size + 1) // 2
        window_counts = np.maximum(np.diff(self.words.offsets) - window_size + 1, 0)
        self.owners = np.repeat(np.arange(len(texts)), window_counts)
        self.places = concat_ranges(self.words.offsets[:-1], window_counts)
        self.starts = (self.places - self.words.offsets[self.owners]).astype(np.int32)
        min_hashes = rolling_min(
            rolling_hash(self.words.hashes, shingle_size),
            window_size - shingle_size + 1,
        )
        self.anchors = min_hashes[self.places].view(np.int64)


def find_duplicate_windows(
    texts_df: DataFrame, removed_spans_df: DataFrame, window_size: int
) -> DataFrame:
    """Return the row key, ``start`` and ``stop`` of each window that also occurs in a document with a smaller id.

    Windows have ``window_size`` words. Those fully covered by a document's spans in ``removed_spans_df``
    count as neither originals nor duplicates.
    """
    candidates_df = filter_duplicate_keys(
        written(_extract_anchors(texts_df, removed_spans_df, window_size)),
        "anchor",
        ["row_hash"],
    )
    doc_anchors_df = written(
        candidates_df.groupBy(*ROW_KEY).agg(collect_set("anchor").alias("anchors"))
    )

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            windows = _WordWindows(batch["text"], window_size)
            retained_prefix_sum = lengths_to_offsets(
                ~_span_coverage_mask(windows.words, batch["spans"])
            )
            is_candidate = np.isin(
                windows.anchors, batch["anchors"].flatten().to_numpy()
            )
            is_candidate &= (
                retained_prefix_sum[windows.places + window_size]
                > retained_prefix_sum[windows.places]
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(windows.owners[is_candidate])
                        for name in ROW_KEY
                    },
                    "start": windows.starts[is_candidate],
                    "fingerprint": rolling_hash(windows.words.hashes, window_size)[
                        windows.places[is_candidate]
                    ].view(np.int64),
                }
            )

    anchors_and_spans_df = doc_anchors_df.join(removed_spans_df, ROW_KEY, "left").hint(
        "shuffle_hash"
    )
    candidate_docs_df = (
        prefilter_for_join(texts_df, doc_anchors_df, "row_hash")
        .join(anchors_and_spans_df, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    windows_df = written(
        candidate_docs_df.mapInArrow(
            fingerprint_windows,
            "row_id long, row_hash long, start int, fingerprint long",
        )
    )
    duplicates_df = filter_duplicate_keys(
        windows_df, "fingerprint", ["row_hash", "start"], first=F.min("row_id")
    )
    return duplicates_df.filter("row_id > first").select(
        *ROW_KEY, "start", (col("start") + window_size).alias("stop")
    )


def _extract_anchors(
    texts_df: DataFrame, removed_spans_df: DataFrame, window_size: int
) -> DataFrame:
    """Return the row key and each distinct ``anchor`` of the windows that are not fully removed."""

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            windows = _WordWindows(batch["text"], window_size)
            is_run_start = (windows.starts == 0) | (
                windows.anchors != np.roll(windows.anchors, 1)
            )
            fields = {
                "anchor": windows.anchors[is_run_start],
                "start": windows.starts[is_run_start],
                "stop": windows.starts[np.roll(is_run_start, -1)] + window_size,
            }
            offsets = np.searchsorted(
                windows.owners[is_run_start], np.arange(len(batch) + 1)
            )
            runs = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
            yield batch.select(ROW_KEY).append_column("runs", runs)

    def is_retained(run: Column) -> Column:
        is_covered = exists(
            "spans",
            lambda span: (span["start"] <= run["start"])
            & (run["stop"] <= span["stop"]),
        )
        return isnull("spans") | ~is_covered

    schema = "row_id long, row_hash long, runs array<struct<anchor: long, start: int, stop: int>>"
    runs_df = texts_df.mapInArrow(compute_anchor_runs, schema).join(
        removed_spans_df.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return runs_df.select(
        *ROW_KEY,
        explode(array_distinct(F.filter("runs", is_retained)["anchor"])).alias(
            "anchor"
        ),
    )


def _span_coverage_mask(words: HashedWords, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that fall within one of their text's ``spans``."""
    starts, stops = (
        spans.flatten().field(name).to_numpy() for name in ("start", "stop")
    )
    base_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[concat_ranges(base_offsets + starts, stops - starts)] = True
    return is_covered
