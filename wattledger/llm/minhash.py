"""MinHash signatures for documents or paragraphs, and LSH banding to group near-duplicate candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    collect_list,
    explode,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    substring,
    xxhash64,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.batches import (
    to_binary_array,
    to_list_array,
    limit_arrow_batch_size,
    split_batches,
)
from wattledger.llm.expressions import let
from wattledger.llm.rows import ROW_KEY, filter_duplicate_keys, prefilter_for_join
from wattledger.llm.tiles import Tile
from wattledger.llm.words import Shingles
from wattledger.session import written

_VALUE_BYTES = 2

# Number of shingles that count as one row when sizing a tile.
_SHINGLES_PER_ROW = 2048


class Banding(NamedTuple):
    """LSH parameters: a signature is split into ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int


def tune_banding(threshold: float, max_miss_rate: float, max_values: int) -> Banding:
    """Return the most selective banding whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
    if 0 < threshold <= 1 and 0 < max_miss_rate < 1:
        for rows in range(max_values, 0, -1):
            collision_prob = min(threshold**rows, 1 - max_miss_rate)
            if (1 - collision_prob) ** (max_values // rows) <= max_miss_rate:
                return Banding(
                    math.ceil(math.log(max_miss_rate) / math.log1p(-collision_prob)),
                    rows,
                )
    raise ConfigurationError(
        f"{max_values} MinHash values cannot find pairs at {threshold} but for a share of {max_miss_rate}"
    )


def compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding, by_line: bool
) -> DataFrame:
    """Compute MinHash signatures, returning one row per text or line.

    ``text`` is replaced by the word offsets ``start`` and ``stop``, a ``digest`` and a ``signature``.
    A text with no words yields one row in which these four columns are null.
    """
    limit_arrow_batch_size(texts.sparkSession)
    passthrough_schema = texts.drop("text").schema

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = Shingles(batch["text"], shingle_words, by_line)
            fields = {
                "start": shingles.starts.astype(np.int32),
                "stop": shingles.stops.astype(np.int32),
                "digest": to_binary_array(shingles.digests()),
                "signature": to_binary_array(
                    shingles.signatures(banding.bands * banding.rows)
                ),
            }
            offsets = np.searchsorted(shingles.owners, np.arange(len(batch) + 1))
            units = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
            yield batch.drop_columns("text").append_column("units", units)

    schema = f"{passthrough_schema.toDDL()}, units array<struct<start: int, stop: int, digest: binary, signature: binary>>"
    return texts.mapInArrow(sketch_batches, schema).select(
        *passthrough_schema.names, inline_outer("units")
    )


def find_candidate_groups(sets: DataFrame, banding: Banding) -> DataFrame:
    """Return ``group`` and ``node`` rows such that any two ``sets`` that collide in a band share a group.

    Buckets with the same minimum member are merged into one group, so near-duplicates share a few
    groups rather than one per band.
    """
    band_bytes = banding.rows * _VALUE_BYTES
    band_keys = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(banding.bands)
    ]
    bands_df = sets.select(
        "node",
        xxhash64("digest").alias("lot"),
        explode(array(*band_keys)).alias("band"),
    )
    return (
        filter_duplicate_keys(bands_df, "band", ["node"], group=F.min("lot"))
        .select("group", "node")
        .distinct()
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two signatures have the same value."""
    width = lit(_VALUE_BYTES)
    positions = sequence(lit(1), length(left), width)
    return size(
        F.filter(
            positions, lambda pos: substr(left, pos, width) == substr(right, pos, width)
        )
    ) / size(positions)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct shingles. ``left`` must not be empty."""
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def consensus(sets: Column) -> Column:
    """Return the shingles that occur in more than half of an array of ``sets``."""
    half = shiftright(size(sets), 1)

    def filter_majority(sorted_shingles: Column) -> Column:
        return array_distinct(
            F.filter(
                sorted_shingles,
                lambda shingle, pos: shingle == get(sorted_shingles, pos + half),
            )
        )

    return let(sort_array(flatten(sets)), filter_majority)


def with_shingles(
    sets: DataFrame, texts: DataFrame, shingle_words: int, by_line: bool
) -> DataFrame:
    """Add each set's distinct ``shingles`` and tile ``weight``, computed from the text referenced by ``holder``.

    Shingles are larger than their source text, so they are recomputed for the few sets that need them.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = Shingles(batch["text"], shingle_words, by_line)
            requested = batch["wanted"].flatten()
            unit_indices = pc.index_in(
                requested.field("digest"), to_binary_array(shingles.digests())
            )
            shingle_lists = to_list_array(
                shingles.hashes.view(np.int64), shingles.offsets
            )
            yield pa.record_batch(
                {
                    "node": requested.field("node"),
                    "shingles": shingle_lists.take(unit_indices),
                }
            ).drop_null()

    sets = written(sets)
    keyed_sets = sets.withColumnRenamed("holder", "row_hash")
    requested_df = keyed_sets.groupBy("row_hash").agg(
        collect_list(struct("node", "digest")).alias("wanted")
    )
    source_texts = (
        prefilter_for_join(texts, keyed_sets, "row_hash")
        .join(requested_df.hint("shuffle_hash"), "row_hash")
        .dropDuplicates(ROW_KEY)
    )
    shingles_df = source_texts.select("text", "wanted").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )
    distinct_df = shingles_df.withColumn("shingles", array_distinct("shingles"))
    return sets.join(distinct_df, "node").withColumn(
        "weight", ceil(size("shingles") / _SHINGLES_PER_ROW)
    )


def exact_jaccard(tile: Tile, pair_mask: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity of ``shingles`` for the tile's pairs selected by ``pair_mask``, and 0 elsewhere.

    Intersection sizes are computed as a product of incidence matrices over the shingles that occur more than once.
    """
    shingle_lists = tile.rows["shingles"]
    row_mask = np.zeros(len(tile.rows), bool)
    row_mask[tile.left] |= pair_mask.any(1)
    row_mask[tile.right] |= pair_mask.any(0)
    sizes = shingle_lists.value_lengths().to_numpy()
    values = shingle_lists.flatten().to_numpy()[np.repeat(row_mask, sizes)]
    order = np.argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] = np.diff(values[order]) == 0
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = np.repeat(np.flatnonzero(row_mask), sizes[row_mask])[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros(pair_mask.shape)
    chunk_size = 2048
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[tile.left] @ incidence[tile.right].T
    return (
        pair_mask
        * overlaps
        / (sizes[tile.left, None] + sizes[None, tile.right] - overlaps)
    )
