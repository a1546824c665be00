"""Align the output of two tokenizers on the same texts, for cross-tokenizer model distillation.

Tokenizer A is a byte-level BPE vocabulary and B is a SentencePiece model. B prepends a space to each
text, so A's input gets one too. Both treat special token strings as plain text. Token boundaries
shared by A and B split a text into *groups*. A *link* is an A token and a B token whose bytes overlap,
and the *count* of an id pair is its number of links across the corpus.

Each text is tokenised once. Tasks emit its links as compressed sorted runs, which ``spill`` aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from wattledger.errors import ConfigurationError
from wattledger.llm import spill
from wattledger.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    text_slices,
)
from wattledger.llm.pair_index import (
    INDEX_BYTES,
    PairIndexEncoder,
    TokenBatch,
    Vocabulary,
)
from wattledger.llm.pieces import SentencePieceEncoder
from wattledger.session import written

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# Document rows and run rows share one table, so that both always come from the same task attempt.
_SPILL_SCHEMA = f"""spill long, document long, {", ".join(f"{name} long" for name in _COUNT_COLUMNS)}, groups string,
    radix int, tally binary, postings binary"""


class Alignment:
    """Alignment of two tokenizers over a document table. The constructor tokenises and counts eagerly.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to
    round-trip it, for example when it contains U+2581. Long texts are never split. All rows count,
    including duplicates and null ids. Other columns are ignored, and empty input gives empty results.

    Args:
        docs_df: Documents with ``doc_id`` and ``text`` columns.
        vocabulary: Tokenizer A.
        piece_model: Contents of tokenizer B's model file.
        keep: Transform applied to ``groups`` before storage. The full value is about four times the text's length.
        radix_bits: Links are counted in ``2**radix_bits`` partitions, keyed by the low bits of the B id.
        fan_in: Approximate number of runs merged per task. Like ``radix_bits``, it does not affect results.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        piece_model: bytes,
        keep: Callable[[Column], Column] = lambda groups: groups,
        radix_bits: int = 4,
        fan_in: int = 64,
    ) -> None:
        if fan_in < 2 or not 0 <= radix_bits <= spill.ID_BITS:
            raise ConfigurationError(
                f"a merge takes two runs or more, and a radix 0 to {spill.ID_BITS} bits"
            )
        if (
            max(len(vocabulary.tokens), len(SentencePieceEncoder(piece_model).tokens))
            > 2**spill.ID_BITS
        ):
            raise ConfigurationError(
                f"a tokenizer may have {2**spill.ID_BITS} ids at most"
            )
        limit_arrow_batch_size(docs_df.sparkSession)
        prefixed_text = when(
            is_valid_utf8("text") & (col("text") != ""), concat(lit(" "), "text")
        ).otherwise("")
        schema = StructType(
            [
                StructField("doc_id", docs_df.schema["doc_id"].dataType),
                *StructType.fromDDL(_SPILL_SCHEMA),
            ]
        )
        spill_df = docs_df.select("doc_id", prefixed_text.alias("text")).mapInArrow(
            partial(
                _align_partition, vocabulary._replace(added={}), piece_model, radix_bits
            ),
            schema,
        )
        self._spilled = written(spill_df.withColumn("groups", keep(col("groups"))))
        self._counts = spill.PairCounts(
            self._spilled.filter("radix IS NOT NULL"), fan_in
        )

    def documents(self) -> DataFrame:
        """Return one row of alignment statistics per document, with zero counts if it has no tokens.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``n_best``
        counts the links with the highest count for their B id, including ties, and ``count_sum`` sums
        the counts of all its links. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; see ``parse_groups``.
        """
        documents_df = self._spilled.filter("document IS NOT NULL")
        joined_df = documents_df.join(
            self._counts.by_document(), ["spill", "document"], "left"
        )
        link_stats = [
            coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum")
        ]
        return joined_df.select("doc_id", *_COUNT_COLUMNS, *link_stats, "groups")

    def pairs(self) -> DataFrame:
        """Return the id mapping table: each linked ``a_id`` and ``b_id`` with its ``count`` and ``is_best`` flag."""
        return self._counts.pairs().selectExpr(
            "int(minor) AS a_id", "int(major) AS b_id", "count", "is_best"
        )


def parse_groups(groups: Column) -> Column:
    """Parse a document's ``groups`` string into an array of structs with id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        sides = {
            "a": substring_index(group, "|", 1),
            "b": substring_index(group, "|", -1),
        }
        return struct(
            *[
                split(ids, ",").cast("array<int>").alias(name)
                for name, ids in sides.items()
            ]
        )

    return transform(array_remove(split(groups, ";"), ""), parse_group)


class _TokenizedTexts(NamedTuple):
    """One tokenizer's output: token ``ids``, token counts per text (``sizes``) and token end byte offsets (``ends``)."""

    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray


class _Aligner:
    """Aligns the texts of one task, a slice at a time."""

    def __init__(self, vocabulary: Vocabulary, piece_model: bytes) -> None:
        self._encoders = PairIndexEncoder(vocabulary), SentencePieceEncoder(piece_model)
        self._ids = max(len(encoder.tokens) for encoder in self._encoders)
        id_strings = pa.array(np.arange(self._ids)).cast(pa.string())
        delimited_ids = [
            pc.binary_join_element_wise(id_strings, delimiter, "")
            for delimiter in (",", "|", ";", "")
        ]
        self._written_ids = pa.concat_arrays(delimited_ids).cast(pa.large_binary())

    def align(
        self, texts: pa.Array, radix_bits: int
    ) -> tuple[dict[str, np.ndarray | pa.Array], pa.RecordBatch]:
        """Return the per-document output columns and the sorted runs of links."""
        a, b, text_offsets = self._tokenise(texts)
        # Between consecutive token boundaries from either tokenizer, exactly one A token overlaps one B token.
        end_flags = np.zeros(text_offsets[-1] + 1, np.uint8)
        end_flags[a.ends] = 1
        end_flags[b.ends] += 2
        a_ends_group = end_flags[a.ends] == 3
        b_ends_group = end_flags[b.ends] == 3
        n_groups = np.diff(a.ends[a_ends_group].searchsorted(text_offsets, "right"))
        n_links = a.sizes + b.sizes - n_groups
        end_flags = end_flags[end_flags > 0]

        def get_link_ids(
            tokenised: _TokenizedTexts, is_token_end: np.ndarray
        ) -> np.ndarray:
            return tokenised.ids[np.cumsum(is_token_end, dtype=np.int32) - is_token_end]

        doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_links)
        runs = spill.build_sorted_runs(
            get_link_ids(b, end_flags != 1),
            get_link_ids(a, end_flags != 2),
            doc_indices,
            radix_bits,
        )
        counts = dict(
            zip(_COUNT_COLUMNS, (a.sizes, b.sizes, n_groups, n_links), strict=True)
        )
        return (
            counts | {"groups": self._write_groups(a, b, a_ends_group, b_ends_group)},
            runs,
        )

    def _tokenise(
        self, texts: pa.Array
    ) -> tuple[_TokenizedTexts, _TokenizedTexts, np.ndarray]:
        """Return both tokenisations and the texts' byte offsets. A text that fails either round trip counts as empty."""
        encoded = [
            (encoder.encode(texts), encoder.tokens) for encoder in self._encoders
        ]
        expected_bytes = texts.cast(pa.large_binary())
        is_lossless = np.logical_and(
            *[
                np.asarray(pc.equal(batch.spelt(tokens), expected_bytes))
                for batch, tokens in encoded
            ]
        )

        def filter_lossless(batch: TokenBatch, tokens: pa.Array) -> _TokenizedTexts:
            sizes = np.diff(batch.offsets).astype(np.int64)
            ids = batch.ids[np.repeat(is_lossless, sizes)]
            return _TokenizedTexts(
                ids,
                sizes * is_lossless,
                np.cumsum(pc.binary_length(tokens).to_numpy()[ids]),
            )

        return (
            filter_lossless(*encoded[0]),
            filter_lossless(*encoded[1]),
            lengths_to_offsets(pc.binary_length(texts).to_numpy() * is_lossless),
        )

    def _write_groups(
        self,
        a: _TokenizedTexts,
        b: _TokenizedTexts,
        a_ends_group: np.ndarray,
        b_ends_group: np.ndarray,
    ) -> pa.StringArray:
        """Serialise the groups by interleaving A and B ids, each followed by its delimiter."""
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(ends_group), prepend=-1)
                for ends_group in (a_ends_group, b_ends_group)
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        lookup_indices = np.empty(len(is_a), np.int32)
        lookup_indices[is_a] = a.ids + a_ends_group * np.int32(self._ids)
        lookup_indices[~is_a] = b.ids + b_ends_group * np.int32(2 * self._ids)
        offsets = lengths_to_offsets(a.sizes + b.sizes)
        lookup_indices[offsets[1:][a.sizes > 0] - 1] += self._ids
        return (
            TokenBatch(lookup_indices, offsets)
            .spelt(self._written_ids)
            .cast(pa.string())
        )


def _align_partition(
    vocabulary: Vocabulary,
    piece_model: bytes,
    radix_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aligner = _Aligner(vocabulary, piece_model)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], INDEX_BYTES)
    )
    for spill_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        doc_columns, runs = aligner.align(chunk["text"], radix_bits)
        documents = pa.table(
            {
                "doc_id": chunk["doc_id"],
                "document": np.arange(len(chunk)),
                **doc_columns,
            }
        )
        combined = pa.concat_tables(
            [documents, pa.table(runs)], promote_options="default"
        )
        yield from combined.add_column(
            1, "spill", [np.full(len(combined), spill_id)]
        ).to_batches()
