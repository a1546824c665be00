"""SentencePiece encoding and piece-to-bytes conversion."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wattledger.llm.batches import lengths_to_offsets, text_bytes
from wattledger.llm.pair_index import TokenBatch, encode_with_word_dedup

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class SentencePieceEncoder:
    """Per-task encoder for a SentencePiece model that adds a prefix space. ``tokens`` maps ids to bytes."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        token_bytes = [
            self._spell(token_id) for token_id in range(len(self._processor))
        ]
        self.tokens = pa.array(token_bytes, pa.large_binary())
        self._spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)

    def encode(self, prefixed_texts: pa.Array) -> TokenBatch:
        """Encode texts that already include the prefix space.

        Unless the model has pieces that cross word boundaries, each distinct word is encoded once,
        together with its leading spaces. A text's trailing spaces are attached to its last word.
        """
        data, text_offsets = text_bytes(prefixed_texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = data == ord(" ")
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
            is_word_start[text_offsets] = True
            text_ends = text_offsets[text_offsets > 0]
            word_starts = np.flatnonzero(is_word_start)
            is_word_start[
                word_starts[
                    word_starts.searchsorted(text_ends[is_space[text_ends - 1]]) - 1
                ]
            ] = False
        is_word_start[text_offsets] = True
        return encode_with_word_dedup(
            data, text_offsets, is_word_start, self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> TokenBatch:
        ids_per_word = self._processor.encode(
            [word[1:] for word in words.to_numpy(zero_copy_only=False)], num_threads=1
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, ids_per_word), np.int64, len(ids_per_word))
        )
        return TokenBatch(
            np.fromiter(chain.from_iterable(ids_per_word), np.int32, offsets[-1]),
            offsets,
        )

    def _spell(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()
