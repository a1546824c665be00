"""Vectorized detection of the offsets where matches of the byte-level split pattern start.

The pattern groups characters of the same class, attaches a leading space to the following word, and
splits off English contractions. Each rule depends only on adjacent characters, so it can be
evaluated as an array comparison over many texts at once.
"""

from __future__ import annotations

import sys

import numpy as np

from wattledger.llm.splitting import build_splitters

_UNSEEN, _LETTER, _NUMBER, _MARK, _BLANK = range(5)
_SAMPLE_CHARS = {_LETTER: "a", _NUMBER: "1", _MARK: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordBoundaries:
    """Per-task word boundary detector. Each character is classified with the pattern once and then cached."""

    def __init__(self) -> None:
        self._kind_of = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def __call__(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word starts over the byte offsets of the UTF-8 ``data``, including the end offset.

        ``text_offsets`` are the boundaries between texts, including 0 and the end. No rule applies across them.
        """
        is_first_byte = np.append(data & 0xC0 != 0x80, True)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[text_offsets] = True
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_start[is_first_byte] = self._begins(code_points, is_start[is_first_byte])
        return is_start

    def _begins(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._kinds(code_points)
        is_last_blank = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_boundary[1:-1]
        )
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
            is_last_blank & (code_points[:-1] == ord(" "))
        )
        is_start[:-2] |= is_last_blank

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        return is_start

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kind_of[code_points]
        uncached = [
            chr(point)
            for point in np.flatnonzero(
                np.bincount(code_points[classes == _UNSEEN])
            ).tolist()
        ]
        if not uncached:
            return classes
        for char, split in zip(uncached, build_splitters(uncached), strict=True):
            matching = (
                char_class
                for char_class, sample in _SAMPLE_CHARS.items()
                if len(split(sample + char)) == 1
            )
            self._kind_of[ord(char)] = next(matching, _BLANK)
        return self._kind_of[code_points]
