"""Test word hashes against plain Python tokenization."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from wattledger.llm.words import HashedWords


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \n\t", max_size=60), min_size=1, max_size=8))
@example(["", " \n"])
@example([" ".join("a" * length + suffix for length in range(34) for suffix in "ab")])
@example(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa", "x" * 5000, "X" * 5000])
def test_hashes_are_equal_iff_words_are_equal_ignoring_case(texts):
    words = HashedWords(pa.array(texts))
    tokenized_texts = [text.lower().split() for text in texts]
    tokens = [word for text in tokenized_texts for word in text]
    hashes = words.hashes.tolist()
    assert words.offsets.tolist() == [0, *accumulate(map(len, tokenized_texts))]
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
