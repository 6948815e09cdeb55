"""Tests for word splitting and hashing against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from junctionflow.llm.runtime import chunk_slices
from junctionflow.llm.words import Words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0é\xa0\x1c \t\n\x0b\x0c\r", max_size=30)
        | st.text("ab", max_size=40)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    words = Words.of([text.encode() for text in texts])
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_chunk_slices_cover_each_text_once():
    texts = pa.array(["a" * 6, None, "b" * 30, "", "c" * 4, "d" * 4])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 10)]
    assert len(chunks) == 3
    assert sum(chunks, []) == texts.to_pylist()
