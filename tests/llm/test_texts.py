"""Test that splitting a long text in chunks yields the same words as splitting it all at once."""

from itertools import chain
from unittest.mock import patch

from hypothesis import given
from hypothesis import strategies as st

from nestlake.llm import texts


@given(
    st.text(" \t\n\v\f\r\x1c\x85\xa0abé", max_size=40).map(str.encode),
    st.integers(1, 8),
)
def test_word_chunks_match_whitespace_split(text, chunk_bytes):
    with patch.object(texts, "_RUN_BYTES", chunk_bytes):
        assert list(chain.from_iterable(texts.iter_word_chunks(text))) == text.split()
