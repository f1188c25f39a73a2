import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.words import iter_chunks, hash_words
from tests.llm.corpus import tokenize_words

TEXTS = st.lists(
    st.text("aAb é\t\n\x0b\x00 ", max_size=90) | st.text("aA", min_size=30)
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in tokenize_words(text)]
    assert actual.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert actual.sizes.tolist() == [len(word.encode()) for word in words]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(np.unique(actual.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 200))
def test_chunks_cover_each_text_exactly_once(texts, chunk_size):
    chunks = [
        texts[span] for span in iter_chunks(pa.array(texts, pa.string()), chunk_size)
    ]
    assert all(chunks) and sum(chunks, []) == texts
