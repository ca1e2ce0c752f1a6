"""Check that word and n-gram hashes are equal if and only if the underlying words are equal."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.arrays import slice_by_bytes
from hearthline.llm.words import ngram_hashes, word_hashes

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    "\xa0",
    " ",
    " ",
    "\n",
    "\x0b",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def reference_ngrams(text, n):
    words = (text or "").encode().lower().split()
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_map_one_to_one_to_ngrams(texts, n):
    hashes = ngram_hashes(
        word_hashes(pa.array(["sliced off", *texts], pa.string())[1:]),
        n,
        whole_if_short=True,
    )
    expected = [reference_ngrams(text, n) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert hashes.distinct().lengths.tolist() == [
        len(set(doc_ngrams)) for doc_ngrams in expected
    ]
    all_ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert (
        len(set(all_ngrams))
        == len(set(hashes.values))
        == len(set(zip(all_ngrams, hashes.values)))
    )


def test_slices_are_balanced_by_bytes_and_cover_every_row():
    texts = pa.array(["x" * 5_000, None, *["y" * 9] * 1_000, "z" * 5_000])
    slices = list(slice_by_bytes(texts, 1_000))
    assert np.concatenate(
        [np.arange(len(texts))[row_slice] for row_slice in slices]
    ).tolist() == list(range(len(texts)))
    assert slices[0] == slice(0, 1)
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 101
