"""64-bit hashes of the words and word n-grams in a batch of texts, computed on the raw bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    utf8_bytes,
)

WHITE_SPACE = string.whitespace
WHITE_SPACE_AND_PUNCTUATION = string.whitespace + string.punctuation

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """A ragged array of hashes. The sequence for text ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> "Hashes":
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Hashes":
        """Return the sorted, deduplicated hashes of each text."""
        values = self.values.copy()
        for text_hashes in np.split(values, self.offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Hashes(values, self.offsets).where(is_first[:-1])


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ids = np.flatnonzero(lengths > 8)
    if len(long_ids):
        n_extra = (lengths[long_ids] - 1) // 8
        span_ids = np.repeat(long_ids, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        chunks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_ids] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.view(np.uint64)),
            lengths_to_offsets(n_extra)[:-1],
        )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def word_hashes(texts: pa.Array, separators: str = WHITE_SPACE) -> Hashes:
    """Hash the words of each text after ASCII lowercasing. ``separators`` must be ASCII; null text has no words."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Hashes(
        _hash_spans(data, starts, ends - starts + 1), np.searchsorted(starts, offsets)
    )


def ngram_hashes(
    words: Hashes, n: int, whole_if_short: bool = False, gap: int = 0
) -> Hashes:
    """Hash every word n-gram, in order. Shorter texts yield none, or one for the whole text if ``whole_if_short``.

    ``gap`` produces skip-grams: that many words are skipped in the middle, and the rest are hashed as if adjacent.
    """
    lengths, span = words.lengths, n + gap
    counts = np.maximum(
        lengths - span + 1, np.minimum(lengths, 1) if whole_if_short else 0
    )
    # Zero-pad each text so that a short text's n-gram does not extend into the next text.
    starts = lengths_to_offsets(lengths + span - 1)
    padded = np.zeros(starts[-1] + span, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.values
    ngrams = np.zeros(starts[-1], np.uint64)
    for position in (*range(n // 2), *range(n // 2 + gap, span)):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[position : position + len(ngrams)]
    return Hashes(
        mix64(ngrams[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(counts)
    )
