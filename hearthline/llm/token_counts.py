"""Count tokens by batch encoding in an Arrow UDF. Only the counts are returned to the JVM, and there is no shuffle.

Texts are split at boundaries that no token crosses, so a text's count is the sum over its segments. This keeps very
long texts from exhausting worker memory, and each distinct segment is encoded only once per batch.
"""

import json
import os
import unicodedata
from collections.abc import Callable, Iterator, Sized
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import null_to_empty
from hearthline.llm.arrays import slice_by_bytes, lengths_to_offsets, utf8_bytes

_BATCH_BYTES = 16 << 20
_ENCODER_CALL_BYTES = 64 << 10

# SentencePiece's whitespace marker, and the Unicode replacement character, which some tokenizers remove.
_SPACE_MARKERS = "\u2581\ufffd"
_PROBE_WORDS = (
    "the Of don't 's 7 2024 3.14 . end. (x) -- été ΟΔΟΣ 漢字 です。 “ở” 🙂".split()
)


def _is_visible(character: str) -> bool:
    """Return True if no tokenizer treats the character as whitespace, normalises it to whitespace or removes it."""
    forms = character + unicodedata.normalize("NFKC", character)
    return not any(
        unicodedata.category(form)[0] in "CMZ" or form in _SPACE_MARKERS
        for form in forms
    )


def _are_visible(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Apply ``_is_visible`` to the characters at byte offsets ``starts``. ``data`` must be valid UTF-8."""
    lead_bytes = data[starts]
    visible = (lead_bytes > 0x20) & (lead_bytes < 0x7F)
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    widths = (
        2
        + (lead_bytes[multibyte, None] >= 0xE0)
        + (lead_bytes[multibyte, None] >= 0xF0)
    )
    encoded = data.take(starts[multibyte, None] + np.arange(4), mode="clip") * (
        np.arange(4) < widths
    )
    distinct, inverse = np.unique(encoded.view(np.uint32).ravel(), return_inverse=True)
    visible[multibyte] = np.array(
        [_is_visible(character.decode()) for character in distinct.view("S4")], bool
    )[inverse]
    return visible


class SplitBoundaries(NamedTuple):
    """Splits text wherever one of the ``separators`` occurs between two visible characters.

    The separator starts the next segment, or is ``dropped`` for tokenizers that add a prefix space to every text.
    """

    separators: bytes
    dropped: bool = False

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_separator = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            is_separator[:-1] |= data == separator
        is_separator[offsets] = is_separator[offsets - 1] = False
        splits = np.flatnonzero(is_separator)
        previous_char_starts = splits - 1
        for _ in range(3):
            previous_char_starts -= data[previous_char_starts] & 0xC0 == 0x80
        return splits[
            _are_visible(data, previous_char_starts) & _are_visible(data, splits + 1)
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all segments in order, and each text's offset into that array."""
        data, offsets = utf8_bytes(texts)
        splits = self._cuts(data, offsets)
        splits_before = np.searchsorted(splits, offsets)
        if self.dropped:
            data = np.delete(data, splits)
            splits = splits - np.arange(len(splits))
            offsets = offsets - splits_before
        bounds = np.insert(splits, splits_before, offsets)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return segments, splits_before + np.arange(len(offsets))


class Encoder(NamedTuple):
    """``encode`` tokenizes a batch of texts. ``is_wordwise`` is True if no tokenizer setting acts across spaces."""

    encode: Callable[[list[str]], list[Sized]]
    is_wordwise: bool


def _tokenizers_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words = (
        tokenizer.pre_tokenizer.pre_tokenize_str("of the")
        if tokenizer.pre_tokenizer
        else []
    )
    added_tokens = json.loads(content)["added_tokens"]
    spans_words = any(
        token["rstrip"] or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    return Encoder(
        lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False),
        len(words) > 1 and not spans_words,
    )


def _sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
    return Encoder(
        lambda texts: processor.encode(texts, num_threads=1), not spans_words
    )


_ENCODERS = {".json": _tokenizers_encoder, ".model": _sentencepiece_encoder}


def _count_batch_tokens(
    texts: pa.Array, encoder: Encoder, boundaries: SplitBoundaries
) -> np.ndarray:
    segments, offsets = boundaries.split(texts)
    encoded = segments.dictionary_encode()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    for chunk in slice_by_bytes(encoded.dictionary, _ENCODER_CALL_BYTES):
        counts[chunk] = list(
            map(
                len,
                encoder.encode(
                    encoded.dictionary[chunk].to_numpy(zero_copy_only=False).tolist()
                ),
            )
        )
    return np.diff(lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets])


def _find_safe_boundaries(encoder: Encoder) -> SplitBoundaries:
    """Return the finest split boundaries that preserve this tokenizer's counts on all pairs of probe words."""
    no_split = SplitBoundaries(b"")
    if not encoder.is_wordwise:
        return no_split
    probes = pa.array(
        [
            left + sep + right
            for left in _PROBE_WORDS
            for sep in " \n"
            for right in _PROBE_WORDS
        ]
    )
    expected = _count_batch_tokens(probes, encoder, no_split)
    choices = (
        SplitBoundaries(b" \n"),
        SplitBoundaries(b" "),
        SplitBoundaries(b" ", dropped=True),
    )
    return next(
        (
            choice
            for choice in choices
            if np.array_equal(_count_batch_tokens(probes, encoder, choice), expected)
        ),
        no_split,
    )


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add the UTF-8 byte length ``n_bytes`` and the token count ``n_tokens`` of each full ``text``.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``, and is only needed on
    the driver. No BOS or EOS tokens are added, truncation and padding are disabled, and special tokens within a
    text get the library's default handling. Null text counts as 0, and invalid UTF-8 is encoded as U+FFFD. The row
    count is unchanged, and existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _ENCODERS:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(_ENCODERS)}, unlike {path.name}."
        )
    load_encoder = _ENCODERS[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = boundaries = None
        for texts in batches:
            encoder = encoder or load_encoder(content.value)
            boundaries = boundaries or _find_safe_boundaries(encoder)
            counts = [
                _count_batch_tokens(texts[chunk], encoder, boundaries)
                for chunk in slice_by_bytes(texts, _BATCH_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    text = null_to_empty(F.col("text"))
    n_bytes = F.octet_length(text).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(F.make_valid_utf8(text))}
    )
