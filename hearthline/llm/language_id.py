"""Language identification by string-kernel ridge regression (Ionescu, Popescu and Cahill, EMNLP 2014).

The blended-spectrum presence kernel counts the character n-grams, of all lengths up to a maximum, that two texts
share, normalised so that a text's kernel with itself is 1. Using the Nystroem approximation, each language's
one-versus-rest function is a weighted sum of the kernels with a few landmark texts. The normal equations are a sum
over the training texts, computed per partition and then aggregated. The landmarks and their coefficients reduce
to one fixed-size weight matrix, so scoring is a matrix product per batch and needs no shuffle.
"""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.arrays import slice_by_bytes, list_array
from hearthline.llm.documents import unique_column_name
from hearthline.operators.joins import prepare_lookup
from hearthline.session import limit_arrow_batch_size
from hearthline.sources.folders import materialize

UNDETERMINED = "und"

_MATRIX_ROWS = 32
_TEXTS_PER_TASK = 500
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = 12


class SpectrumFeatures(NamedTuple):
    """Kernel features: lowercase character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the hash buckets of its n-grams."""
        features = np.zeros((len(texts), 1 << self.bits), bool)
        for row, text in zip(features, texts):
            characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
            ngrams = np.ones(len(characters) + 1, np.uint32)
            for start in range(self.longest):
                ngrams = (ngrams[:-1] ^ characters[start:]) * _HASH_MULTIPLIER
                row[(ngrams >> np.uint32(32 - self.bits)).astype(np.intp)] = True
        return features


class LanguageModel(NamedTuple):
    """A fitted language classifier. ``weights`` has one row per hash bucket and one column per language."""

    spectrum: SpectrumFeatures
    languages: tuple[str, ...]
    weights: np.ndarray


def _normalised_product(features: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalised rows of the binary ``features`` by ``matrix``."""
    norms = np.sqrt([np.count_nonzero(row) for row in features])
    return features.astype(np.float32) @ matrix / norms[:, None]


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, materialized sample of at most ``max_rows`` distinct ``text`` and ``label`` pairs.

    Each label gets an equal share if it has enough rows. Sorting by the pseudorandom ``priority`` interleaves labels.
    """
    row_hash = F.xxhash64("text", "label")
    label_counts = prepare_lookup(
        labelled.groupBy("label").agg(F.approx_count_distinct(row_hash).alias("texts"))
    )
    expected_rank = (row_hash / 2.0**64 + 0.5) * F.col("texts")
    sample = labelled.join(label_counts, "label").select(
        "text", "label", expected_rank.alias("priority")
    )
    sample = materialize(
        sample.where(
            F.col("priority") <= max_rows / max(label_counts.count(), 1)
        ).distinct()
    )
    cutoff = (
        sample.select("priority")
        .orderBy("priority")
        .limit(max_rows)
        .agg(F.max("priority"))
        .first()[0]
    )
    return sample.where(F.col("priority") <= F.lit(cutoff))


def _with_excerpt(text: str) -> tuple[str, str]:
    """Return the text and an excerpt of a few consecutive words, to augment the training data with short texts."""
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    start = text_hash // _EXCERPT_WORDS % len(words)
    return text, " ".join(words[start : start + 1 + text_hash % _EXCERPT_WORDS])


def _pack_landmark_bits(texts: DataFrame, spectrum: SpectrumFeatures) -> np.ndarray:
    """Collect bit-packed features of the landmark texts and their excerpts. The size is independent of text length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                spectrum.presence(_with_excerpt(text.as_py())) for text in batch["text"]
            )
            yield pa.record_batch(
                {"bits": [np.packbits(row).tobytes() for pair in pairs for row in pair]}
            )

    packed = sorted(
        row.bits
        for row in texts.select("text").mapInArrow(pack, "bits binary").collect()
    )
    return np.array([np.frombuffer(bits, np.uint8) for bits in packed])


def presence_kernels(text_bits: np.ndarray, landmark_bits: np.ndarray) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix. Features stay bit-packed, using 1/32 of the memory of float32."""
    texts = text_bits.view(np.uint64)
    landmarks = landmark_bits.view(np.uint64)
    overlaps = np.array(
        [
            np.bitwise_count(landmarks & text).sum(axis=1, dtype=np.uint32)
            for text in texts
        ]
    )
    return overlaps / np.sqrt(
        np.outer(*(np.bitwise_count(side).sum(axis=1) for side in (texts, landmarks)))
    )


def _slot_weights(landmark_bits: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Compute per-bucket weights by multiplying the L2-normalised landmarks by their coefficients."""
    weights = np.zeros((8 * landmark_bits.shape[1], coefficients.shape[1]))
    for landmark, landmark_coefficients in zip(landmark_bits, coefficients):
        buckets = np.flatnonzero(np.unpackbits(landmark))
        weights[buckets] += landmark_coefficients / np.sqrt(len(buckets))
    return weights.astype(np.float32)


def _normal_equations(
    sample: DataFrame,
    landmark_bits: np.ndarray,
    languages: Sequence[str],
    spectrum: SpectrumFeatures,
) -> np.ndarray:
    """Compute ``K'[K Y]`` from the landmark kernels ``K`` and one-hot targets ``Y`` of the texts and excerpts."""
    shape = len(landmark_bits), len(landmark_bits) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _MATRIX_ROWS // 2):
                rows = batch.slice(start, _MATRIX_ROWS // 2).to_pylist()
                features = spectrum.presence(
                    [text for row in rows for text in _with_excerpt(row["text"])]
                )
                kernels = presence_kernels(np.packbits(features, axis=1), landmark_bits)
                targets = np.repeat(
                    [
                        [row["label"] == language for language in languages]
                        for row in rows
                    ],
                    2,
                    axis=0,
                )
                sums += kernels.T @ np.hstack((kernels, targets))
        yield pa.record_batch(
            {"sums": list_array(sums.ravel(), np.array([0, sums.size]))}
        )

    partials = sample.mapInArrow(compute_partial_sums, "sums array<double>").select(
        F.posexplode("sums").alias("cell", "value")
    )
    # Sum as decimals so that the total does not depend on aggregation order.
    totals = partials.groupBy("cell").agg(
        F.sum(F.col("value").cast("decimal(28,14)")).cast("double").alias("value")
    )
    return totals.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    landmarks: int = 256,
    ridge: float = 0.05,
    spectrum: SpectrumFeatures = SpectrumFeatures(),
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``max_rows`` distinct texts balanced across languages.

    Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
    Allow a few dozen ``landmarks`` per language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").alias("label")
    )
    sample = _balanced_sample(labelled, max_rows)
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            spectrum, (), np.zeros((1 << spectrum.bits, 0), np.float32)
        )

    landmark_bits = _pack_landmark_bits(
        sample.orderBy("priority").limit(max(landmarks // 2, 1)), spectrum
    )
    repartitioned = sample.repartition(max(max_rows // _TEXTS_PER_TASK, 1))
    gram, moments = np.hsplit(
        _normal_equations(repartitioned, landmark_bits, languages, spectrum),
        [len(landmark_bits)],
    )
    coefficients = np.linalg.lstsq(
        gram + ridge * presence_kernels(landmark_bits, landmark_bits),
        moments,
        rcond=1e-9,
    )[0]
    return LanguageModel(
        spectrum, languages, _slot_weights(landmark_bits, coefficients)
    )


def _classify(texts: Sequence[str | None], model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_rows = [
        row
        for row, text in enumerate(texts)
        if model.languages and any(map(str.isalpha, text or ""))
    ]
    for start in range(0, len(valid_rows), _MATRIX_ROWS):
        rows = valid_rows[start : start + _MATRIX_ROWS]
        outputs = _normalised_product(
            model.spectrum.presence([texts[row] for row in rows]), model.weights
        )
        labels[rows] = np.array(model.languages, object)[outputs.argmax(axis=1)]
        outputs = np.maximum(outputs, 0)
        # Round because the last digits of a single-precision product depend on the batch shape.
        scores[rows] = np.round(
            outputs.max(axis=1) / np.maximum(outputs.sum(axis=1), 1), 4
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(docs)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, 1 << 20)
        return pa.concat_arrays(
            [_classify(texts[rows].to_pylist(), model) for rows in slices]
        )

    # Mark the UDF as nondeterministic so that the optimizer does not duplicate the call in filters on its result.
    return predict.asNondeterministic()(F.make_valid_utf8("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` column only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. The row count is preserved, and existing columns with these two names
    are overwritten.
    """
    temp_column = unique_column_name(docs, "found")
    predicted = docs.withColumn(temp_column, _prediction_column(docs, model))
    return predicted.withColumns(
        {name: F.col(temp_column)[name] for name in ("lang_pred", "score")}
    ).drop(temp_column)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the documents, unchanged, that score at least ``min_score`` for one of the model's languages.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    valid_docs = docs.where(_has_letter())
    return (
        valid_docs.where(_prediction_column(docs, model)["score"] >= min_score)
        if model.languages
        else valid_docs
    )
