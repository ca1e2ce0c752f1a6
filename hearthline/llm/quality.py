"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression gives each text a log likelihood ratio of good versus bad. Document probabilities are aggregated
by path and by host to estimate site quality. Path rates are shrunk toward the host rate, and host rates toward the
corpus rate, using beta priors whose strength is estimated from the between-site variance, so sites with few documents
stay close to their prior. A document's score is the posterior from its likelihood ratio and its path's rate.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.arrays import (
    slice_by_bytes,
    list_array,
    rebatch_by_text_bytes,
    utf8_bytes,
)
from hearthline.llm.documents import document_key
from hearthline.llm.words import ngram_hashes, word_hashes
from hearthline.operators.joins import join_groups
from hearthline.session import limit_arrow_batch_size
from hearthline.sources.folders import materialize

_N_FEATURES = 256 + 6
_NEWTON_STEPS = 50
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = 2.0, 1e6
_MIN_RATE = 1e-4


class TextModel(NamedTuple):
    """Text quality model with log odds ``features @ weights + bias``, which include the base rate ``prior_logit``."""

    weights: np.ndarray
    bias: float
    prior_logit: float


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute square-root byte frequencies, length, mean word length and n-gram repetition over each full text."""
    data, offsets = utf8_bytes(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    words = word_hashes(texts)
    n_words = np.maximum(words.lengths, 1)
    sequences = words, ngram_hashes(words, 2), ngram_hashes(words, 4)
    repetition_features = [
        np.sqrt((ngrams.lengths - ngrams.distinct().lengths) / n_words)
        for ngrams in sequences
    ]
    length_features = np.log(n_words), 1 / np.sqrt(n_words), np.log(n_bytes / n_words)
    return np.column_stack(
        (np.sqrt(histograms / n_bytes[:, None]), *length_features, *repetition_features)
    )


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, 1 << 18):
        features = _extract_features(batch["text"]).astype(np.float32).ravel()
        feature_vectors = list_array(features, _N_FEATURES * np.arange(len(batch) + 1))
        yield batch.drop_columns("text").append_column("features", feature_vectors)


def _fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> TextModel:
    prior_logit = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate + prior_logit
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + ridge * candidate @ candidate / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh((design @ weights + prior_logit) / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    coefficients = weights[:-1] / scale
    return TextModel(
        coefficients, prior_logit + weights[-1] - mean @ coefficients, prior_logit
    )


def fit_text_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, ridge: float = 10.0
) -> TextModel:
    """Fit the text model on up to ``max_rows`` documents that have a ``quality`` of 0 or 1 in ``labels``.

    Labels with a null id or value and documents without words are ignored. Multiple labels for an id are resolved by
    majority vote, and ties are dropped. If an id has multiple texts, the first in sort order is used. With no training
    data, the model is neutral and gives every text a logit of 0.
    """
    votes = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    valid_labels = votes.where("vote <> 0.5").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    texts = (
        labelled.where(F.col("text").rlike(r"\S"))
        .groupBy("doc_id", "vote")
        .agg(F.min("text").alias("text"))
    )
    sample = texts.select(
        "text", (F.col("vote") > 0.5).alias("label"), document_key().alias("key")
    )
    table = sample.mapInArrow(
        _feature_batches, "label boolean, key long, features array<float>"
    ).toArrow()
    if not len(table):
        return TextModel(np.zeros(_N_FEATURES), 0.0, 0.0)
    table = table.sort_by("key")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return _fit_logistic(
        features.astype(float), table["label"].to_numpy().astype(float), ridge
    )


def _text_logit(model: TextModel) -> Column:
    """Return the log odds that a text is good, or null if it has no words."""

    @F.arrow_udf("double")
    def logit(texts: pa.Array) -> pa.Array:
        sums = [
            (_extract_features(texts[rows]) * model.weights).sum(axis=1)
            for rows in slice_by_bytes(texts, 1 << 18)
        ]
        return pa.array(np.concatenate(sums) + model.bias)

    return F.when(F.col("text").rlike(r"\S"), logit("text"))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _estimate_prior_strength(groups: DataFrame, rate: Column) -> float:
    """Estimate the pseudo-count of the prior ``rate`` from each group's ``n`` and ``good`` by the method of moments.

    The expected squared deviation of a group's ``good`` count is ``n r (1 - r) (1 + (n - 1) / (strength + 1))``.
    """
    n, variance = F.col("n"), rate * (1 - rate)
    excess_variance = F.sum((F.col("good") - n * rate) ** 2 / n - variance)
    correlation = (
        groups.where(n > 1)
        .agg(F.try_divide(excess_variance, F.sum((n - 1) * variance)))
        .first()[0]
        or 0.0
    )
    strength = 1 / correlation - 1 if correlation > 0 else math.inf
    # Round for reproducibility: the last digits of a floating-point sum depend on summation order.
    return float(f"{np.clip(strength, *_PRIOR_STRENGTH_RANGE):.6g}")


def _smoothed_rate(n_good: Column, n: Column, prior: Column, strength: float) -> Column:
    return (n_good + strength * prior) / (n + strength)


def pool_evidence(evidence: DataFrame, prior_logit: float) -> DataFrame:
    """Add the ``host_quality`` and ``path_quality`` rates and the posterior ``score`` to rows with a ``logit``.

    Rows are grouped by ``host`` and ``path`` and identified by ``key``. Priors are leave-one-out to avoid double
    counting: a path uses its host's other paths, and a row uses its path's other rows. A null path forms its own
    group, rows with a null host get the corpus rate, and null logits are excluded from the rates and score 0.
    """
    site_key = F.xxhash64("host", F.col("path").isNull(), "path")
    df = evidence.withColumns(
        {
            "site": F.when(F.col("host").isNotNull(), site_key),
            "own": _sigmoid(F.col("logit")),
        }
    )
    df = materialize(df.fillna({"site": 0}))
    aggs = (
        F.count("*").alias("rows"),
        F.count("own").alias("n"),
        F.sum(F.col("own").cast("decimal(20,9)")).alias("sum"),
    )
    paths = materialize(df.groupBy("site", "host").agg(*aggs))
    corpus_rate = F.lit(
        paths.agg(F.try_divide(F.sum("sum").cast("double"), F.sum("n"))).first()[0]
        or 0.0
    )
    n_good = F.coalesce(F.col("sum").cast("double"), F.lit(0.0))

    hosts = paths.where(F.col("host").isNotNull()).groupBy("host")
    hosts = hosts.agg(
        F.count("*").alias("paths"), F.sum("n").alias("n"), F.sum("sum").alias("sum")
    )
    host_strength = _estimate_prior_strength(
        hosts.withColumn("good", n_good), corpus_rate
    )
    hosts = hosts.select(
        "host", "paths", F.col("n").alias("host_n"), n_good.alias("host_good")
    )
    path_prior = _smoothed_rate(
        F.col("host_good") - F.col("good"),
        F.col("host_n") - F.col("n"),
        corpus_rate,
        host_strength,
    )
    paths = join_groups(
        paths.withColumn("good", n_good), hosts, ["host"], "paths", "site", "left"
    )
    paths = paths.withColumn("prior", path_prior)
    path_strength = _estimate_prior_strength(
        paths.where(F.col("host").isNotNull()), F.col("prior")
    )

    host_quality = _smoothed_rate(
        F.col("host_good"), F.col("host_n"), corpus_rate, host_strength
    ).alias("host_quality")
    df = join_groups(
        df,
        paths.select("site", "rows", "n", "good", "prior", host_quality),
        ["site"],
        "rows",
        "key",
    )
    doc_prob = F.coalesce("own", F.lit(0.0))
    doc_count = F.col("own").isNotNull().cast("int")
    path_rate = F.coalesce(
        _smoothed_rate(
            F.col("good") - doc_prob,
            F.col("n") - doc_count,
            F.col("prior"),
            path_strength,
        ),
        corpus_rate,
    )
    clipped_rate = F.least(
        F.greatest(path_rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE)
    )
    score = F.coalesce(
        _sigmoid(
            F.col("logit") - prior_logit + F.log(clipped_rate / (1 - clipped_rate))
        ),
        F.lit(0.0),
    )
    rate_cols = F.coalesce("host_quality", corpus_rate).alias(
        "host_quality"
    ), path_rate.alias("path_quality")
    return df.select(*evidence.columns, *rate_cols, score.alias("score"))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host and the first directory of its path. Both are null if the URL is invalid."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, probability of being good (``score``) and ``keep`` flag (``score >= min_score``).

    ``text_score`` is the probability from the text alone. See ``pool_evidence`` for ``host_quality``, ``path_quality``
    and the handling of null hosts and paths. Null or blank texts score 0. Each input row produces one output row and
    counts once toward its site. For web pages, use ``parse_host_and_path`` to get ``host`` and ``path``.
    """
    limit_arrow_batch_size(docs)
    site_cols = host.cast("string").alias("host"), path.cast("string").alias("path")
    evidence = docs.select(
        "doc_id",
        document_key().alias("key"),
        *site_cols,
        _text_logit(model).alias("logit"),
    )
    return pool_evidence(evidence, model.prior_logit).select(
        "doc_id",
        (F.col("score") >= min_score).alias("keep"),
        "score",
        F.coalesce(_sigmoid(F.col("logit")), F.lit(0.0)).alias("text_score"),
        "host_quality",
        "path_quality",
    )
