"""Weighted source mixing using hash-threshold sampling.

Each source's target is split into full passes plus a remainder, which is filled by the documents whose hash is
below a threshold. A histogram of word counts by source and hash bucket locates the bucket containing the
threshold; only that bucket is refined, until it contains a single document. Documents are never sorted or
shuffled: histograms are partially aggregated before their shuffle, and thresholds are applied as filters. Since a
document's hash is independent of the budget, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import null_to_empty
from hearthline.llm.documents import document_key, unique_column_name
from hearthline.operators.joins import prepare_lookup
from hearthline.sources.folders import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 10


def _word_count() -> Column:
    return F.regexp_count(
        null_to_empty(F.col("text")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_key()), 64 - _HASH_BITS
    )


def _source_key() -> Column:
    """Return a non-null string key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-"))


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    columns = (
        _source_key().alias("source_key"),
        _word_count().alias("size"),
        _sampling_hash(seed).alias("hash"),
    )
    return materialize(docs.select("doc_id", "source", *columns))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = (
        F.row_number().over(Window.partitionBy("budget").orderBy("source_key")) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute the ``target`` per source and budget: its weight times a shared level, limited by the source's cap.

    This is water-filling: sources saturate in order of cap / weight. Each position in that order gives a candidate
    level at which earlier sources are saturated and the rest share the remaining budget. The highest is the solution.
    """
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    sources = sources.withColumn("weight", _source_weight(weights))
    cap = F.col("source_size") * max_passes
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_key"
    )
    saturated_size = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum("weight").over(budget_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    level = F.try_divide(
        F.col("budget") * F.sum("source_size").over(budget_window) - saturated_size,
        remaining_weight,
    )
    source_levels = sources.withColumn(
        "level", F.when(F.col("weight") > 0, level).otherwise(0.0)
    )
    target = F.least(
        cap.cast("double"), F.max("level").over(budget_window) * F.col("weight")
    )
    targets = source_levels.select(
        "source_key", "budget", "source_size", target.alias("target")
    )
    return targets.withColumn(
        "passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )


def _boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the hash ``bucket`` where the cumulative word count reaches ``wanted``, per source and budget.

    In the result, ``wanted`` is the number of words still needed from that bucket.
    """
    histogram = candidates.groupBy(
        "source_key", "budget", "wanted", F.shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    ) - F.col("words")
    remainders = histogram.withColumn("wanted", F.col("wanted") - preceding_words)
    return remainders.where((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Build a lookup table of targets with the hash ``threshold`` below which a document gets one extra copy."""
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, budgets, max_passes)
    )
    n_targets = targets.count()
    remainders = targets.select(
        "source_key", "budget", F.expr("target - passes * source_size").alias("wanted")
    )
    candidates = doc_sizes.select("source_key", "size", "hash").join(
        prepare_lookup(remainders, n_targets), "source_key"
    )
    # Include the boundary document if that leaves the total at least as close to the target.
    threshold = (
        F.col("lowest") + (2 * F.col("wanted") >= F.col("words")).cast("long")
    ).alias("threshold")
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(_boundary_buckets(candidates, shift))
        thresholds.append(
            boundaries.where("lowest = highest").select(
                "source_key", "budget", threshold
            )
        )
        unresolved = boundaries.where("lowest < highest").select(
            "source_key", "budget", "bucket", "wanted"
        )
        if unresolved.count() == 0:
            break
        bucketed = candidates.drop("wanted").withColumn(
            "bucket", F.shiftright("hash", shift)
        )
        candidates = materialize(
            bucketed.join(
                prepare_lookup(unresolved, n_targets),
                ["source_key", "budget", "bucket"],
            )
        )
    threshold_lookup = prepare_lookup(
        reduce(DataFrame.unionByName, thresholds), n_targets
    )
    return prepare_lookup(
        targets.join(threshold_lookup, ["source_key", "budget"], "left").fillna(
            {"threshold": 0}
        ),
        n_targets,
    )


def mix_decisions(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix for each budget.

    A document's ``size`` is its word count (0 for null text), and a budget is a multiple of the total corpus size.
    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence cycled over the
    sources in code point order. Null counts as a source and sorts last. Each ``target`` is capped at ``max_passes``
    times its ``source_size``; the excess is redistributed by weight to sources with remaining capacity.

    Returns one row per input row and budget: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words
    across all copies), ``copies``, ``source`` and ``budget``. Rows with the same id and text are sampled as a group,
    and a source misses its target by at most half of one group. Results are deterministic regardless of partitioning.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    docs_with_plan = doc_sizes.join(
        _build_sampling_plan(doc_sizes, weights, budgets, max_passes), "source_key"
    )
    copies = F.col("passes") + (F.col("hash") < F.col("threshold")).cast("long")
    decision_cols = (copies * F.col("size")).alias("taken"), copies.alias("copies")
    return docs_with_plan.select(
        "doc_id", "size", "source_size", "target", *decision_cols, "source", "budget"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document copy selected by ``mix_decisions``, numbered from 1 in ``epoch``.

    An existing ``epoch`` column is replaced.
    """
    rule_col = unique_column_name(docs, "rule")
    plan = _build_sampling_plan(
        _compute_document_sizes(docs, seed), weights, [budget], max_passes
    )
    plan = plan.select(F.struct("source_key", "passes", "threshold").alias(rule_col))
    copies = F.col(rule_col)["passes"] + (
        _sampling_hash(seed) < F.col(rule_col)["threshold"]
    ).cast("long")
    epochs = F.slice(F.sequence(F.lit(1), F.lit(max_passes)), 1, copies.cast("int"))
    return (
        docs.join(plan, _source_key() == F.col(rule_col)["source_key"])
        .withColumn("epoch", F.explode(epochs))
        .drop(rule_col)
    )
