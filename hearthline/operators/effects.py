"""Ridge regression on categorical features: the label is modelled as its mean plus one effect per feature value.

A single aggregation builds the normal equations for all folds, whereas an iterative learner would need many
passes over the data per fold. Their size depends on feature cardinality rather than row count, and they are
summed as integers, so the model does not depend on how the data is partitioned.
"""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.folds import HELD_OUT_FOLDS, with_fold
from hearthline.operators.joins import prepare_lookup
from hearthline.operators.rows import with_computed_columns

MEAN_TERM = "mean"

_LABEL_UNITS = 10_000
# Sample weight of a trusted label. Untrusted labels have weight 1.
_TRUSTED_WEIGHT = 100
_SOLVER_TOLERANCE = 1e-9


def _feature_terms(features: Mapping[str, Column]) -> dict[str, Column]:
    """Build a term string such as 'beds=2' for each feature. Null is treated as its own category."""
    return {
        f"_{name}": F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    }


def _solve_conjugate_gradient(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    off_diagonal: np.ndarray,
    diagonal: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric system by Jacobi-preconditioned conjugate gradient, given its diagonal and one triangle."""
    size = len(diagonal)
    solution = np.zeros(size)
    residual = rhs
    direction = np.zeros(size)
    last_error = 1.0
    while (error := residual @ (residual / diagonal)) > _SOLVER_TOLERANCE**2 * (
        rhs @ (rhs / diagonal)
    ):
        direction = residual / diagonal + error / last_error * direction
        last_error = error
        matvec = diagonal * direction
        matvec += np.bincount(row_idx, off_diagonal * direction[col_idx], size)
        matvec += np.bincount(col_idx, off_diagonal * direction[row_idx], size)
        step = error / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
    return solution


def _fit_term_effects(sums: pd.DataFrame, shrinkage: float) -> dict[str, float]:
    """Fit each term's effect from the weight and label sums of all co-occurring term pairs."""
    sums = sums.groupby(["first", "second"], as_index=False)[["weight", "label"]].sum()
    codes, terms = pd.factorize(pd.concat([sums["first"], sums["second"]]))
    row_idx, col_idx = codes.reshape(2, -1)
    weight = sums["weight"].to_numpy(float)
    label = sums["label"].to_numpy(float) / _LABEL_UNITS
    is_diag = row_idx == col_idx
    term_weight, term_label = (
        np.bincount(row_idx[is_diag], values[is_diag], len(terms))
        for values in (weight, label)
    )
    mean = term_label.sum() / term_weight.sum()
    diagonal = term_weight + shrinkage * _TRUSTED_WEIGHT
    effects = _solve_conjugate_gradient(
        row_idx[~is_diag],
        col_idx[~is_diag],
        weight[~is_diag],
        diagonal,
        term_label - mean * term_weight,
    )
    return {MEAN_TERM: mean, **dict(zip(terms, effects))}


def fit_effects(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    shrinkage: float,
    trusted: Column | None = None,
) -> DataFrame:
    """Fit one model per held-out ``fold`` and return all effects as one small DataFrame.

    Features must have bounded cardinality. ``shrinkage`` regularises each effect towards zero, equivalent to
    adding that many rows with the mean label. Rows with a null label are ignored.
    """
    terms = _feature_terms(features)
    weight = F.when(
        F.lit(True) if trusted is None else trusted, _TRUSTED_WEIGHT
    ).otherwise(1)
    weighted_label = F.rint(label * _LABEL_UNITS).cast("bigint") * weight
    examples = with_computed_columns(
        df.where(label.isNotNull()), _weight=weight, _label=weighted_label, **terms
    )
    pairs = [
        F.struct(F.col(first).alias("first"), F.col(second).alias("second"))
        for first, second in combinations_with_replacement(terms, 2)
    ]
    sums = (
        examples.select("fold", "_weight", "_label", F.inline(F.array(*pairs)))
        .groupBy("fold", "first", "second")
        .agg(F.sum("_weight").alias("weight"), F.sum("_label").alias("label"))
        .toArrow()
        .to_pandas()
    )
    effects = [
        {"fold": fold, "term": term, "effect": effect}
        for fold in HELD_OUT_FOLDS
        if not (training_sums := sums[sums["fold"] != fold]).empty
        for term, effect in _fit_term_effects(training_sums, shrinkage).items()
    ]
    schema = pa.schema(
        {"fold": pa.int32(), "term": pa.string(), "effect": pa.float64()}
    )
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(effects, schema))


def with_prediction(
    df: DataFrame, features: Mapping[str, Column], effects: DataFrame, output_col: str
) -> DataFrame:
    """Add the prediction from the model for each row's ``fold``, or null if there is none. Unseen values add 0."""
    terms = {"_mean": F.lit(MEAN_TERM), **_feature_terms(features)}
    joined = with_computed_columns(with_fold(df), **terms)
    model = prepare_lookup(effects, effects.count())
    for term in terms:
        joined = joined.join(
            model.toDF("fold", term, f"{term}_effect"), ["fold", term], "left"
        )
    total_effect = sum(
        F.coalesce(f"_{feature}_effect", F.lit(0.0)) for feature in features
    )
    return joined.select(
        *df.columns, (F.col("_mean_effect") + total_effect).alias(output_col)
    )
