"""Fold assignment for cross-fitting, so that every training row gets an out-of-fold prediction.

A learner fits one model per held-out fold, plus one on all folds for scoring new rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5
NO_FOLD = -1
HELD_OUT_FOLDS = (NO_FOLD, *range(NUM_FOLDS))


def assign_fold(key: str) -> Column:
    """Assign a fold by hashing ``key``. Rows with the same key share a fold, preventing leakage between duplicates."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_FOLDS)).cast("int")


def with_fold(df: DataFrame) -> DataFrame:
    """Default a missing ``fold`` column to ``NO_FOLD``, so that unseen rows use the model trained on all folds."""
    return df if "fold" in df.columns else df.withColumn("fold", F.lit(NO_FOLD))
