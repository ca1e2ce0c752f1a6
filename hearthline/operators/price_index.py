"""The repeat-sales price index of Bailey, Muth and Nourse (1963)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited


def fit_repeat_index(pairs_df: DataFrame) -> DataFrame:
    """Fit a least-squares index to observation pairs with ``week``, ``later_week`` and log price ``growth``.

    The earliest week is the base (100); weeks not connected to it by a chain of pairs get null. Spark aggregates
    to one row per pair of weeks, so the driver-side solve scales only with the date range: ten years give 520 unknowns.
    """
    totals = (
        pairs_df.groupBy("week", "later_week")
        .agg(F.count("*"), F.sum("growth"))
        .toArrow()
    )
    earlier, later, count, growth = (column.to_numpy() for column in totals.columns)
    weeks = np.union1d(earlier, later)
    pair_idx = np.searchsorted(weeks, earlier), np.searchsorted(weeks, later)
    pair_counts, growth_sums = np.zeros((2, len(weeks), len(weeks)))
    pair_counts[pair_idx], growth_sums[pair_idx] = count, growth
    pair_counts += pair_counts.T

    is_connected = _reachable_from_first(pair_counts > 0)
    unknown_idx = np.flatnonzero(is_connected)[1:]
    laplacian = np.diag(pair_counts.sum(axis=0)) - pair_counts
    net_growth = growth_sums.sum(axis=0) - growth_sums.sum(axis=1)
    log_index = np.zeros(len(weeks))
    log_index[unknown_idx] = np.linalg.solve(
        laplacian[np.ix_(unknown_idx, unknown_idx)], net_growth[unknown_idx]
    )
    output_cols = {
        "week": pa.array(weeks, pa.date32()),
        "pairs": pair_counts.sum(axis=0).astype(np.int64),
        "price_index": pa.array(100 * np.exp(log_index), mask=~is_connected),
    }
    return pairs_df.sparkSession.createDataFrame(pa.table(output_cols))
