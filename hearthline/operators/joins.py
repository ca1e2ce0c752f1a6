"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.session import BROADCAST_ROWS, SLICE_ROWS
from hearthline.sources.folders import materialize

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096


def prepare_lookup(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare a narrow lookup table for a join: broadcast it if small, otherwise leave it to be shuffled.

    The table is materialized and counted unless the upper bound ``max_rows`` is within the broadcast threshold.
    """
    broadcast_threshold = BROADCAST_ROWS.get(df.sparkSession)
    if max_rows is None or max_rows > broadcast_threshold:
        df = materialize(df)
        max_rows = df.count()
    return F.broadcast(df) if max_rows <= broadcast_threshold else df


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, which has few rows per key, salting hot keys to spread them across tasks.

    Each ``groups`` row must hold its key's ``df`` row count in ``size``. Materialize ``groups``, as it is read twice.
    """
    rows_per_salt = SLICE_ROWS.get(df.sparkSession)
    keys = list(keys)
    large_groups = (
        groups.where(F.col(size) > rows_per_salt)
        .groupBy(*keys)
        .agg(F.max(size).alias(size))
    )
    hot_keys = large_groups.orderBy(F.desc(size), *keys).limit(_MAX_HOT_KEYS)
    salts = F.broadcast(
        hot_keys.select(
            *keys,
            F.least(F.ceil(F.col(size) / rows_per_salt), F.lit(_MAX_SALTS)).alias(
                "_salt"
            ),
        )
    )
    salt_count = F.coalesce("_salt", F.lit(1))
    salted = df.join(salts, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), salt_count)
    )
    replicated = groups.join(salts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow per-group summary, using a broadcast join if it is small and a salted join otherwise."""
    groups = materialize(groups)
    if groups.count() <= BROADCAST_ROWS.get(df.sparkSession):
        return df.join(F.broadcast(groups), list(keys), how)
    return join_salted(df, groups, keys, size, row_id, how)
