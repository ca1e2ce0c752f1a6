"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task, so rows are pre-aggregated into a frequency
table. If that table is still large, a histogram locates the buckets containing the target ranks. Every other
bucket is collapsed to a single value, which preserves ranks and bounds the cardinality seen by ``percentile``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.session import DIRECT_QUANTILE_VALUES
from hearthline.sources.folders import materialize

# Amounts are whole pounds up to a few billion, giving tens of thousands of buckets of tens of thousands of values.
GBP_BUCKET_WIDTH = 2.0**15


class Quantile(NamedTuple):
    """The interpolated value at 0-based position ``fraction * (n - 1)`` of n sorted values. Nulls are ignored."""

    column: str
    fraction: float = 0.5


@dataclass(frozen=True)
class Tally:
    """A frequency table with row counts in ``n``. ``size`` is an upper bound on its rows per group."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Tally":
        counts_df = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("n")))
        return cls(counts_df, counts_df.count())

    def aggregate(
        self,
        keys: Sequence[str],
        measures: Mapping[str, Quantile | Column],
        bucket_width: float = GBP_BUCKET_WIDTH,
    ) -> DataFrame:
        """Aggregate by ``keys``, which must be non-null. Measures are ``Quantile`` or aggregates weighted by ``n``."""
        df = self.rows
        quantiles = [
            measure for measure in measures.values() if isinstance(measure, Quantile)
        ]
        percentile_cols = {quantile.column: quantile.column for quantile in quantiles}
        if self.size > DIRECT_QUANTILE_VALUES.get(df.sparkSession):
            for column in percentile_cols:
                bucket = F.floor(F.col(column) / bucket_width) * bucket_width
                fractions = [
                    quantile.fraction
                    for quantile in quantiles
                    if quantile.column == column
                ]
                target_buckets_df = _find_quantile_buckets(
                    self.rows.select(*keys, bucket.alias("_band"), "n"), keys, fractions
                )
                percentile_cols[column] = f"_ranked_{column}"
                collapsed = F.when(F.col("_wanted"), F.col(column)).otherwise(
                    F.col("_band")
                )
                df = df.withColumn("_band", bucket).join(
                    target_buckets_df, [*keys, "_band"], "left"
                )
                df = df.withColumn(percentile_cols[column], collapsed).drop(
                    "_band", "_wanted"
                )

        def to_agg_expr(measure: Quantile | Column) -> Column:
            if isinstance(measure, Quantile):
                return F.percentile(
                    percentile_cols[measure.column], measure.fraction, F.col("n")
                )
            return measure

        return df.groupBy(*keys).agg(
            *[to_agg_expr(measure).alias(name) for name, measure in measures.items()]
        )


def _find_quantile_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return each group's buckets that contain either value adjacent to a target quantile position."""
    histogram_df = (
        bucketed_df.where(F.col("_band").isNotNull())
        .groupBy(*keys, "_band")
        .agg(F.sum("n").alias("n"))
    )
    window = Window.partitionBy(*keys)
    ranks_df = histogram_df.withColumns(
        {
            "_end": F.sum("n").over(window.orderBy("_band")),
            "_total": F.sum("n").over(window),
        }
    )
    end = F.col("_end")
    in_range = [
        ((F.col("_total") - 1) * fraction).between(end - F.col("n") - 1, end)
        for fraction in fractions
    ]
    return ranks_df.where(F.array_contains(F.array(*in_range), True)).select(
        *keys, "_band", F.lit(True).alias("_wanted")
    )


def weighted_count_if(condition: Column) -> Column:
    """Count the rows that satisfy ``condition``, weighted by ``n``."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def weighted_sum(amount: Column) -> Column:
    """Sum an integer amount weighted by ``n`` using exact decimal arithmetic; null if there are no values."""
    return F.sum(amount.cast("decimal(12,0)") * F.col("n")).cast("double")


def mean(amount: Column) -> Column:
    return F.try_divide(weighted_sum(amount), weighted_count_if(amount.isNotNull()))
