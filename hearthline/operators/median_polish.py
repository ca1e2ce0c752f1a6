"""Tukey's median polish: additive effects of several factors, robust to outliers."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.quantiles import Quantile, Tally
from hearthline.sources.folders import materialize

_LOG_BUCKET_WIDTH = 2.0**-10


def _lookup_effect(effects: list[float], factor: str) -> Column:
    """Look up the effect of the row's level. The list enters the plan as one JSON literal and is constant-folded."""
    return F.get(
        F.from_json(F.lit(json.dumps(effects)), "array<double>"), F.col(factor)
    )


def fit_price_multipliers(
    listings: DataFrame, factors: Sequence[str], num_iterations: int
) -> DataFrame:
    """Fit one ``multiplier`` per factor and level. The product of a home's multipliers is its typical ``price_gbp``.

    Each iteration sets each factor in turn to the exact medians of the log price minus the other effects. Every
    median is a Spark aggregate over the listing frequency table. Only the effects are passed between aggregates,
    via the driver, so the factors must have bounded cardinality, as listing features do.
    """
    spark = listings.sparkSession
    frequencies = Tally.of(
        listings.select(
            *[F.col(factor).cast("string") for factor in factors], "price_gbp"
        )
    )
    by_level = frequencies.rows.unpivot("n", list(factors), "factor", "level").groupBy(
        "factor", "level"
    )
    levels = by_level.agg(
        F.sum("n").alias("listings"), F.count("*").alias("cells")
    ).toArrow()
    max_cells_by_factor = levels.to_pandas().groupby("factor")["cells"].max()

    encoded = frequencies.rows
    level_codes = spark.createDataFrame(
        levels.append_column("code", pa.array(range(len(levels)), pa.int32()))
    )
    for factor in factors:
        factor_codes = level_codes.where(F.col("factor") == factor).select(
            F.col("level").alias(factor), "code"
        )
        encoded = (
            encoded.join(F.broadcast(factor_codes), factor)
            .drop(factor)
            .withColumnRenamed("code", factor)
        )
    cells = materialize(
        encoded.select(*factors, F.log("price_gbp").alias("log_price"), "n")
    )

    effects = [0.0] * len(levels)
    for factor in list(factors) * num_iterations:
        residual = F.col("log_price") - sum(
            _lookup_effect(effects, other) for other in factors if other != factor
        )
        residuals = Tally(
            cells.select(factor, residual.alias("rest"), "n"),
            max_cells_by_factor.get(factor, 0),
        )
        for code, effect in residuals.aggregate(
            [factor], {"effect": Quantile("rest")}, _LOG_BUCKET_WIDTH
        ).collect():
            effects[code] = effect
    fitted = spark.createDataFrame(
        levels.append_column("effect", pa.array(effects, pa.float64()))
    )
    return fitted.select(
        "factor", "level", "listings", F.exp("effect").alias("multiplier")
    )
