"""Models for property valuation, tax band prediction and price cut risk.

``fit_*`` returns a model's effects. ``with_*`` uses them to score rows that have the required input columns.
Training rows need a ``fold`` column; new rows do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.effects import fit_effects, with_prediction

MAX_OBSERVATION_WEEKS = 12
VALUATION_INPUT_COLUMNS = (
    "district",
    "area",
    "property_type",
    "beds",
    "baths",
    "tenure_type",
    "epc",
    "lease_years",
)
TAX_BAND_INPUT_COLUMNS = ("district", "area", "property_type", "beds", "price_gbp")
TAX_BANDS = "ABCDEFGH"

# Asking prices outside this range are mostly rents or parsing errors, and are heavily downweighted in training.
_PLAUSIBLE_PRICE_RANGE_GBP = (25_000, 10_000_000)
_LEASE_YEAR_BOUNDARIES = (60, 70, 80, 125)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _base_property_features() -> dict[str, Column]:
    categorical_features = {
        name: F.col(name) for name in ("district", "area", "property_type")
    }
    return {**categorical_features, "beds": _clamp(F.col("beds"), 0, 8)}


def _valuation_features() -> dict[str, Column]:
    return {
        **_base_property_features(),
        "baths": _clamp(F.col("baths"), 0, 5),
        "tenure_type": F.col("tenure_type"),
        "epc": F.col("epc"),
        "lease_step": sum(
            (F.col("lease_years") >= years).cast("int")
            for years in _LEASE_YEAR_BOUNDARIES
        ),
    }


def fit_valuation_model(listings_df: DataFrame) -> DataFrame:
    price = F.col("price_gbp")
    return fit_effects(
        listings_df,
        _valuation_features(),
        F.log(price),
        shrinkage=1,
        trusted=price.between(*_PLAUSIBLE_PRICE_RANGE_GBP),
    )


def with_price_estimate(listings_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add ``estimate_gbp``, the price predicted from the property's attributes."""
    log_estimates_df = with_prediction(
        listings_df, _valuation_features(), effects_df, "estimate_gbp"
    )
    return log_estimates_df.withColumn("estimate_gbp", F.exp("estimate_gbp"))


def _tax_band_features() -> dict[str, Column]:
    return {**_base_property_features(), "price_step": F.floor(F.log("price_gbp") * 6)}


def fit_tax_band_model(listings_df: DataFrame) -> DataFrame:
    """Fit a regression on the tax band index rather than an eight-class classifier, since bands are ordinal."""
    return fit_effects(
        listings_df,
        _tax_band_features(),
        F.instr(F.lit(TAX_BANDS), F.col("tax_band")),
        shrinkage=2,
    )


def with_predicted_band(listings_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    band_idx = _clamp(F.rint("predicted_band").cast("int"), 1, len(TAX_BANDS))
    scored_df = with_prediction(
        listings_df, _tax_band_features(), effects_df, "predicted_band"
    )
    return scored_df.withColumn(
        "predicted_band", F.substring(F.lit(TAX_BANDS), band_idx, 1)
    )


def _price_cut_features() -> dict[str, Column]:
    """Build features for the asking price's markup over the estimate, in 4% buckets, and the weeks observed."""
    markup = F.floor(F.log(F.col("price_gbp") / F.col("estimate_gbp")) * 25)
    return {
        "markup_step": _clamp(markup, -10, 18),
        "weeks": _clamp(F.col("weeks_watched"), 0, MAX_OBSERVATION_WEEKS),
    }


def fit_price_cut_model(first_observations_df: DataFrame) -> DataFrame:
    return fit_effects(
        first_observations_df,
        _price_cut_features(),
        F.col("was_cut").cast("int"),
        shrinkage=20,
    )


def with_price_cut_risk(
    first_observations_df: DataFrame, effects_df: DataFrame
) -> DataFrame:
    """Add the ``risk`` of a price cut within ``weeks_watched``. Requires ``price_gbp`` and ``estimate_gbp``.

    For new listings, set ``weeks_watched`` to the prediction horizon. Risk defaults to 0.5 if the model is empty.
    """
    scored_df = with_prediction(
        first_observations_df, _price_cut_features(), effects_df, "risk"
    )
    return scored_df.withColumn(
        "risk", F.coalesce(_clamp(F.col("risk"), 0.0, 1.0), F.lit(0.5))
    )
