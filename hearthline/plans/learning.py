"""Jobs that train and save a reusable model, then score every row, out of fold where labels are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.times import whole_days_between
from hearthline.operators import valuation
from hearthline.operators.enrich import source_columns, with_facts
from hearthline.operators.folds import assign_fold
from hearthline.operators.joins import join_salted
from hearthline.operators.messages import get_accepted_deliveries
from hearthline.operators.segments import SEGMENT_FEATURES, fit_segments, with_segment
from hearthline.plans.inputs import read_messages, read_listing_facts
from hearthline.schemas import MESSAGE_ORDER
from hearthline.sources.folders import resolve_job_folder, materialize, save_table

NUM_SEGMENTS = 8


def price_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate every listing's price from its attributes, including listings with no asking price."""
    folder = resolve_job_folder(spark, "price_estimates", out_dir)
    facts = read_listing_facts(
        spark, data_dir, "price_gbp", *valuation.VALUATION_INPUT_COLUMNS
    )
    listings = materialize(facts.withColumn("fold", assign_fold("link")))
    model = save_table(
        valuation.fit_valuation_model(listings), f"{folder}/models/value"
    )
    return valuation.with_price_estimate(listings, model).select(
        "link", "price_gbp", "estimate_gbp"
    )


def tax_band_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each listing's council tax band so that missing bands can be imputed."""
    folder = resolve_job_folder(spark, "tax_band_imputation", out_dir)
    facts = read_listing_facts(
        spark, data_dir, "tax_band", *valuation.TAX_BAND_INPUT_COLUMNS
    )
    listings = materialize(facts.withColumn("fold", assign_fold("link")))
    model = save_table(
        valuation.fit_tax_band_model(listings), f"{folder}/models/tax_band"
    )
    return valuation.with_predicted_band(listings, model).select(
        "link", "tax_band", "predicted_band"
    )


def get_first_observations(messages: DataFrame) -> DataFrame:
    """Return the features of each link's first priced message, labelled ``was_cut`` if the price later dropped.

    A drop to less than half the first price is treated as an extraction error rather than a price cut.
    """
    source_cols = source_columns(valuation.VALUATION_INPUT_COLUMNS)
    deliveries = with_facts(
        get_accepted_deliveries(messages, ["link", "price", *source_cols]),
        ["price_gbp"],
    )
    observation = F.struct(*MESSAGE_ORDER, "price_gbp", *source_cols)
    by_price = deliveries.dropna(subset="price_gbp").groupBy(
        "link", F.col("price_gbp").alias("any_gbp")
    )
    first_per_price = materialize(by_price.agg(F.min(observation).alias("first")))
    first_per_link = materialize(
        first_per_price.groupBy("link").agg(
            F.min("first").alias("first"), F.count("*").alias("amounts")
        )
    )
    joined = join_salted(
        first_per_price.drop("first"),
        first_per_link,
        ["link"],
        size="amounts",
        row_id="any_gbp",
    )
    observed_price = F.col("any_gbp")
    first_price = F.col("first.price_gbp")
    was_cut = F.bool_or(
        (observed_price < first_price) & (observed_price * 2 >= first_price)
    ).alias("was_cut")
    labelled = (
        joined.groupBy("link", "first")
        .agg(was_cut)
        .select("link", "first.*", "was_cut")
    )
    return with_facts(labelled, valuation.VALUATION_INPUT_COLUMNS).drop(*source_cols)


def price_cut_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each listing's probability of a price cut from its first asking price relative to its estimated value."""
    folder = resolve_job_folder(spark, "price_cut_risk", out_dir)
    observations = materialize(
        get_first_observations(read_messages(spark, data_dir)).withColumn(
            "fold", assign_fold("link")
        )
    )
    valuation_model = save_table(
        valuation.fit_valuation_model(observations), f"{folder}/models/value"
    )
    latest_time = F.timestamp_micros(
        F.lit(observations.agg(F.max(F.unix_micros("msg_time"))).first()[0])
    )
    with_age = observations.withColumn(
        "weeks_watched", F.floor(whole_days_between(F.col("msg_time"), latest_time) / 7)
    )
    with_estimates = materialize(
        valuation.with_price_estimate(with_age, valuation_model).drop(
            *valuation.VALUATION_INPUT_COLUMNS
        )
    )
    risk_model = save_table(
        valuation.fit_price_cut_model(with_estimates), f"{folder}/models/cut_risk"
    )
    scored = valuation.with_price_cut_risk(with_estimates, risk_model)
    return scored.select(
        "link", F.col("price_gbp").alias("first_gbp"), "was_cut", "risk"
    )


def market_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster listings into market segments by price and size."""
    listings = read_listing_facts(spark, data_dir, *SEGMENT_FEATURES).dropna()
    model_path = (
        f"{resolve_job_folder(spark, 'market_segments', out_dir)}/models/segments"
    )
    return with_segment(
        listings, save_table(fit_segments(listings, NUM_SEGMENTS), model_path)
    )
