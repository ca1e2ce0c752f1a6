"""Market reports on the stored listings. All medians and quartiles are exact."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.operators.comparables import nearest_in_price
from hearthline.operators.joins import prepare_lookup
from hearthline.operators.median_polish import fit_price_multipliers
from hearthline.operators.quantiles import (
    Quantile,
    Tally,
    weighted_count_if,
    mean,
    weighted_sum,
)
from hearthline.plans.inputs import read_listing_facts

PEER_GROUP_KEYS = ("district", "property_type", "beds")
MIN_PEERS = 5
OUTLIER_FACTOR = 3
BARGAINS_PER_DISTRICT = 10
NUM_COMPARABLES = 5
MEDIAN_POLISH_ITERATIONS = 10
EFFICIENT_EPC_GRADES = ("A", "B", "C")
MEDIUM_LEASE_YEARS = 80
LONG_LEASE_YEARS = 125


def district_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise supply and asking prices for each postal district and bedroom count."""
    keys = ["district", "beds"]
    price = F.col("price_gbp")
    listings = read_listing_facts(spark, data_dir, *keys, "price_gbp").dropna(
        subset=keys
    )
    measures = {
        "listings": F.sum("n"),
        "priced": weighted_count_if(price.isNotNull()),
        "min_gbp": F.min(price),
        "q1_gbp": Quantile("price_gbp", 0.25),
        "median_gbp": Quantile("price_gbp"),
        "q3_gbp": Quantile("price_gbp", 0.75),
        "max_gbp": F.max(price),
        "mean_gbp": mean(price),
    }
    return Tally.of(listings.drop("link")).aggregate(keys, measures)


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube: supply, prices and energy efficiency by area, type and tenure, with all subtotals."""
    keys = ["area", "property_type", "tenure_type"]
    price = F.col("price_gbp")
    is_efficient = F.col("efficient")
    listings = read_listing_facts(spark, data_dir, *keys, "epc", "price_gbp").fillna(
        "unknown", subset=keys
    )
    tally = Tally.of(
        listings.select(
            *keys, price, F.col("epc").isin(*EFFICIENT_EPC_GRADES).alias("efficient")
        )
    )
    # Expand the pre-aggregated counts into the eight grouping sets to avoid replicating every listing.
    grouping_sets = product(*[(F.col(key), F.lit("all").alias(key)) for key in keys])
    expanded = tally.rows.select(
        F.inline(F.array(*[F.struct(*cols) for cols in grouping_sets])),
        price,
        is_efficient,
        "n",
    )
    measures = {
        "listings": F.sum("n"),
        "priced": weighted_count_if(price.isNotNull()),
        "mean_gbp": mean(price),
        "median_gbp": Quantile("price_gbp"),
        "efficient_share": F.try_divide(
            weighted_count_if(is_efficient), weighted_count_if(is_efficient.isNotNull())
        ),
    }
    return Tally(expanded, tally.size).aggregate(keys, measures)


def leasehold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise leasehold asking prices and annual charges by area and remaining lease length."""
    columns = (
        "area",
        "tenure_type",
        "price_gbp",
        "service_charge_gbp",
        "ground_rent_gbp",
        "lease_years",
    )
    leaseholds = (
        read_listing_facts(spark, data_dir, *columns)
        .where(F.col("tenure_type") == "leasehold")
        .dropna(subset="area")
    )
    lease_years = F.col("lease_years")
    service_charge = F.col("service_charge_gbp")
    ground_rent = F.col("ground_rent_gbp")
    lease_band = (
        F.when(lease_years.isNull(), "unknown")
        .when(lease_years < MEDIUM_LEASE_YEARS, "short")
        .when(lease_years < LONG_LEASE_YEARS, "medium")
        .otherwise("long")
    )
    annual_cost = F.coalesce(service_charge + ground_rent, service_charge, ground_rent)
    price = F.col("price_gbp")
    cost = F.col("cost_gbp")
    has_price_and_cost = price.isNotNull() & cost.isNotNull()
    measures = {
        "listings": F.sum("n"),
        "costed": weighted_count_if(cost.isNotNull()),
        "median_price_gbp": Quantile("price_gbp"),
        "median_cost_gbp": Quantile("cost_gbp"),
        "cost_to_price": weighted_sum(F.when(has_price_and_cost, cost))
        / weighted_sum(F.when(has_price_and_cost, price)),
    }
    tally = Tally.of(
        leaseholds.select(
            "area", lease_band.alias("lease_band"), price, annual_cost.alias("cost_gbp")
        )
    )
    return tally.aggregate(["area", "lease_band"], measures)


def _read_listings_with_peer_stats(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Return priced listings with their peer group's size and median price, for groups of at least ``MIN_PEERS``."""
    listings = read_listing_facts(spark, data_dir, *keys, "price_gbp").dropna()
    tally = Tally.of(listings.drop("link"))
    peer_stats = tally.aggregate(
        keys, {"peers": F.sum("n"), "peer_median_gbp": Quantile("price_gbp")}
    )
    return listings.join(
        prepare_lookup(peer_stats.where(F.col("peers") >= MIN_PEERS), tally.size),
        list(keys),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag asking prices that are likely extraction errors, such as rents or amounts with missing or extra digits."""
    price = F.col("price_gbp")
    median = F.col("peer_median_gbp")
    direction = F.when(price * OUTLIER_FACTOR < median, "low").when(
        price > median * OUTLIER_FACTOR, "high"
    )
    outliers = _read_listings_with_peer_stats(
        spark, data_dir, ["district", "beds"]
    ).where(direction.isNotNull())
    return outliers.select(
        "link", "district", "beds", price, "peers", median, direction.alias("side")
    )


def district_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top listings by discount to the peer median; discounts over 50% are excluded as errors."""
    price = F.col("price_gbp")
    median = F.col("peer_median_gbp")
    candidates = _read_listings_with_peer_stats(spark, data_dir, PEER_GROUP_KEYS).where(
        (price < median) & (price * 2 >= median)
    )
    rank = F.row_number().over(
        Window.partitionBy("district").orderBy("price_ratio", "link")
    )
    ranked = candidates.withColumn("price_ratio", price / median).withColumn(
        "place", rank
    )
    top_ranked = ranked.where(F.col("place") <= BARGAINS_PER_DISTRICT)
    return top_ranked.select("district", "place", "link", price, median, "price_ratio")


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's nearest neighbours by price within the same district, property type and bedroom count."""
    listings = read_listing_facts(
        spark, data_dir, *PEER_GROUP_KEYS, "price_gbp"
    ).dropna()
    return nearest_in_price(listings, PEER_GROUP_KEYS, NUM_COMPARABLES)


def district_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate district price levels adjusted for size and type, using median polish for robustness to outliers."""
    factors = ("district", "beds", "property_type")
    return fit_price_multipliers(
        read_listing_facts(spark, data_dir, *factors, "price_gbp").dropna(),
        factors,
        MEDIAN_POLISH_ITERATIONS,
    )
