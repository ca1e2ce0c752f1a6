"""Enrich listings with typed facts parsed from their text columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions import amounts, features
from hearthline.operators.messages import get_accepted_deliveries
from hearthline.operators.rows import with_computed_columns
from hearthline.schemas import MESSAGE_ORDER

# Maps each fact to its source column and parser.
AMOUNTS = {
    "price_gbp": ("price", amounts.price_gbp),
    "service_charge_gbp": ("service_charge", amounts.yearly_gbp),
    "ground_rent_gbp": ("ground_rent", amounts.yearly_gbp),
    "lease_years": ("time_remaining_on_lease", amounts.lease_years),
}
FEATURES = {
    "district": ("address", features.district),
    "area": ("address", features.area),
    "property_type": ("title", features.property_type),
    "beds": ("bedrooms", features.bedroom_count),
    "baths": ("bathrooms", features.room_count),
    "reception_rooms": ("receptions", features.room_count),
    "tenure_type": ("tenure", features.tenure_type),
    "epc": ("epc_rating", features.energy_grade),
    "tax_band": ("council_tax_band", features.tax_band),
}
FACTS = AMOUNTS | FEATURES


def source_columns(facts: Iterable[str]) -> list[str]:
    """Return the distinct listing columns that the given facts are parsed from."""
    return list(dict.fromkeys(FACTS[fact][0] for fact in facts))


def with_facts(listings: DataFrame, facts: Iterable[str]) -> DataFrame:
    """Add a column for each of the given facts. Only their source columns are read."""
    # One projection per fact keeps each generated method small enough for the JVM to compile.
    for fact in facts:
        source_col, parse = FACTS[fact]
        listings = with_computed_columns(listings, **{fact: parse(F.col(source_col))})
    return listings


def delivery_facts(messages: DataFrame, *facts: str) -> DataFrame:
    """Return ``link``, the given facts and the message order of each accepted delivery, including redeliveries."""
    deliveries = get_accepted_deliveries(messages, ["link", *source_columns(facts)])
    return with_facts(deliveries, facts).select("link", *facts, *MESSAGE_ORDER)


def priced_deliveries(messages: DataFrame) -> DataFrame:
    """Return the accepted deliveries that have an asking price, parsed as ``price_gbp``."""
    return delivery_facts(messages, "price_gbp").where(F.col("price_gbp").isNotNull())
