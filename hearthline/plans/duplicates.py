"""Detect duplicate listings of a property: tracking suffixes, shared pictures, similar addresses and relistings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.features import (
    house_numbers,
    normalise_street,
    strip_district,
)
from hearthline.functions.text import empty_as_null
from hearthline.functions.times import whole_days_between
from hearthline.functions.urls import canonical_link, distinct_urls
from hearthline.operators.enrich import with_facts
from hearthline.operators.images import (
    STOCK_IMAGE_LINK_THRESHOLD,
    explode_listing_images,
    overlapping_galleries,
    with_home_id,
)
from hearthline.operators.joins import join_groups, join_salted
from hearthline.operators.messages import get_accepted_deliveries
from hearthline.operators.respellings import find_similar_link_pairs
from hearthline.operators.rows import with_computed_columns
from hearthline.plans.inputs import read_messages, read_store
from hearthline.schemas import MESSAGE_ORDER
from hearthline.sources.folders import materialize
from hearthline.sources.tables import read_for_parsing

MAX_ADDRESS_EDITS = 2
MIN_GALLERY_SIMILARITY = 0.5


def link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that are stored several times because their links differ only by a tracking suffix.

    Variants and prices are counted first, using partial aggregation that scales to any group size. The links
    required in the output are then collected only for groups with multiple variants.
    """
    listings = read_store(spark, data_dir).withColumn(
        "canonical_link", canonical_link(F.col("link"))
    )
    count_aggs = F.count("*").alias("variants"), F.count_distinct(
        empty_as_null(F.col("price"))
    ).alias("price_texts")
    groups = (
        listings.groupBy("canonical_link")
        .agg(*count_aggs)
        .where("variants > 1 AND canonical_link <> ''")
    )
    members = join_groups(
        listings, groups, ["canonical_link"], size="variants", row_id="link"
    )
    groups_with_links = members.groupBy(*groups.columns).agg(
        F.sort_array(F.collect_list("link")).alias("links")
    )
    return groups_with_links.select(
        "canonical_link", "variants", "links", "price_texts"
    )


def shared_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pictures shared by multiple listings, flagging agency stock images, which do not indicate duplicates."""
    listings = with_facts(
        read_for_parsing(spark, data_dir, "stored_listings"), ["district"]
    )
    listing_images = listings.withColumn("cover", F.get("pictures", 0)).withColumn(
        "picture_url", F.explode(distinct_urls(F.col("pictures")))
    )
    image_stats = listing_images.groupBy("picture_url").agg(
        F.count("*").alias("links"),
        F.min("link").alias("first_link"),
        F.size(F.collect_set("district")).cast("bigint").alias("districts"),
        F.count_if(F.col("cover") == F.col("picture_url")).alias("as_cover"),
    )
    return image_stats.where(F.col("links") > 1).withColumn(
        "stock", F.col("links") > STOCK_IMAGE_LINK_THRESHOLD
    )


def similar_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing pairs whose addresses are within a small edit distance, blocking on district and house number."""
    listings = with_facts(
        read_for_parsing(spark, data_dir, "stored_listings"), ["district"]
    ).dropna(subset="district")
    street = strip_district(F.col("address"))
    addresses = with_computed_columns(
        listings, numbers=house_numbers(street), text=normalise_street(street)
    )
    blocking_key = F.concat_ws(" ", "district", "numbers").alias("block")
    pairs = find_similar_link_pairs(
        addresses.where(F.col("numbers") != "").select("link", blocking_key, "text"),
        MAX_ADDRESS_EDITS,
    )
    return pairs.select(
        "link_a",
        "link_b",
        F.substring_index("block", " ", 1).alias("district"),
        "edits",
    )


def approx_similar_galleries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing pairs whose galleries, excluding stock images, have a Jaccard similarity of at least 0.5."""
    listing_images = explode_listing_images(
        read_for_parsing(spark, data_dir, "stored_listings"), F.col("pictures")
    )
    return overlapping_galleries(listing_images, MIN_GALLERY_SIMILARITY)


def duplicate_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group links to the same property using connected components over shared pictures and floor plans."""
    listings = read_for_parsing(spark, data_dir, "stored_listings")
    images = F.array_append(F.coalesce("pictures", F.array()), F.col("floor_plan"))
    links = materialize(
        with_home_id(listings.select("link"), explode_listing_images(listings, images))
    )
    homes = links.groupBy("home").agg(
        F.min("link").alias("group_link"), F.count("*").alias("group_size")
    )
    return join_salted(
        links, materialize(homes), ["home"], size="group_size", row_id="link"
    ).drop("home")


def property_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's time on market and its first and last price, across relistings under new links."""
    deliveries = get_accepted_deliveries(
        read_messages(spark, data_dir), ["link", "pictures", "price"]
    )
    quote = F.when(
        F.col("price_gbp").isNotNull(), F.struct(*MESSAGE_ORDER, "price_gbp")
    )
    observations = with_facts(deliveries, ["price_gbp"]).withColumns(
        {
            "first_seen": F.col("msg_time"),
            "last_seen": F.col("msg_time"),
            "first_quote": quote,
            "last_quote": quote,
        }
    )
    min_max_aggs = [
        *[F.min(name).alias(name) for name in ("first_seen", "first_quote")],
        *[F.max(name).alias(name) for name in ("last_seen", "last_quote")],
    ]
    # A link's messages usually repeat the same gallery, so pre-aggregate by gallery before exploding the pictures.
    galleries = materialize(observations.groupBy("link", "pictures").agg(*min_max_aggs))
    links = galleries.groupBy("link").agg(*min_max_aggs)
    listing_images = explode_listing_images(galleries, F.col("pictures")).distinct()
    homes = with_home_id(links, listing_images).groupBy("home")
    return homes.agg(
        F.min("link").alias("home_link"), F.count("*").alias("links"), *min_max_aggs
    ).select(
        "home_link",
        "links",
        "first_seen",
        "last_seen",
        whole_days_between(F.col("first_seen"), F.col("last_seen")).alias(
            "days_on_market"
        ),
        F.col("first_quote.price_gbp").alias("first_gbp"),
        F.col("last_quote.price_gbp").alias("last_gbp"),
    )
