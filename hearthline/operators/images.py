"""Match listings on shared images to detect links that refer to the same home."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.urls import distinct_urls
from hearthline.operators.components import connected_components
from hearthline.sources.folders import materialize

# An image used by more links than this is treated as an agency stock image, which does not identify a home.
STOCK_IMAGE_LINK_THRESHOLD = 20


def explode_listing_images(listings: DataFrame, images: Column) -> DataFrame:
    """Return one row per listing and distinct, non-empty ``image``."""
    return listings.select("link", F.explode(distinct_urls(images)).alias("image"))


def group_links_by_image(listing_images: DataFrame) -> DataFrame:
    """Collect the sorted ``links`` for each non-stock image. ``listing_images`` must be deduplicated.

    One link over the threshold is enough to identify a stock image. Spark also applies this rank limit before
    the shuffle, so an image on millions of listings cannot overload a task.
    """
    rank = F.row_number().over(Window.partitionBy("image").orderBy("link"))
    capped = listing_images.withColumn("rank", rank).where(
        F.col("rank") <= STOCK_IMAGE_LINK_THRESHOLD + 1
    )
    links_by_image = capped.groupBy("image").agg(
        F.sort_array(F.collect_list("link")).alias("links")
    )
    return links_by_image.where(F.size("links") <= STOCK_IMAGE_LINK_THRESHOLD)


def with_home_id(df: DataFrame, listing_images: DataFrame) -> DataFrame:
    """Add ``home``, an ID common to all links that are transitively connected by shared images."""
    shared_images = group_links_by_image(listing_images).where(F.size("links") > 1)
    other_links = F.explode(F.slice("links", 2, STOCK_IMAGE_LINK_THRESHOLD))
    edges = shared_images.select(
        F.col("links")[0].alias("a"), other_links.alias("b")
    ).distinct()
    homes = connected_components(edges).toDF("link", "home")
    return df.join(homes, "link", "left").withColumn("home", F.coalesce("home", "link"))


def overlapping_galleries(
    listing_images: DataFrame, min_similarity: float
) -> DataFrame:
    """Return all pairs of links whose non-stock image sets have a Jaccard similarity of at least ``min_similarity``.

    Only links that share an image are compared, and each image has at most 20 links, so the cost is linear in
    the number of images and no approximation is needed.
    """
    groups = materialize(
        group_links_by_image(listing_images)
        .groupBy("links")
        .agg(F.count("*").alias("images"))
    )
    members = groups.select("*", F.posexplode("links").alias("index", "link_a"))
    gallery_sizes = members.groupBy("link_a").agg(F.sum("images").alias("size_a"))
    link_b = F.explode(
        F.slice("links", F.col("index") + 2, STOCK_IMAGE_LINK_THRESHOLD)
    ).alias("link_b")
    pairs = (
        members.select("link_a", link_b, "images")
        .groupBy("link_a", "link_b")
        .agg(F.sum("images").alias("shared"))
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    pairs_with_sizes = pairs.join(gallery_sizes, "link_a").join(
        gallery_sizes.toDF("link_b", "size_b"), "link_b"
    )
    return pairs_with_sizes.where(similarity >= min_similarity).select(
        "link_a", "link_b", F.col("shared").cast("int"), similarity.alias("similarity")
    )
