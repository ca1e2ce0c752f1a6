"""Find each listing's nearest neighbours by price without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.joins import join_salted
from hearthline.operators.ordered import SlicedWindow, collect_adjacent
from hearthline.sources.folders import materialize


def nearest_in_price(
    listings: DataFrame, peer_keys: Sequence[str], k: int
) -> DataFrame:
    """For each ``link``, return the ``k`` other listings with the same ``peer_keys`` and the closest ``price_gbp``.

    Ties are broken by link, so only the first ``k + 1`` listings at each price can be a match, and only the ``k``
    nearest prices on each side need to be searched. Candidates are therefore shortlisted once per price level,
    then joined back to the listings with self-matches removed.
    """
    listings = materialize(listings)
    level_keys = [*peer_keys, "price_gbp"]
    rank = F.row_number().over(Window.partitionBy(*level_keys).orderBy("link"))
    top_listings = listings.withColumn("rank", rank).where(F.col("rank") <= k + 1)
    homes_by_price = top_listings.groupBy(*level_keys).agg(
        F.collect_list(F.struct("price_gbp", "link")).alias("homes")
    )
    levels = materialize(
        homes_by_price.join(listings.groupBy(*level_keys).count(), level_keys)
    )
    price_window = SlicedWindow.fit(levels, peer_keys, ["price_gbp"])
    neighbours = price_window.scan(
        levels,
        cheaper=collect_adjacent("homes", -k),
        dearer=collect_adjacent("homes", k),
    )

    def score_candidate(home: Column) -> Column:
        gap = home["price_gbp"] - F.col("price_gbp")
        return F.struct(
            F.abs(gap).alias("distance"),
            home["link"].alias("comparable_link"),
            gap.alias("gap_gbp"),
        )

    candidates = F.transform(
        F.concat(F.flatten("cheaper"), "homes", F.flatten("dearer")), score_candidate
    )
    shortlist = F.slice(F.sort_array(candidates), 1, k + 1).alias("shortlist")
    shortlists = neighbours.select(*level_keys, "count", shortlist)
    comparables = F.slice(
        F.filter("shortlist", lambda match: match["comparable_link"] != F.col("link")),
        1,
        k,
    )
    joined = join_salted(listings, shortlists, level_keys, size="count", row_id="link")
    matches = joined.select("link", F.posexplode(comparables).alias("index", "match"))
    return matches.select(
        "link",
        (F.col("index") + 1).alias("place"),
        "match.comparable_link",
        "match.gap_gbp",
    )
