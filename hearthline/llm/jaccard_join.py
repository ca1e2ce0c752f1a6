"""Exact Jaccard self-join on word shingles, using T-occurrence search.

1. ``shingle_index`` reduces each document to the weighted tokens it shares with other documents. Most documents
   share too few to reach the threshold and are pruned here.
2. Documents with the same shingle count and tokens link to the same documents, so they are deduplicated into one
   *profile*. This covers exact duplicates and duplicates that differ only in words unique to each.
3. Prefix filtering: linked profiles share at least one of their rarest tokens. Each such token maps to a *cell*,
   keyed by the smallest profile containing it, so a cluster of duplicates falls into a few cells regardless of
   text length. A pair is compared only in its first common cell.
4. Large cells are split into blocks, and each task processes a *tile* of two blocks. It runs ``divide_skip`` and
   emits a link count and a local representative (``leader``) per profile instead of pairs. Connected components
   over the leaders give the final clusters.

Shingles, posting lists and profiles are compared by 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.divide_skip import InvertedIndex
from hearthline.llm.documents import document_key
from hearthline.llm.shingle_index import shared_token_sets
from hearthline.operators.components import connected_components
from hearthline.operators.joins import join_groups
from hearthline.operators.rows import with_computed_columns
from hearthline.session import Threshold
from hearthline.sources.folders import materialize

# Target number of profiles per block of a cell. A profile with many tokens counts as several.
PROFILES_PER_BLOCK = Threshold("spark.hearthline.blockProfiles", 128)
_TOKENS_PER_PROFILE = 1_000


class SimilarityConfig(NamedTuple):
    """Shingle size in ``words`` and the minimum Jaccard similarity, in ``percent``, for linking two documents."""

    words: int = 5
    percent: int = 80


def _with_profiles(token_sets: DataFrame, percent: int) -> DataFrame:
    """Add ``prefix``, the prefix filter length in tokens, and a ``profile`` hash where the prefix is non-empty."""

    def accumulate_prefix(acc: Column, weight: Column) -> Column:
        suffix_weight = acc["rest"] + weight
        meets_threshold = 100 * suffix_weight >= percent * F.col("n_shingles")
        return F.struct(
            suffix_weight.alias("rest"),
            (acc["prefix"] + meets_threshold.cast("int")).alias("prefix"),
        )

    initial = F.struct(F.lit(0).cast("long").alias("rest"), F.lit(0).alias("prefix"))
    token_sets = with_computed_columns(
        token_sets,
        prefix=F.aggregate(F.reverse("tokens.weight"), initial, accumulate_prefix)[
            "prefix"
        ],
    )
    is_candidate = F.col("prefix") > 0
    profile = F.xxhash64("n_shingles", "tokens")
    return token_sets.withColumns(
        {
            "profile": F.when(is_candidate, profile),
            "tokens": F.when(is_candidate, F.col("tokens")),
        }
    )


def _distinct_profiles(token_sets: DataFrame) -> DataFrame:
    """Return one row per profile, with its row count (``rows``) and its ``first`` document in id order."""
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")
    profiles = token_sets.where(F.col("profile").isNotNull()).groupBy(
        "profile", "n_shingles", "prefix", "tokens"
    )
    return profiles.agg(F.count("*").alias("rows"), F.min(sort_key).alias("first"))


def _assign_cells(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and cell, with the profile's ``load`` for block sizing and its ``earlier_cells``."""
    load = F.greatest(F.size("tokens") / _TOKENS_PER_PROFILE, F.lit(1.0)).alias("load")
    prefix_tokens = profiles.select(
        "profile", load, F.explode(F.slice("tokens.token", 1, "prefix")).alias("token")
    )
    token_cells = prefix_tokens.groupBy("token").agg(
        F.min("profile").alias("cell"), F.count("*").alias("sharers")
    )
    shared_tokens = join_groups(
        prefix_tokens, token_cells.where("sharers > 1"), ["token"], "sharers", "profile"
    )
    cells = shared_tokens.groupBy("profile", "load").agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )
    assignments = cells.select("*", F.posexplode("cells").alias("earlier", "cell"))
    return assignments.select(
        "profile", "load", "cell", F.slice("cells", 1, "earlier").alias("earlier_cells")
    )


def _with_block_counts(assignments: DataFrame, is_settled: Column) -> DataFrame:
    """Add per-cell block counts: ``settled_blocks`` for already clustered profiles, ``open_blocks`` for the rest."""
    capacity = PROFILES_PER_BLOCK.get(assignments.sparkSession)
    assignments = assignments.withColumn("is_settled", is_settled)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0.0)) / capacity)

    counts = count_blocks(~F.col("is_settled")).alias("open_blocks"), count_blocks(
        F.col("is_settled")
    ).alias("settled_blocks")
    cells = assignments.groupBy("cell").agg(F.count("*").alias("seats"), *counts)
    return join_groups(assignments, cells, ["cell"], "seats", "profile").drop("seats")


def _build_all_pairs_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of profiles in a cell once, skipping pairs where both have ``is_settled``."""
    profile_hash = F.xxhash64("profile")
    settled_block = F.col("open_blocks") + F.pmod(profile_hash, "settled_blocks")
    assignments = assignments.withColumn(
        "block",
        F.when(F.col("is_settled"), settled_block).otherwise(
            F.pmod(profile_hash, "open_blocks")
        ),
    )
    n_partners = F.col("open_blocks") + F.when(F.col("is_settled"), 0).otherwise(
        F.col("settled_blocks")
    )
    paired = assignments.where("open_blocks > 0").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _build_first_pass_tiles(assignments: DataFrame) -> DataFrame:
    """Build single-block tiles. Large cells are hashed with two salts to connect near-duplicates across blocks."""
    salts = F.when(F.col("open_blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))
    block = F.col("deal") * F.col("open_blocks") + F.pmod(
        F.xxhash64("profile", "deal"), "open_blocks"
    )
    return assignments.withColumn("deal", F.explode(salts)).withColumns(
        {"block": block, "low": block, "high": block}
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Query the low block with each profile of the high block. In a single-block tile, query only earlier profiles."""
    tile = (
        tile.sort_by([("block", "ascending"), ("n_shingles", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    profiles, sizes, row_counts, blocks = (
        tile[name].to_numpy() for name in ("profile", "n_shingles", "rows", "block")
    )
    tokens, weights, cells = (
        tile[name].values.to_numpy() for name in ("token", "weight", "earlier_cells")
    )
    token_offsets = tile["token"].offsets.to_numpy()
    cell_offsets = tile["earlier_cells"].offsets.to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    n_indexed = np.count_nonzero(blocks == low)
    token_index = InvertedIndex(tokens, token_offsets[: n_indexed + 1])
    cell_index = InvertedIndex(cells, cell_offsets[: n_indexed + 1])

    leaders = profiles.copy()
    link_counts = np.zeros_like(row_counts)
    for query in np.flatnonzero(blocks == high).tolist():
        stop = min(query, n_indexed)
        query_slice = slice(token_offsets[query], token_offsets[query + 1])
        if stop == 0:
            continue
        min_overlap = -(-percent * (sizes[query] + sizes[:stop]) // (100 + percent))
        shares_earlier_cell = cell_index.has_any(
            cells[cell_offsets[query] : cell_offsets[query + 1]], stop
        )
        min_overlap[shares_earlier_cell | (min_overlap > sizes[:stop])] = (
            sizes[query] + 1
        )
        matches = token_index.search(
            tokens[query_slice], weights[query_slice], min_overlap
        )
        link_counts[matches] += row_counts[query]
        link_counts[query] += row_counts[matches].sum()
        for leader in np.unique(leaders[matches]):
            leaders[leaders == leader] = leaders[query]
    return pa.table(
        {"profile": profiles, "leader": leaders, "links": link_counts}
    ).filter(link_counts > 0)


def _search(tiles: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Return the local ``leader`` and linked row count (``links``) of each linked profile in each tile."""
    profile_tokens = profiles.select(
        "profile", "n_shingles", "rows", "tokens.token", "tokens.weight"
    )
    tile_profiles = tiles.select(
        "profile", "cell", "low", "high", "block", "earlier_cells"
    ).join(profile_tokens, "profile")

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, percent)

    matches = tile_profiles.groupBy("cell", "low", "high").applyInArrow(
        search_tile, "profile long, leader long, links long"
    )
    return materialize(matches)


def _find_profile_components(found: DataFrame) -> DataFrame:
    """Return the connected component id (``family``) of every linked profile."""
    edges = found.where("profile <> leader").select(
        F.col("profile").alias("a"), F.col("leader").alias("b")
    )
    return connected_components(edges, is_contracted=True).toDF("profile", "family")


def _cluster_with_link_counts(profiles: DataFrame, percent: int) -> DataFrame:
    matches = _search(
        _build_all_pairs_tiles(
            _with_block_counts(materialize(_assign_cells(profiles)), F.lit(False))
        ),
        profiles,
        percent,
    )
    return _find_profile_components(matches).join(
        matches.groupBy("profile").agg(F.sum("links").alias("links")), "profile"
    )


def _cluster_without_link_counts(profiles: DataFrame, percent: int) -> DataFrame:
    """Cluster profiles, skipping pairs that the first pass already placed in a large cell's largest cluster."""
    assignments = materialize(_assign_cells(profiles))
    with_counts = _with_block_counts(assignments, F.lit(False))
    matches = _search(_build_first_pass_tiles(with_counts), profiles, percent)
    large_cells = with_counts.where("open_blocks > 1").select(*assignments.columns)
    if large_cells.count():
        large_cells = materialize(
            large_cells.join(_find_profile_components(matches), "profile", "left")
        )
        cluster_sizes = (
            large_cells.where(F.col("family").isNotNull())
            .groupBy("cell", "family")
            .count()
        )
        largest_cluster = F.max(F.struct("count", "family"))["family"].alias("main")
        largest_by_cell = cluster_sizes.groupBy("cell").agg(
            largest_cluster, F.sum("count").alias("linked")
        )
        large_cells = join_groups(
            large_cells, largest_by_cell, ["cell"], "linked", "profile", "left"
        )
        is_settled = F.coalesce(F.col("family") == F.col("main"), F.lit(False))
        matches = matches.union(
            _search(
                _build_all_pairs_tiles(_with_block_counts(large_cells, is_settled)),
                profiles,
                percent,
            )
        )
    return _find_profile_components(matches).withColumn(
        "links", F.lit(None).cast("long")
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row with its component's ``first`` row and its ``links`` count. Both are null for unlinked rows."""
    percent = similarity.percent
    if not 0 < percent <= 100 or similarity.words < 1:
        raise ValueError(
            "A similarity has 1 to 100 percent, and shingles of at least one word."
        )
    token_sets = materialize(
        _with_profiles(shared_token_sets(docs, similarity.words), percent)
    )
    profiles = materialize(_distinct_profiles(token_sets))
    clusters = (
        _cluster_with_link_counts if count_links else _cluster_without_link_counts
    )(profiles, percent)

    # The overlap between two rows with the same profile is exactly that profile's tokens.
    overlap = F.aggregate(
        "tokens.weight", F.lit(0).cast("long"), lambda total, weight: total + weight
    )
    links_within = F.when(
        100 * overlap >= percent * (2 * F.col("n_shingles") - overlap),
        F.col("rows") - 1,
    )
    profile_stats = profiles.select(
        "profile", "rows", "first", links_within.otherwise(0).alias("links_within")
    )
    linked = profile_stats.join(clusters, "profile", "left").where(
        "family IS NOT NULL OR links_within > 0"
    )
    links = F.col("links_within") + F.coalesce("links", F.lit(0))
    linked = materialize(
        linked.withColumns({"family": F.coalesce("family", "profile"), "links": links})
    )
    representatives = linked.groupBy("family").agg(
        F.min("first").alias("first"), F.count("*").alias("profiles")
    )
    linked = join_groups(
        linked.drop("first"), representatives, ["family"], "profiles", "profile"
    )
    profile_components = linked.select("profile", "rows", "first", "links")
    return join_groups(
        token_sets.drop("tokens"),
        profile_components,
        ["profile"],
        "rows",
        "key",
        "left",
    )


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one
    shingle; null texts and texts without words have no links. ``component_id`` is the smallest id in the row's
    connected component, including its own, and is null only if all those ids are null. Each row is treated as a
    separate document: duplicate rows link to each other, but sharing an id does not create a link.

    Counting links takes time quadratic in the number of distinct near-duplicates of a text, spread evenly across
    tasks. Without ``count_links``, such a cluster takes linear time and the components are the same.
    """
    component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    n_links = [F.coalesce("links", F.lit(0)).alias("n_links")] if count_links else []
    return _assign_components(docs, similarity, count_links).select(
        "doc_id", "n_shingles", component, *n_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``jaccard_components``.

    Null ids sort last, and ties are broken by content hashes. Rows without words are always kept.
    """
    linked = _assign_components(docs, similarity, count_links=False).where(
        F.col("first").isNotNull()
    )
    keep_flags = linked.groupBy(
        "key", (F.col("key") == F.col("first.key")).alias("stays")
    ).count()
    keep_flags = materialize(keep_flags.where("count > 1 OR NOT stays"))
    # The partition id is only a salt that spreads duplicate rows across tasks; it does not affect the result.
    rows = docs.select(
        F.struct("*").alias("row"),
        document_key().alias("key"),
        F.spark_partition_id().alias("part"),
    )
    rows = join_groups(rows, keep_flags, ["key"], "count", "part", "left")
    deduplicated = rows.where(F.col("stays").isNull()).select("row")
    if keep_flags.where("stays").count():
        representative = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            rows.where("stays").groupBy("key").agg(representative).select("row")
        )
    return deduplicated.select("row.*")
