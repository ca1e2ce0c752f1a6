"""Approximate nearest neighbour search with multi-probe p-stable LSH, implemented as a join on hash buckets.

Each row is indexed in one bucket per hash table, and each query probes the buckets selected by ``multiprobe``.
Buckets are hash-partitioned into cells, where index entries and probes are cogrouped. Cells that are skewed on either
side are split into tiles. Each task ranks a query's candidates by exact distance and emits the top k, which are merged
across tables. For duplicate vectors, only the few ids that can win a tie-break are indexed.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hearthline.llm.arrays import list_array, concat_ranges, run_offsets, mix64
from hearthline.llm.multiprobe import HashFamily, tune_hash_family
from hearthline.operators.joins import join_groups
from hearthline.session import Threshold
from hearthline.sources.folders import materialize, create_empty_df

# Target number of rows per tile on each side (index entries and queries).
TILE_ROWS = Threshold("spark.hearthline.tileRows", 8_192)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERY_BATCH_SIZE = 256
_QUERIES_PER_PRODUCT = 32


class TuningConfig(NamedTuple):
    """Index tuning settings: sample ``sample_rows`` rows and search ``trial_queries`` of them by brute force.

    Tuning selects the cheapest projections, slot width and probe count that reach ``recall`` on the trial queries.
    """

    tables: int = 3
    recall: float = 0.98
    max_probes: int = 1_024
    sample_rows: int = 512
    trial_queries: int = 128


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    return df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _prepare_vectors(
    vectors: DataFrame, queries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and materialize the valid vectors and queries that have the most common dimension."""
    df = _filter_valid_vectors(vectors)
    dimension = df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    matches_dim = F.size("vector") == F.lit(dimension)
    # Ties go to the smaller id, so only k + 1 copies of a vector can appear in results. Spark limits before shuffling.
    copy_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    df = (
        df.where(matches_dim)
        .distinct()
        .withColumn("copy", copy_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    return materialize(df), materialize(
        _filter_valid_vectors(queries)
        .where(matches_dim)
        .distinct()
        .toDF("query_id", "vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _buckets_to_cells(buckets: np.ndarray, n_cells: int) -> np.ndarray:
    return (mix64(buckets.view(np.uint64)) % np.uint64(n_cells)).view(np.int64)


def _build_index_entries(
    vectors: DataFrame, family: HashFamily, n_cells: int
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in family.buckets(_to_matrix(batch["vector"])).T.copy():
                entries = batch.append_column("bucket", pa.array(buckets))
                yield entries.append_column(
                    "cell", pa.array(_buckets_to_cells(buckets, n_cells))
                )

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toNullable().toDDL()}, bucket long, cell long"
    )


def _build_probes(queries: DataFrame, family: HashFamily, n_cells: int) -> DataFrame:
    """Return one row per query and probed cell, with the ``buckets`` to probe in that cell."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                for query_idx, buckets in enumerate(
                    family.probe_sequence(_to_matrix(query_batch["vector"]))
                ):
                    cells = _buckets_to_cells(buckets, n_cells)
                    order = np.argsort(cells, kind="stable")
                    offsets = run_offsets(cells[order])
                    probes = query_batch.take(np.full(len(offsets) - 1, query_idx))
                    probes = probes.append_column(
                        "buckets", list_array(buckets[order], offsets)
                    )
                    yield probes.append_column(
                        "cell", pa.array(cells[order[offsets[:-1]]])
                    )

    return queries.mapInArrow(
        generate_probes,
        f"{queries.schema.toNullable().toDDL()}, buckets array<long>, cell long",
    )


def shortlist_candidates(
    vectors: np.ndarray, queries: np.ndarray, candidates: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Prune each query's candidates (row indices into ``vectors``) to those that may be among its ``k`` nearest.

    A single matrix product computes squared distances much faster than pairwise differences, but loses precision.
    A candidate is therefore pruned only if it misses the cutoff by more than the rounding error bound.
    """
    is_candidate = np.zeros(len(vectors), bool)
    is_candidate[np.concatenate(candidates)] = True
    candidate_vectors = vectors[is_candidate]
    columns = np.cumsum(is_candidate) - 1
    rtol = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps
    shortlists = []
    with np.errstate(over="ignore", invalid="ignore"):
        sq_norms = np.einsum("ij,ij->i", candidate_vectors, candidate_vectors)
        for query, products, rows in zip(
            queries, queries @ candidate_vectors.T, candidates
        ):
            if len(rows) > k:
                sq_norm_sums = sq_norms[columns[rows]] + query @ query
                approx, error = (
                    sq_norm_sums - 2 * products[columns[rows]],
                    rtol * sq_norm_sums + np.finfo(float).tiny,
                )
                rows = rows[
                    ~(approx - error > np.partition(approx + error, k - 1)[k - 1])
                ]
            shortlists.append(rows)
    return shortlists


def _find_candidates(
    buckets: np.ndarray, ids: np.ndarray, query_id: int, probe_buckets: np.ndarray
) -> np.ndarray:
    starts, ends = (
        np.searchsorted(buckets, probe_buckets, side) for side in ("left", "right")
    )
    rows = concat_ranges(starts, ends - starts)
    return rows[ids[rows] != query_id]


def _nearest_ids(
    entries: pa.Table, probes: pa.Table, k: int
) -> Iterator[tuple[int, int, float]]:
    entries = entries.sort_by("bucket")
    buckets = entries["bucket"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    # An id can appear once per hash table and vector, so take enough entries to guarantee k distinct ids.
    limit = 1 + int(np.sort(np.unique(ids, return_counts=True)[1])[::-1][: k - 1].sum())
    for batch in probes.combine_chunks().to_batches(_QUERIES_PER_PRODUCT):
        query_ids = batch["query_id"].to_pylist()
        queries = _to_matrix(batch["vector"])
        lookups = zip(query_ids, batch["buckets"])
        candidates = [
            _find_candidates(buckets, ids, query_id, probed.values.to_numpy())
            for query_id, probed in lookups
        ]
        for query_id, query, rows in zip(
            query_ids,
            queries,
            shortlist_candidates(vectors, queries, candidates, limit),
        ):
            distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            nearest = {}
            for idx in np.lexsort((ids[rows], distances))[:limit]:
                nearest.setdefault(int(ids[rows[idx]]), float(distances[idx]))
            yield from ((query_id, *pair) for pair in islice(nearest.items(), k))


def _rank_tile(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest ids in each query's probed buckets."""
    neighbours = (
        _nearest_ids(entries, probes, k) if len(entries) and len(probes) else ()
    )
    fields = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(list(neighbours), fields))


def _nearest_in_tiles(entries: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return each query's ranked neighbours. Both inputs need the per-cell counts ``n_entries`` and ``n_probes``."""
    tile_rows = TILE_ROWS.get(entries.sparkSession)

    def assign_salt(id_col: str, count_col: str) -> Column:
        return F.pmod(
            F.xxhash64(id_col, "vector"), F.ceil(F.col(count_col) / tile_rows)
        )

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_rows) - 1))

    def group_by_tile(
        df: DataFrame, entry_salt: Column, probe_salt: Column
    ) -> GroupedData:
        salts = entry_salt.alias("entry_part"), probe_salt.alias("probe_part")
        return (
            df.select("*", *salts)
            .drop("n_entries", "n_probes")
            .groupBy("cell", "entry_part", "probe_part")
        )

    def rank_tile(tile_entries: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _rank_tile(tile_entries, tile_probes, k)

    entries = group_by_tile(
        entries, assign_salt("vec_id", "n_entries"), explode_salts("n_probes")
    )
    probes = group_by_tile(
        probes, explode_salts("n_entries"), assign_salt("query_id", "n_probes")
    )
    tile_results = entries.cogroup(probes).applyInArrow(
        rank_tile, "query_id long, vec_id long, score double"
    )
    merged = tile_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_index(
    vectors: DataFrame, n_rows: int, queries: DataFrame, family: HashFamily, k: int
) -> DataFrame:
    # Size cells at half a tile on average, so only those with an unusually large bucket are split.
    n_cells = math.ceil(
        2 * n_rows * len(family.salts) / TILE_ROWS.get(vectors.sparkSession)
    )
    entries, probes = _build_index_entries(vectors, family, n_cells), _build_probes(
        queries, family, n_cells
    )
    entry_counts, probe_counts = (
        df.groupBy("cell").count() for df in (entries, probes)
    )
    cell_sizes = materialize(
        entry_counts.toDF("cell", "n_entries").join(
            probe_counts.toDF("cell", "n_probes"), "cell"
        )
    )
    entries = join_groups(entries, cell_sizes, ["cell"], "n_entries", "vec_id")
    return _nearest_in_tiles(
        entries, join_groups(probes, cell_sizes, ["cell"], "n_probes", "query_id"), k
    )


def _search_brute_force(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare every query with every vector, using a single bucket split into tiles."""
    zero = F.lit(0).cast("long")
    cell_cols = {
        "cell": zero,
        "n_entries": F.lit(max(vectors.count(), 1)),
        "n_probes": F.lit(max(queries.count(), 1)),
    }
    probes = queries.withColumns({"buckets": F.array(zero), **cell_cols})
    return _nearest_in_tiles(
        vectors.withColumns({"bucket": zero, **cell_cols}), probes, k
    )


def _fit_hash_family(
    vectors: DataFrame, n_rows: int, k: int, tuning: TuningConfig
) -> HashFamily:
    row_hash = F.xxhash64("vec_id", "vector")
    sample = materialize(vectors.orderBy(row_hash).limit(tuning.sample_rows))
    trials = (
        sample.orderBy(row_hash).limit(tuning.trial_queries).toDF("query_id", "vector")
    )
    ground_truth = _search_brute_force(vectors, trials, k).join(
        F.broadcast(trials.toDF("query_id", "query")), "query_id"
    )
    pairs = vectors.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "rank"
    )
    pairs = (
        pairs.agg(F.min("query").alias("query"), F.min("vector").alias("vector"))
        .toArrow()
        .sort_by("query_id")
    )
    sampled = _to_matrix(sample.toArrow()["vector"])
    starts = run_offsets(pairs["query_id"].to_numpy())[:-1]
    queries = _to_matrix(pairs["query"])[starts] if len(pairs) else sampled[:0]
    neighbours = np.split(_to_matrix(pairs["vector"]), starts[1:]) if len(pairs) else []
    return tune_hash_family(
        queries,
        neighbours,
        sampled,
        n_rows,
        tuning.tables,
        tuning.recall,
        tuning.max_probes,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision Euclidean distance, ties go to
    the smaller id, and a query never matches its own id. Queries with fewer than ``k`` candidates fall back to exact
    search. Rows with a null id are dropped, as are vectors that are null, empty or all zero, contain a null or
    non-finite value, or differ from the most common dimension. A duplicate id counts once, at its minimum distance.
    """
    valid_vectors, queries = _prepare_vectors(vectors, queries, k)
    n_rows = valid_vectors.count()
    if not n_rows:
        return create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)
    results = materialize(
        _search_index(
            valid_vectors,
            n_rows,
            queries,
            _fit_hash_family(valid_vectors, n_rows, k, tuning),
            k,
        )
    )
    complete_ids = results.where(F.col("rank") == k).select("query_id")
    fallback_queries = materialize(queries.join(complete_ids, "query_id", "left_anti"))
    if not fallback_queries.count():
        return results
    return results.join(complete_ids, "query_id").unionByName(
        _search_brute_force(valid_vectors, fallback_queries, k)
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find exact neighbours by brute force. Use on a few queries to measure the recall of ``nearest_neighbours``."""
    return _search_brute_force(*_prepare_vectors(vectors, queries, k), k)
