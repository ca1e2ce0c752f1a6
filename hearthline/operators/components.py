"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. Components
shrink by a constant fraction per iteration, so a chain takes O(log n) iterations over a shrinking edge set.
Neighbours are reduced with an aggregation, and every join is between materialized tables, so adaptive query
execution can split the skewed partitions of high-degree nodes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.session import LOCAL_FINISH_EDGES
from hearthline.sources.folders import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    symmetric_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    min_neighbours = (
        edges.select(F.inline(symmetric_edges))
        .groupBy("a")
        .agg(F.min(sort_key("b")).alias("lowest"))
    )
    return min_neighbours.select(
        F.col("a").alias("node"), F.least("lowest", sort_key("a"))["id"].alias("leader")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    mapping = leaders.select(F.col("node").alias(column), F.col("leader").alias("_new"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "a", leaders), "b", leaders).where(
        F.col("a") != F.col("b")
    )
    return relabelled.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _resolve_remaining_components(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task on a graph known to be small, avoiding the overhead of more iterations."""
    node_type = edges.schema["a"].dataType.simpleString()

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: str | int) -> str | int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for edge in batch.to_pylist():
                low, high = sorted((find_root(edge["a"]), find_root(edge["b"])))
                parent[high] = low
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "leader": [find_root(node) for node in parent]}
            )

    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, leader {node_type}"
    )


def connected_components(edges: DataFrame, is_contracted: bool = False) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's ``leader``. Node IDs are strings or longs.

    Set ``is_contracted`` if the caller has already contracted the graph, to skip contraction when it is small enough.
    """
    edges, mappings = materialize(edges), []
    while not (mappings or is_contracted) or edges.count() > LOCAL_FINISH_EDGES.get(
        edges.sparkSession
    ):
        mappings.append(materialize(_select_leaders(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    leaders = _resolve_remaining_components(edges)
    for mapping in reversed(mappings):
        leaders = _relabel(mapping, "leader", leaders)
    return leaders.select("node", "leader")
