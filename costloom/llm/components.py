"""Connected components of a graph of any size."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.operators.joins import join_lookup
from costloom.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000
EDGE_COLUMNS = ["a", "b"]


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected `node` with its `component`, the smallest node reachable from it.

    `links` is an edge list with two numeric or two string columns. Edge direction and duplicates don't
    affect the result; self-loops and edges with a null endpoint are ignored.

    Each task contracts the edges in its partition. A node that appears in several partitions creates edges
    between its local roots, which form the smaller graph for the next level. Edges are partitioned by one
    endpoint, selected by a hash salted per level, so even a long chain shrinks by a constant fraction.
    Contraction is correct under any partitioning, so adaptive query execution can split the edges of a
    high-degree node across many tasks.
    """
    materialized_edges = materialize(links.toDF(*EDGE_COLUMNS).filter("a <> b"))
    links = materialized_edges.rows
    edge_count = materialized_edges.count
    if not edge_count:
        return links.toDF("node", "component")
    levels = []
    while edge_count:
        num_partitions = math.ceil(edge_count / edges_per_task)
        partition_key = F.least(
            *(F.xxhash64(F.lit(len(levels)), column) for column in EDGE_COLUMNS)
        )
        partitioned_df = (
            links.withColumn("chosen", partition_key)
            .hint("rebalance", num_partitions, "chosen")
            .coalesce(num_partitions)
        )
        contracted_df = partitioned_df.drop("chosen").mapInArrow(
            local_roots, links.schema
        )
        roots_df = contracted_df.groupBy(F.col("a").alias("node")).agg(
            F.sort_array(F.collect_set("b")).alias("roots")
        )
        level = materialize(roots_df, ties="sum(size(roots) - 1)")
        levels.append(level.rows.selectExpr("node", "roots[0] AS component"))
        links = level.rows.selectExpr(
            "explode(slice(roots, 2, size(roots))) AS a", "roots[0] AS b"
        )
        edge_count = level.tallies["ties"]

    components_df = levels.pop()
    for level in reversed(levels):
        joined_df = join_lookup(
            level, components_df.toDF("component", "merged"), ["component"]
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components_df


def local_roots(links: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to one edge from each node to the smallest node in its local component.

    Memory usage scales with the number of nodes, not edges. The result is independent of input order, so a
    retried task produces the same rows.
    """
    buffered_batches, new_edge_count = [], 0
    for batch in links:
        buffered_batches.append(batch)
        new_edge_count += batch.num_rows
        if new_edge_count >= EDGES_PER_TASK:
            buffered_batches = [_contract_edges(buffered_batches)]
            new_edge_count = 0
    if buffered_batches:
        yield _contract_edges(buffered_batches)


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based edge endpoints `left` and `right`."""
    parents = np.arange(num_nodes)
    while left.size:
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _contract_edges(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch[column] for column in EDGE_COLUMNS for batch in links]
    )
    nodes = endpoints.unique().sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy().reshape(2, len(endpoints) // 2)
    )
    return pa.record_batch(
        [nodes, nodes.take(find_component_roots(len(nodes), left, right))], EDGE_COLUMNS
    )
