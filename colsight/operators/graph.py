"""Connected components and multi-source BFS over undirected (node, neighbor) bigint edges."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.operators.joins import lookup_join
from colsight.tasks import Batches, map_batches
from colsight.workspace import Measured, materialize_with_stats, save

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000
# Number of BFS hops between materializations of the remaining edges and accumulated results.
HOPS_PER_REWRITE = 4


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by an arbitrary member.

    Each iteration contracts every node into its minimum neighbor under a new random ordering.
    This shrinks any graph by a constant factor, so long chains converge in O(log n) iterations
    (Boegeholz et al., "In-database connected component analysis", ICDE 2020).
    """
    remaining_edges = materialize_with_stats(edges.select("node", "neighbor"))
    components = None
    iteration = 0
    while components is None or remaining_edges.rows:
        # Larger partitions let each task compress more paths locally.
        coalesced_edges = remaining_edges.frame.coalesce(
            remaining_edges.rows // chunk_size + 1
        )
        star_edges = _symmetrize_edges(
            _compress_local_paths(coalesced_edges, iteration, chunk_size)
        )
        min_neighbor = F.expr(
            f"min_by(neighbor, xxhash64({iteration}, neighbor)) AS leader"
        )
        representatives = materialize_with_stats(
            star_edges.groupBy(F.expr("node AS follower")).agg(min_neighbor)
        )
        if components is None:
            components = representatives.frame.toDF("node", "component")
        else:
            components = _map_to_representatives(
                components, "component", representatives
            )
        contracted_edges = _map_to_representatives(
            _map_to_representatives(remaining_edges.frame, "node", representatives),
            "neighbor",
            representatives,
        )
        cross_component_edges = contracted_edges.filter("node != neighbor").selectExpr(
            "least(node, neighbor) AS node", "greatest(node, neighbor) AS neighbor"
        )
        remaining_edges = materialize_with_stats(
            cross_component_edges.distinct(), as_table=True
        )
        iteration += 1
    return components


def find_nearest_labels(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest `label` and its distance in `hops` for each node reachable from `sources`.

    Runs a breadth-first search from the (node, label) sources, breaking ties by the smallest
    label. Edges to visited nodes are pruned every few hops.
    """
    frontier = materialize_with_stats(_get_min_labels(sources))
    remaining_edges = _symmetrize_edges(edges)
    compacted_levels = []
    recent_levels = [frontier.frame.withColumn("hops", F.lit(0))]
    visited, previous_frontier = frontier, frontier
    hops = 0
    while frontier.rows:
        if hops % HOPS_PER_REWRITE == 0:
            if hops:
                visited = materialize_with_stats(
                    reduce(DataFrame.unionByName, compacted_levels + recent_levels),
                    as_table=True,
                )
                compacted_levels = [visited.frame]
                recent_levels = []
            remaining_edges = save(_drop_edges_to_nodes(remaining_edges, visited))
        hops += 1
        frontier_edges = lookup_join(remaining_edges, frontier, ["node"])
        # In an undirected graph, a visited neighbor must be in the current or previous frontier.
        unvisited_edges = _drop_edges_to_nodes(
            _drop_edges_to_nodes(frontier_edges, frontier), previous_frontier
        )
        next_frontier = _get_min_labels(
            unvisited_edges.selectExpr("neighbor AS node", "label")
        )
        previous_frontier = frontier
        frontier = materialize_with_stats(next_frontier)
        recent_levels.append(frontier.frame.withColumn("hops", F.lit(hops)))
    return reduce(DataFrame.unionByName, compacted_levels + recent_levels)


def propagate_to_neighbors(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Propagate labels one hop from the (node, label) `sources`, keeping the source rows."""
    labeled_edges = lookup_join(_symmetrize_edges(edges), sources, ["node"])
    return sources.unionByName(labeled_edges.selectExpr("neighbor AS node", "label"))


def find_min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to `num_nodes - 1` to their lowest reachable node, given a 2 x n edge array."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _get_min_labels(node_labels: DataFrame) -> DataFrame:
    return node_labels.groupBy("node").agg(F.expr("min(label) AS label"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )


def _drop_edges_to_nodes(edges: DataFrame, nodes: Measured) -> DataFrame:
    return lookup_join(edges, nodes.view("node AS neighbor"), ["neighbor"], "anti")


def _map_to_representatives(
    df: DataFrame, column: str, representatives: Measured
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined = lookup_join(
        df.withColumnRenamed(column, "follower"), representatives, ["follower"], "left"
    )
    return joined.withColumn(column, F.coalesce("leader", "follower")).select(
        *df.columns
    )


def _compress_local_paths(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Connect each node directly to the lowest-hash node reachable within its local edge chunk.

    Like a map-side partial aggregation, this needs no shuffle and reduces the work of later
    shuffles.
    """

    def build_star_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        _, first_indices, endpoint_indices = np.unique(
            np.concatenate(columns[2:]), True, True
        )
        nodes = np.concatenate(columns[:2])[first_indices]
        roots = find_min_reachable_nodes(endpoint_indices.reshape(2, -1), len(nodes))
        return pa.record_batch({"node": nodes, "neighbor": nodes[roots]})

    def compress_partition(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                if sum(map(len, chunk)) >= chunk_size:
                    yield build_star_edges(chunk)
                    chunk = []
        if chunk:
            yield build_star_edges(chunk)

    hashed_edges = edges.selectExpr(
        "*", f"xxhash64({seed}, node)", f"xxhash64({seed}, neighbor)"
    )
    return map_batches(hashed_edges, compress_partition, "node bigint, neighbor bigint")
