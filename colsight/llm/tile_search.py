"""Top-k similarity search within tiles of vectors, shuffling few full-precision vectors.

Each vector is replicated to many tiles, so it is shuffled as an int8-quantized sketch along with
its quantization error (`slack`). By the triangle inequality, this gives lower and upper bounds on
every true distance. Only pairs that the bounds cannot prune are reranked on the original vectors,
so the result is the same as reranking all pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.llm.batches import iter_groups, from_binary, map_groups, to_binary
from colsight.llm.vectors import to_scaled_matrix, normalize_rows
from colsight.operators.joins import lookup_join
from colsight.tasks import Batches, map_batches
from colsight.workspace import materialize_with_stats, save

MATCHES_SCHEMA = "query bigint, node bigint, first_id bigint, score double"
# `near` and `far` bound a pair's distance. A `crowded` row represents all candidates in its tile.
_SHORTLISTS_SCHEMA = (
    "tile bigint, query bigint, node bigint, near float, far float, crowded boolean"
)
# A tile is crowded for a query if it shortlists more than this many candidates per requested match.
_SHORTLIST_CROWDING_LIMIT = 8
_QUERIES_PER_STEP = 256
_ROUNDING_TOLERANCE = 1e-6


def search_tiles(
    assignments: DataFrame, nodes: DataFrame, dimension: int, wanted: int
) -> DataFrame:
    """Return `MATCHES_SCHEMA` rows that include each query's top `wanted` matches across its tiles.

    Each row of `assignments` assigns a `node` to a `tile`, as a query if `visits` is true and as a
    candidate otherwise. Every tile must have a nonzero, bounded number of both. `nodes` provides
    each node's `embedding` and `first_id`.
    """

    def quantize(batches: Batches) -> Batches:
        return (compute_sketches(batch, dimension) for batch in batches)

    tile_sketches = assignments.join(
        map_batches(nodes, quantize, "node bigint, sketch binary, slack float"), "node"
    )
    shortlists = save(
        _map_tiles(
            tile_sketches,
            lambda *batches: build_shortlists(*batches, wanted),
            _SHORTLISTS_SCHEMA,
        )
    )
    embeddings = nodes.select("node", "embedding", "first_id")
    tile_embeddings = lookup_join(
        embeddings, _prune_tile_assignments(shortlists, assignments, wanted), ["node"]
    )
    return _map_tiles(
        tile_embeddings,
        lambda *batches: find_top_matches(*batches, dimension, wanted),
        MATCHES_SCHEMA,
    )


def compute_sketches(nodes: pa.RecordBatch, dimension: int) -> pa.RecordBatch:
    """Quantize each node's embedding to an int8 `sketch`.

    `slack` is the quantization error: the distance between the normalized embedding and sketch.
    """
    vectors = to_scaled_matrix(nodes["embedding"], dimension)
    quantized = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True))
    error = (
        np.linalg.norm(normalize_rows(vectors) - normalize_rows(quantized), axis=1)
        + _ROUNDING_TOLERANCE
    )
    sketch = to_binary(
        quantized.astype(np.int8).ravel(), np.arange(len(nodes) + 1) * dimension
    )
    return pa.record_batch(
        {"node": nodes["node"], "sketch": sketch, "slack": np.float32(error)}
    )


def build_shortlists(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, wanted: int
) -> pa.RecordBatch:
    """Use sketches to shortlist the candidates that could be in each query's top `wanted`.

    With many near-duplicates every pair would qualify, so only the top `wanted` are returned,
    flagged as `crowded`. Sketch dot products are exact, so a pair has the same `far` bound in
    every tile.
    """
    query_vectors, candidate_vectors = (
        from_binary(batch["sketch"], np.int8)[0].reshape(len(batch), -1).astype(float)
        for batch in (queries, candidates)
    )
    query_error = queries["slack"].to_numpy()
    candidate_error = candidates["slack"].to_numpy()
    max_error = query_error + candidate_error.max()
    wanted = min(wanted, len(candidate_vectors))
    cosines = (
        query_vectors
        @ candidate_vectors.T
        / np.outer(_row_norms(query_vectors), _row_norms(candidate_vectors))
    )
    top_idx = np.argpartition(cosines, -wanted)[:, -wanted:]
    radius = (
        _cosine_to_euclidean(np.take_along_axis(cosines, top_idx[:, :1], axis=1))
        + 2 * max_error[:, None]
    )
    is_shortlisted = cosines >= 1 - radius**2 / 2
    is_crowded = is_shortlisted.sum(axis=1) > _SHORTLIST_CROWDING_LIMIT * wanted
    is_shortlisted[is_crowded] = False
    np.put_along_axis(is_shortlisted, top_idx, True, axis=1)
    query_idx, candidate_idx = np.nonzero(is_shortlisted)
    distance = _cosine_to_euclidean(cosines[query_idx, candidate_idx])
    return pa.record_batch(
        {
            "tile": queries["tile"].take(query_idx),
            "query": queries["node"].take(query_idx),
            "node": candidates["node"].take(candidate_idx),
            "near": np.float32(distance - max_error[query_idx]),
            "far": np.float32(
                distance + query_error[query_idx] + candidate_error[candidate_idx]
            ),
            "crowded": is_crowded[query_idx],
        }
    )


def find_top_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dimension: int, wanted: int
) -> pa.RecordBatch:
    """Return `MATCHES_SCHEMA` rows for each query's top `wanted` candidates at full precision.

    Candidates are preselected with a matrix product. Its rounding depends on the tile's shape, so
    they are rescored pairwise to give each pair the same score in every tile.
    """
    query_vectors, candidate_vectors = (
        to_scaled_matrix(batch["embedding"], dimension)
        for batch in (queries, candidates)
    )
    candidate_norms = _row_norms(candidate_vectors)
    candidate_ids = candidates["first_id"].to_numpy()
    wanted = min(wanted, len(candidate_vectors))
    approx_scores = (
        normalize_rows(query_vectors) @ candidate_vectors.T / candidate_norms
    )
    is_shortlisted = (
        approx_scores >= np.partition(approx_scores, -wanted)[:, -wanted, None] - 1e-12
    )
    match_indices, scores = [], []
    for query, query_norm, candidate_idx in zip(
        query_vectors, _row_norms(query_vectors), map(np.flatnonzero, is_shortlisted)
    ):
        exact_scores = (candidate_vectors[candidate_idx] * query).sum(axis=1) / (
            candidate_norms[candidate_idx] * query_norm
        )
        top_idx = np.lexsort((candidate_ids[candidate_idx], -exact_scores))[:wanted]
        match_indices.append(candidate_idx[top_idx])
        scores.append(exact_scores[top_idx])
    matches = candidates.select(["node", "first_id"]).take(
        np.concatenate(match_indices)
    )
    query_nodes = np.repeat(queries["node"].to_numpy(), wanted)
    return matches.add_column(0, "query", query_nodes).append_column(
        "score", np.concatenate(scores)
    )


def iter_query_batches(queries: pa.RecordBatch) -> Batches:
    """Yield queries in small batches to limit the size of the cosine similarity matrix."""
    for offset in range(0, len(queries), _QUERIES_PER_STEP):
        yield queries.slice(offset, _QUERIES_PER_STEP)


def _map_tiles(
    df: DataFrame, score_fn: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `score_fn` to the queries and candidates of each tile."""

    def score_tiles(tiles: pa.RecordBatch) -> Batches:
        for tile in iter_groups(tiles, "tile"):
            is_query = tile["visits"].to_numpy(zero_copy_only=False)
            candidates = tile.filter(~is_query)
            yield from (
                score_fn(queries, candidates)
                for queries in iter_query_batches(tile.filter(is_query))
            )

    return map_groups(df, "tile", score_tiles, schema)


def _prune_tile_assignments(
    shortlists: DataFrame, assignments: DataFrame, wanted: int
) -> DataFrame:
    """Merge each query's shortlists across tiles and return the assignments needed to rerank."""
    rank = F.dense_rank().over(Window.partitionBy("query").orderBy("far", "node"))
    kth_matches = shortlists.withColumn("rank", rank).filter(F.col("rank") == wanted)
    bounds = kth_matches.groupBy("query").agg(F.max("far").alias("bound"))
    viable = lookup_join(shortlists, bounds, ["query"], "left").filter(
        "bound IS NULL OR near <= bound"
    )
    # Deduplicate pairs so that each is reranked in one tile, but keep every crowded tile.
    grouped_pairs = viable.groupBy(
        "query", "node", F.expr("IF(crowded, tile, NULL) AS whole")
    )
    pairs = materialize_with_stats(
        grouped_pairs.agg(F.min("tile").alias("tile")), crowded=F.count("whole")
    )
    required = pairs.frame.selectExpr(
        "tile", "stack(2, query, true, node, false) AS (node, visits)"
    )
    if pairs.figures["crowded"]:
        crowded_tiles = (
            pairs.frame.filter("whole IS NOT NULL").select("tile").distinct()
        )
        required = required.unionByName(
            lookup_join(
                assignments.filter("NOT visits"), crowded_tiles, ["tile"], "semi"
            )
        )
    return required.distinct()


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix**2).sum(axis=1))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt((2 - 2 * cosines).clip(0))
