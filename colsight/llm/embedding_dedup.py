"""Find near-duplicate embeddings using binary code candidates verified by exact cosine similarity.

The Hamming tables index only codes; full vectors are joined back only for nodes with a candidate.
Pairs are never shuffled: each task emits link counts and a spanning forest instead. Three
optimisations keep large clusters cheap without splitting them: identical vectors are deduplicated
into one node, skewed buckets are split into tiles, and vectors within half the threshold angle of
the same anchor form a clique that needs no pairwise comparison.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.llm.batches import iter_groups, from_binary, map_groups, to_binary
from colsight.llm.binary_codes import (
    CODE_WORDS,
    HammingTables,
    Quantizer,
    simulate_code_differences,
)
from colsight.llm.characters import mix_bits
from colsight.llm.groups import find_duplicate_groups
from colsight.llm.vectors import (
    to_scaled_matrix,
    deduplicate_vectors,
    sample_node_vectors,
    normalize_rows,
    hash_vector,
)
from colsight.operators.graph import find_min_reachable_nodes
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import sum_preceding_rows, top_k
from colsight.tasks import Batches, map_batches
from colsight.workspace import Measured, save

MAX_ANCHORS = 256
_MIN_ANCHOR_GROUP_SIZE = 8
_NO_CLIQUE = -1
_TRIAL_LINKS_PER_QUERY = 8
_SCAN_ROWS = 512
# `links` is the number of rows linked to a node; `neighbor` is any node in its connected component.
_LINKS_SCHEMA = "node bigint, neighbor bigint, links bigint"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CodeSearchConfig:
    """Tuning parameters for the binary code search.

    The quantizer is trained on at most `sample_rows` vectors. The substring length targets buckets
    of about `bucket_rows` rows, and the number of tables targets `recall` for pairs exactly at the
    threshold; more similar pairs have higher recall. Recall is then validated by a brute-force
    search for at most `sample_queries` vectors, and the tables are refitted if it is below target.
    A task compares about `tile_rows` by `tile_rows` vectors at a time.
    """

    recall: float = 0.995
    bucket_rows: int = 256
    tile_rows: int = 1024
    sample_rows: int = 4096
    seed: int = 0
    sample_queries: int = 1024


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.95,
    config: CodeSearchConfig = CodeSearchConfig(),
) -> DataFrame:
    """Return each row's `vec_id`, number of direct links (`n_links`) and `component_id`.

    Candidate pairs are linked when the double-precision cosine similarity of their `embedding` is
    at least `min_cosine`. A connected component is identified by its minimum non-null id, or by
    null if it has none. Null, empty, zero and non-finite vectors are never linked. Shorter vectors
    are zero-padded. Duplicate rows are preserved and link to each other. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    hashed = df.select("vec_id", "embedding", hash_vector())
    nodes = deduplicate_vectors(
        hashed, F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    if not nodes.rows:
        return df.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")

    links = save(_find_links(nodes, min_cosine, config))
    node_stats = nodes.frame.drop("embedding")
    groups = find_duplicate_groups(node_stats, links.filter("node != neighbor"))
    link_counts = links.select("node", "links").union(
        node_stats.selectExpr("node", "copies - 1")
    )
    degrees = (
        link_counts.filter("links > 0")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    joined = lookup_join(
        hashed.drop("embedding"), groups.join(degrees, "node"), ["node"], "left"
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def find_anchors(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids of the largest dense clusters of unit vectors, and unclustered vectors."""
    chunks = np.array_split(sample, len(sample) // 512 + 1)
    neighbor_counts = np.concatenate(
        [(chunk @ sample.T >= min_cosine).sum(axis=1) for chunk in chunks]
    )
    anchors = []
    is_unclustered = np.ones(len(sample), bool)
    for idx in np.argsort(-neighbor_counts, kind="stable"):
        if neighbor_counts[idx] < _MIN_ANCHOR_GROUP_SIZE or len(anchors) == MAX_ANCHORS:
            break
        if is_unclustered[idx]:
            is_neighbor = sample @ sample[idx] >= min_cosine
            anchors.append(sample[is_neighbor].sum(axis=0))
            is_unclustered &= ~is_neighbor
    return (
        normalize_rows(np.reshape(anchors, (-1, sample.shape[1]))),
        sample[is_unclustered],
    )


def _find_links(
    nodes: Measured, min_cosine: float, config: CodeSearchConfig
) -> DataFrame:
    """Return `_LINKS_SCHEMA` rows, counting each linked pair of distinct nodes once."""
    dimension = nodes.figures["dimension"]
    rng = np.random.default_rng(config.seed)
    sample = sample_node_vectors(
        nodes.frame, nodes.rows, config.sample_rows + config.sample_queries
    )
    # Codes fit their training vectors best, so validate on held-out vectors where possible.
    train_sample = sample[: config.sample_rows]
    queries = sample[-config.sample_queries :]
    anchors, unclustered = find_anchors(
        normalize_rows(to_scaled_matrix(train_sample["embedding"], dimension)),
        min_cosine,
    )
    # Represent each large cluster by one vector so that it does not skew the bits for the rest.
    train_vectors = np.vstack([anchors, unclustered])
    quantizer = Quantizer.fit(train_vectors, rng)
    substring_bits = max(1, math.ceil(math.log2(nodes.rows / config.bucket_rows)))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        unit_vectors = normalize_rows(to_scaled_matrix(batch["embedding"], dimension))
        cliques = np.full(len(unit_vectors), _NO_CLIQUE)
        np.maximum.at(
            cliques, *np.nonzero(unit_vectors @ anchors.T >= half_angle_cosine)
        )
        return unit_vectors, quantizer.encode(unit_vectors), cliques

    simulated_diffs = simulate_code_differences(
        quantizer, train_vectors, min_cosine, rng
    )
    tables = HammingTables.fit(simulated_diffs, substring_bits, config.recall, rng)
    if len(
        observed_diffs := _measure_code_differences(
            nodes.frame, queries, encode_batch, min_cosine
        )
    ):
        if tables.retrieves(observed_diffs).mean() < config.recall:
            tables = HammingTables.fit(
                [*simulated_diffs, observed_diffs], substring_bits, config.recall, rng
            )
        stats = (
            len(tables.masks),
            tables.radius,
            tables.retrieves(observed_diffs).sum(),
            len(observed_diffs),
        )
        logger.info("%d tables of radius %d find %d of %d sampled links", *stats)

    def encode_partition(batches: Batches) -> Batches:
        for batch in batches:
            _, codes, cliques = encode_batch(batch)
            code_columns = {
                "clique": cliques,
                "code": to_binary(
                    codes.ravel(), np.arange(len(codes) + 1) * CODE_WORDS
                ),
                "buckets": pa.array(list(tables.buckets(codes))),
            }
            yield pa.record_batch(
                {"node": batch["node"], "copies": batch["copies"], **code_columns}
            )

    def filter_candidates(tiles: pa.RecordBatch) -> Batches:
        for tile in iter_groups(tiles, "tile"):
            left, right, pair_mask = _find_candidate_pairs(tile, tables)
            if pair_mask.any():
                yield tile.take(
                    np.union1d(
                        left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]
                    )
                )

    def verify_candidates(tiles: pa.RecordBatch) -> Batches:
        for tile in iter_groups(tiles, "tile"):
            left, right, pair_mask = _find_candidate_pairs(tile, tables)
            vectors = to_scaled_matrix(tile["embedding"], dimension)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            left_idx, right_idx = np.nonzero(pair_mask & (cosines >= min_cosine))
            yield _summarise_links(tile, np.stack([left[left_idx], right[right_idx]]))

    schema = (
        "node bigint, copies bigint, clique bigint, code binary, buckets array<bigint>"
    )
    encoded = save(map_batches(nodes.frame, encode_partition, schema))
    tile_assignments = _assign_tiles(encoded, config.tile_rows)
    candidates = map_groups(
        tile_assignments, "tile", filter_candidates, tile_assignments.schema
    )
    candidate_vectors = candidates.join(
        nodes.frame.select("node", "embedding", "copies"), "node"
    )
    return map_groups(
        candidate_vectors, "tile", verify_candidates, _LINKS_SCHEMA
    ).union(_clique_links(encoded))


def _measure_code_differences(
    nodes: DataFrame,
    queries: pa.RecordBatch,
    encode_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    min_cosine: float,
) -> np.ndarray:
    """Return the XORed codes of linked pairs found by a brute-force scan for `queries`.

    `encode_batch` returns unit vectors, codes and cliques. Links within a clique are skipped
    because they need no table lookup. Only a few of the remaining links are sampled per query, so
    that a large cluster cannot mask low recall elsewhere.
    """

    def scan_partition(batches: Batches) -> Batches:
        query_ids, (query_vectors, query_codes, query_cliques) = queries[
            "node"
        ].to_numpy(), encode_batch(queries)
        salts = mix_bits(query_ids.view(np.uint64))
        for batch in batches:
            for start in range(0, len(batch), _SCAN_ROWS):
                chunk = batch.slice(start, _SCAN_ROWS)
                node_ids, (unit_vectors, codes, cliques) = chunk[
                    "node"
                ].to_numpy(), encode_batch(chunk)
                query_idx, node_idx = np.nonzero(
                    query_vectors @ unit_vectors.T >= min_cosine
                )
                outside_clique = (query_cliques[query_idx] != cliques[node_idx]) | (
                    cliques[node_idx] == _NO_CLIQUE
                )
                sample_keys = mix_bits(
                    salts[query_idx] + node_ids.view(np.uint64)[node_idx]
                ).view(np.int64)
                selected = np.flatnonzero(
                    outside_clique & (query_ids[query_idx] != node_ids[node_idx])
                )
                selected = selected[
                    np.lexsort((sample_keys[selected], query_idx[selected]))
                ]
                ranks = np.arange(len(selected)) - np.searchsorted(
                    query_idx[selected], query_idx[selected]
                )
                selected = selected[ranks < _TRIAL_LINKS_PER_QUERY]
                if len(selected):
                    code_diffs = (
                        query_codes[query_idx[selected]] ^ codes[node_idx[selected]]
                    ).ravel()
                    bits = to_binary(
                        code_diffs, np.arange(len(selected) + 1) * CODE_WORDS
                    )
                    sample_columns = {
                        "query": query_ids[query_idx[selected]],
                        "draw": sample_keys[selected],
                    }
                    yield pa.record_batch({**sample_columns, "bits": bits})

    links = map_batches(
        nodes.select("node", "embedding"),
        scan_partition,
        "query bigint, draw bigint, bits binary",
    )
    sampled_links = (
        top_k(links, ["query"], ["draw"], _TRIAL_LINKS_PER_QUERY)
        .toArrow()
        .sort_by("draw")
    )
    return np.frombuffer(
        b"".join(sampled_links["bits"].to_pylist()), np.uint64
    ).reshape(-1, CODE_WORDS)


def _assign_tiles(encoded: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each code to the tiles in which it must be compared.

    A bucket of at most `tile_rows` rows is one tile. A skewed bucket is split into blocks by
    clique, with one tile per pair of blocks that do not share a clique. `side` is 0 when a block
    is compared with itself; otherwise its sign distinguishes the two blocks.
    """
    entries = encoded.selectExpr(
        "node", "clique", "code", "posexplode(buckets) AS (table, bucket)"
    )
    bucket_window = Window.partitionBy("bucket")
    sizes = entries.groupBy("bucket", "clique").count()
    skewed_buckets = sizes.withColumn(
        "blocks", F.ceil(F.col("count") / tile_rows)
    ).select(
        "bucket",
        "clique",
        "blocks",
        sum_preceding_rows("blocks", ["clique"], ["bucket"]).alias("first"),
        F.sum("blocks").over(bucket_window).alias("all_blocks"),
        F.sum("count").over(bucket_window).alias("size"),
    )
    skewed_buckets = skewed_buckets.filter(F.col("size") > tile_rows)
    paired_blocks_expr = f"""CASE
        WHEN blocks IS NULL THEN array(0L)
        WHEN clique = {_NO_CLIQUE} THEN sequence(0L, all_blocks - 1)
        WHEN blocks < all_blocks
            THEN transform(sequence(blocks, all_blocks - 1), step -> (first + step) % all_blocks)
    END"""
    block_assignments = lookup_join(
        entries, skewed_buckets, ["bucket", "clique"], "left"
    ).selectExpr(
        "*",
        "coalesce(first + pmod(node, blocks), 0) AS own",
        f"explode({paired_blocks_expr}) AS other",
    )
    return block_assignments.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "int(sign(own - other)) AS side",
        *("table", "node", "clique", "code"),
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, tables: HammingTables
) -> tuple[np.ndarray, ...]:
    """Return a tile's left and right row indices, and a mask of the pairs it must verify."""
    side = tile["side"].to_numpy()
    cliques = tile["clique"].to_numpy()
    codes = from_binary(tile["code"], np.uint64)[0].reshape(-1, CODE_WORDS)
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    pair_mask = tables.candidates(codes[left], codes[right], tile["table"][0].as_py())
    pair_mask &= (cliques[left, None] != cliques[right]) | (
        cliques[right] == _NO_CLIQUE
    )
    return left, right, pair_mask if side.any() else np.triu(pair_mask, 1)


def _summarise_links(tile: pa.RecordBatch, edges: np.ndarray) -> pa.RecordBatch:
    """Aggregate the edges between a tile's rows into `_LINKS_SCHEMA` rows."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(edges.ravel(), copies[edges[::-1].ravel()], len(nodes)).astype(
        np.int64
    )
    neighbors = nodes[find_min_reachable_nodes(edges, len(nodes))]
    return pa.record_batch(
        {"node": nodes, "neighbor": neighbors, "links": links}
    ).filter(links > 0)


def _clique_links(encoded: DataFrame) -> DataFrame:
    """Return `_LINKS_SCHEMA` rows for clique members. There are at most `MAX_ANCHORS` cliques."""
    members = encoded.filter(F.col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("n")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "hub", "n - copies"
    )
