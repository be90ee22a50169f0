"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

All vectors are range-partitioned by their key on each curve and assigned a position in that order.
A query is compared with the vectors in a window around its own position on every curve, and around
the positions of some adjacent cells. The top candidates from all windows are merged and reranked.
The probe count and window size are tuned to the cheapest setting that meets the target recall on a
sample of the queries. Clustered data needs one narrow window per curve. Unclustered data needs a
fixed fraction of each curve, so its cost is still proportional to queries times rows.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.llm.hilbert import fit_curves
from colsight.llm.tile_search import (
    MATCHES_SCHEMA,
    find_top_matches,
    iter_query_batches,
    search_tiles,
)
from colsight.llm.vectors import (
    to_scaled_matrix,
    deduplicate_vectors,
    sample_node_vectors,
    normalize_rows,
    hash_vector,
)
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import top_k, with_preceding_sums
from colsight.tasks import Batches, map_batches
from colsight.workspace import Measured, materialize_with_stats, save

logger = logging.getLogger(__name__)

# Approximate number of queries, and maximum number of indexed vectors, a task compares at a time.
TILE_ROWS = 4096
# Sentinel `probe` value that marks an entry as an indexed vector rather than a query.
_INDEXED = -1
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for the Hilbert curve search.

    The curves are fitted on at most `sample_rows` vectors. An exact search for at most
    `sample_queries` queries is used to tune the windows to the target `recall`. Each curve gets at
    most `max_probes` windows, each extending at least `min_window` positions in both directions.
    """

    curves: int = 8
    recall: float = 0.96
    min_window: int = 32
    sample_rows: int = 4096
    sample_queries: int = 200
    seed: int = 0
    max_probes: int = 16


class SearchExtent(NamedTuple):
    """The number of `probes` per curve, and the `window` radius scanned around each probe."""

    window: int
    probes: int


def choose_search_extent(
    gaps: np.ndarray, recall: float, min_window: int
) -> SearchExtent:
    """Return the lowest-cost search extent that meets the target `recall`.

    `gaps` has one row per true neighbour, holding its distance from each probe. Shuffling a query
    to one more probe position costs about as much as comparing it with a tile.
    """
    windows = np.quantile(
        np.minimum.accumulate(gaps, axis=1), recall, axis=0, method="higher"
    )
    extents = (
        SearchExtent(max(int(window), min_window), n)
        for n, window in enumerate(windows, 1)
    )
    return min(
        extents, key=lambda extent: extent.probes * (2 * extent.window + TILE_ROWS)
    )


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return the `k` nearest corpus rows for each query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the cosine
    similarity of the original vectors in double precision, with ties broken by the smaller id.
    Rows with the query's own id are excluded, as are rows with a null id or a null, empty, zero or
    non-finite vector. Shorter vectors are zero-padded. Duplicate ids are merged, keeping the
    highest score. If either input has no valid rows, the result is empty.
    """
    query_vectors, corpus_vectors = (
        df.filter("vec_id IS NOT NULL").select(
            F.col("vec_id").cast("bigint"), "embedding", hash_vector()
        )
        for df in (queries, corpus)
    )
    all_vectors = corpus_vectors.unionByName(
        query_vectors.withColumn("vec_id", F.lit(None))
    )
    role_aggs = F.min("vec_id").alias("first_id"), F.max(F.isnull("vec_id")).alias(
        "asks"
    )
    count_aggs = {"asks": F.count_if("asks"), "indexed": F.count("first_id")}
    nodes = deduplicate_vectors(all_vectors, *role_aggs, **count_aggs)
    if not nodes.figures["asks"] or not nodes.figures["indexed"]:
        return corpus.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    # Keep k + 1 candidates at every step, because a query may match itself.
    index = _CurveIndex.build(nodes, k + 1, config)
    query_sample = sample_node_vectors(
        nodes.frame.filter("asks"), nodes.figures["asks"], config.sample_queries
    )
    extent = index.measure_reach(
        query_sample, config.recall, max(config.min_window, k + 1)
    )
    matches = index.search(extent, nodes.figures["indexed"])

    ids_by_node = top_k(
        corpus_vectors.select("node", "vec_id").distinct(), ["node"], ["vec_id"], k + 1
    )
    matched_ids = matches.join(ids_by_node.drop("rank"), "node").select(
        "query", "vec_id", "score"
    )
    candidates = query_vectors.selectExpr("vec_id AS query_id", "node AS query").join(
        matched_ids, "query"
    )
    best_scores = candidates.filter("query_id != vec_id").groupBy("query_id", "vec_id")
    best_scores = best_scores.agg(F.max("score").alias("score"))
    ranked = top_k(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _CurveIndex:
    """The position (`place`) of every indexed vector and query `probe` on each curve."""

    nodes: DataFrame
    places: DataFrame
    dimension: int
    wanted: int

    @classmethod
    def build(
        cls, vectors: Measured, num_neighbors: int, config: CurveSearchConfig
    ) -> "_CurveIndex":
        """Fit the curves on a sample and compute every vector's position on each curve."""
        nodes = vectors.frame
        dimension = vectors.figures["dimension"]
        sample = sample_node_vectors(nodes, vectors.rows, config.sample_rows)[
            "embedding"
        ]
        curves = fit_curves(
            normalize_rows(to_scaled_matrix(sample, dimension)),
            config.curves,
            config.seed,
        )
        # Any more probes would cost more than a full scan, regardless of window size.
        num_probes = min(
            config.max_probes, max(vectors.rows // (config.curves * TILE_ROWS), 1)
        )

        def build_entries(
            node_ids: pa.Array, curve_id: int, probe: int, keys: np.ndarray
        ) -> pa.RecordBatch:
            constants = {
                "curve": np.full(len(node_ids), curve_id),
                "probe": np.full(len(node_ids), probe),
            }
            return pa.record_batch({**constants, "key": keys, "node": node_ids})

        def compute_curve_keys(batches: Batches) -> Batches:
            for batch in batches:
                normalized = normalize_rows(
                    to_scaled_matrix(batch["embedding"], dimension)
                )
                corpus_idx, query_idx = (
                    np.flatnonzero(batch[role]) for role in ("indexed", "asks")
                )
                node_ids = batch["node"]
                for curve_id, curve in enumerate(curves):
                    yield build_entries(
                        node_ids.take(corpus_idx),
                        curve_id,
                        _INDEXED,
                        curve.keys(normalized[corpus_idx]),
                    )
                    for probe, keys in enumerate(
                        curve.probe_keys(normalized[query_idx], num_probes)
                    ):
                        yield build_entries(
                            node_ids.take(query_idx), curve_id, probe, keys
                        )

        flagged_nodes = nodes.selectExpr(
            "node", "embedding", "isnotnull(first_id) AS indexed", "asks"
        )
        schema = "curve bigint, probe bigint, key bigint, node bigint"
        entries = save(map_batches(flagged_nodes, compute_curve_keys, schema))
        is_indexed = (F.col("probe") == _INDEXED).cast("int")
        positions = with_preceding_sums(
            entries, ["key", "node", "probe"], ["curve"], place=is_indexed
        )
        return cls(nodes, save(positions.drop("key")), dimension, num_neighbors)

    def measure_reach(
        self, query_sample: pa.RecordBatch, recall: float, min_window: int
    ) -> SearchExtent:
        """Estimate the cheapest search extent from the exact neighbours of sampled queries."""
        dimension, k = self.dimension, self.wanted

        def search_exact(batches: Batches) -> Batches:
            for batch in batches:
                yield from (
                    find_top_matches(queries, batch, dimension, k)
                    for queries in iter_query_batches(query_sample)
                )

        ground_truth = self._merge(
            map_batches(
                self.nodes.filter("first_id IS NOT NULL"), search_exact, MATCHES_SCHEMA
            )
        )
        # Both broadcasts hold at most `k` rows per sampled query, curve and probe.
        pairs = F.broadcast(
            ground_truth.filter("query != node").select("query", "node")
        )
        probes = self.places.filter(F.col("probe") != _INDEXED)
        origins = probes.selectExpr(
            "curve", "probe", "node AS query", "place AS origin"
        )
        joined = self._indexed().join(
            F.broadcast(origins.join(pairs, "query")), ["curve", "node"]
        )
        group_keys = ["query", "node", "probe"]
        min_gaps = (
            joined.groupBy(*group_keys)
            .agg(F.expr("min(abs(place - origin)) AS gap"))
            .toArrow()
        )
        if not len(min_gaps):
            return SearchExtent(min_window, 1)
        gaps = min_gaps.sort_by([(key, "ascending") for key in group_keys])[
            "gap"
        ].to_numpy()
        gaps = gaps.reshape(-1, len(min_gaps["probe"].unique()))
        extent = choose_search_extent(gaps, recall, min_window)
        sampled_recall = (gaps[:, : extent.probes] <= extent.window).any(axis=1).mean()
        logger.info(
            "Windows of %d around %d probes have a sampled recall of %.3f",
            *extent,
            sampled_recall,
        )
        return extent

    def search(self, extent: SearchExtent, num_indexed: int) -> DataFrame:
        """Return each query's top matches from the curve pages that its windows overlap."""
        page_keys = ["curve", "page"]
        page_size = min(max(extent.window // 2, 1), TILE_ROWS)
        first_page = f"greatest(place - {extent.window}, 0) div {page_size}"
        last_page = f"least(place + {extent.window}, {num_indexed - 1}) div {page_size}"
        probes = self.places.filter(F.col("probe").between(0, extent.probes - 1))
        pages_expr = f"explode(sequence({first_page}, {last_page})) AS page"
        query_pages = probes.selectExpr("curve", pages_expr, "node").distinct()
        # Salt hot pages to limit skew: replicate the page and spread its queries across the copies.
        num_salts = F.ceil(F.count("*") / TILE_ROWS).alias("copies")
        salt_counts = materialize_with_stats(
            query_pages.groupBy(*page_keys).agg(num_salts)
        )
        corpus_pages = self._indexed().withColumn(
            "page", F.expr(f"place div {page_size}")
        )

        def assign_tiles(df: DataFrame, salt_expr: str, is_query: bool) -> DataFrame:
            salted = lookup_join(df, salt_counts, page_keys).withColumn(
                "copy", F.expr(salt_expr)
            )
            tile = F.xxhash64(*page_keys, "copy").alias("tile")
            return salted.select(tile, "node", F.lit(is_query).alias("visits"))

        corpus_tiles = assign_tiles(
            corpus_pages, "explode(sequence(0L, copies - 1))", is_query=False
        )
        tiles = corpus_tiles.union(
            assign_tiles(query_pages, "pmod(node, copies)", is_query=True)
        )
        return self._merge(
            search_tiles(tiles, self.nodes, self.dimension, self.wanted).distinct()
        )

    def _indexed(self) -> DataFrame:
        return self.places.filter(F.col("probe") == _INDEXED).drop("probe")

    def _merge(self, matches: DataFrame) -> DataFrame:
        return top_k(
            matches, ["query"], [F.desc("score"), "first_id", "node"], self.wanted
        )
