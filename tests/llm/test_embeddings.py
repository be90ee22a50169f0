"""Test nearest-neighbor search and embedding deduplication against brute-force results."""

import itertools
import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colsight.llm import binary_codes, tile_search
from colsight.llm.embedding_dedup import (
    CodeSearchConfig,
    find_anchors,
    near_duplicate_vectors,
)
from colsight.llm.hilbert import fit_curves, hilbert_index
from colsight.llm.neighbors import (
    CurveSearchConfig,
    SearchExtent,
    choose_search_extent,
    nearest_neighbors,
)
from colsight.llm.vectors import generate_random_rotation, normalize_rows
from tests.llm.corpus import INVALID_VECTORS, embeddings_frame, min_component_ids
from tests.support import assert_rows, collect_rows


def sample_near_centers(
    rng: np.random.Generator, centers: np.ndarray, noise: float
) -> np.ndarray:
    return normalize_rows(
        normalize_rows(centers) + noise * normalize_rows(rng.normal(size=centers.shape))
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("noise", "widest"), [(0.3, 60), (9.0, 1000)])
def test_search_window_adapts_to_data_and_meets_recall_target(
    spark, caplog, monkeypatch, noise, widest
):
    monkeypatch.setattr("colsight.llm.neighbors.TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    vectors = sample_near_centers(
        rng, np.repeat(rng.normal(size=(150, 32)), 20, axis=0), noise
    )
    scaled = vectors * rng.uniform(0.1, 9, (len(vectors), 1))
    corpus_df = embeddings_frame(spark, enumerate(scaled.tolist()))
    with caplog.at_level(logging.INFO, "colsight.llm.neighbors"):
        config = CurveSearchConfig(sample_queries=60, sample_rows=500, min_window=1)
        actual = collect_rows(
            nearest_neighbors(corpus_df.where("vec_id % 10 = 0"), corpus_df, 5, config)
        )
    assert caplog.records[-1].args[0] < widest

    cosines = vectors @ vectors.T
    expected = {
        (query, n)
        for query in range(0, 3000, 10)
        for n in np.argsort(-cosines[query])[1:6]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(query, n) for query, _, n, _ in actual}) >= 0.9 * len(
        expected
    )
    assert all(abs(score - cosines[query, n]) < 1e-12 for query, _, n, score in actual)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_multi_probe_search_meets_recall_target_with_fewer_comparisons(
    spark, monkeypatch
):
    vectors = normalize_rows(np.random.default_rng(6).normal(size=(8000, 48)))
    corpus_df = embeddings_frame(spark, enumerate(vectors.tolist()))
    expected = {
        (q, n)
        for q in range(0, 8000, 100)
        for n in np.argsort(-vectors @ vectors[q])[1:6]
    }
    comparison_counts = []

    def search_tiles_spy(assignments_df, *args):
        pair_count = F.expr("count_if(visits) * count_if(NOT visits) AS pairs")
        comparison_counts.append(
            assignments_df.groupBy("tile")
            .agg(pair_count)
            .agg(F.sum("pairs"))
            .first()[0]
        )
        return tile_search.search_tiles(assignments_df, *args)

    monkeypatch.setattr("colsight.llm.neighbors.TILE_ROWS", 8)
    monkeypatch.setattr("colsight.llm.neighbors.search_tiles", search_tiles_spy)
    for max_probes in (1, 16):
        config = CurveSearchConfig(min_window=1, max_probes=max_probes)
        neighbors_df = nearest_neighbors(
            corpus_df.where("vec_id % 100 = 0"), corpus_df, 5, config
        )
        assert len(
            expected & set(collect_rows(neighbors_df.select("query_id", "vec_id")))
        ) >= 0.95 * len(expected)
    assert comparison_counts[1] < 0.7 * comparison_counts[0] and comparison_counts[
        1
    ] < 80 * len(vectors)


@pytest.mark.parametrize(("dimension", "count"), [(1, 2), (2, 4), (40, 16)])
def test_probe_keys_are_unique_and_start_with_vector_key(dimension, count):
    unit_vectors = normalize_rows(
        np.random.default_rng(7).normal(size=(200, dimension))
    )
    (curve,) = fit_curves(unit_vectors, 1, seed=0)
    keys = np.array(curve.probe_keys(unit_vectors, 16))
    assert (keys[0] == curve.keys(unit_vectors)).all()
    assert {len(set(probes)) for probes in keys.T.tolist()} == {count}


def test_extra_probe_is_used_only_when_it_reduces_search_cost():
    gaps = np.array([[1, 900], [900, 2]])
    assert choose_search_extent(gaps, recall=1, min_window=5) == SearchExtent(
        window=900, probes=1
    )
    assert choose_search_extent(gaps * 10, recall=1, min_window=5) == SearchExtent(
        window=20, probes=2
    )


def test_sketch_pruning_preserves_exact_neighbors_among_near_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("colsight.llm.neighbors.TILE_ROWS", 100)
    rng = np.random.default_rng(4)
    clusters = [
        sample_near_centers(rng, rng.normal(size=(1, 16)).repeat(150, 0), s)
        for s in (1e-4, 0.02, 0.2, 9)
    ]
    vectors = np.vstack(clusters)
    corpus_df = embeddings_frame(spark, enumerate(vectors.tolist()))
    exhaustive_config = CurveSearchConfig(curves=2, min_window=len(vectors))
    neighbors_df = nearest_neighbors(
        corpus_df.where("vec_id % 3 = 0"), corpus_df, 5, exhaustive_config
    )
    ranked_ids = np.argsort(-vectors @ vectors.T)[:, :6].tolist()
    expected = [
        (n, rank, ranked_ids[n][rank]) for n in range(0, 600, 3) for rank in range(1, 6)
    ]
    assert_rows(neighbors_df.drop("score"), expected)


@pytest.mark.parametrize(("noise", "crowded"), [(1e-3, True), (9.0, False)])
def test_shortlists_have_bounded_size_and_valid_distance_bounds(noise, crowded):
    rng = np.random.default_rng(5)
    vectors = sample_near_centers(rng, rng.normal(size=(1, 32)).repeat(1000, 0), noise)
    nodes = pa.record_batch({"node": np.arange(1000), "embedding": list(vectors)})
    tile = tile_search.compute_sketches(nodes, 32).append_column(
        "tile", np.zeros(1000, np.int64)
    )
    candidates = tile_search.build_shortlists(tile[:100], tile, wanted=5).to_pandas()
    distances = np.linalg.norm(
        vectors[candidates["query"]] - vectors[candidates["node"]], axis=1
    )
    assert ((candidates["near"] < distances) & (distances < candidates["far"])).all()
    assert 500 <= len(candidates) < 1200 and (candidates["crowded"] == crowded).all()


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    duplicates = [(n, [3.0, 4.0]) for n in range(100, 400)]
    edge_cases = [
        (1, [3 * 2.0**700, 4 * 2.0**700]),
        (2, [-1.0]),
        (2, [-1.0]),
        (None, [-1.0, 0.0]),
    ]
    corpus_df = embeddings_frame(
        spark, [*duplicates, *edge_cases, *enumerate(INVALID_VECTORS, 10)]
    )
    neighbors_df = nearest_neighbors(
        corpus_df.where("vec_id IN (2, 10, 12, 100, 399)"), corpus_df, k=2
    )
    assert_rows(
        neighbors_df,
        [
            (2, 1, 1, -0.6),
            (2, 2, 100, -0.6),
            (100, 1, 1, 1.0),
            (100, 2, 101, 1.0),
            (399, 1, 1, 1.0),
            (399, 2, 100, 1.0),
        ],
    )


def test_out_of_corpus_query_returns_all_candidates_when_fewer_than_k(spark):
    queries_df = embeddings_frame(spark, [(9, [0.0, 2.0])])
    corpus_df = embeddings_frame(spark, [(1, [1.0, 0.0])])
    assert_rows(nearest_neighbors(queries_df, corpus_df), [(9, 1, 1, 0.0)])


def test_degrees_and_components_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(1)
    center = rng.normal(size=(1, 24))
    core_points = sample_near_centers(rng, center.repeat(150, 0), 0.05)
    border_points = sample_near_centers(rng, center.repeat(30, 0), 0.17)
    pairs = sample_near_centers(rng, rng.normal(size=(40, 24)).repeat(2, 0), 0.05)
    vectors = np.vstack(
        [
            core_points,
            border_points,
            pairs,
            pairs[:1].repeat(90, 0),
            core_points[:1],
            -core_points[:1],
        ]
    )
    assert len(find_anchors(np.vstack([core_points, pairs]), 0.95)[0]) == 1
    ids = [*rng.permutation(len(vectors) - 2).tolist(), None, None]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 1000))
    corpus_df = embeddings_frame(spark, [*zip(ids, vectors.tolist()), *invalid_rows])

    actual_df = near_duplicate_vectors(
        corpus_df, 0.95, CodeSearchConfig(0.9999, bucket_rows=16, tile_rows=12)
    )

    adjacency = vectors @ vectors.T >= 0.95
    expected = zip(
        ids, (adjacency.sum(axis=1) - 1).tolist(), min_component_ids(ids, adjacency)
    )
    assert_rows(
        actual_df, [*expected, *((vec_id, 0, vec_id) for vec_id, _ in invalid_rows)]
    )


def test_matches_pairs_just_above_threshold_and_rejects_pairs_just_below(spark):
    rng = np.random.default_rng(2)
    # Add a strong common direction to mimic real embeddings.
    base_vectors = normalize_rows(rng.normal(size=(600, 48)) + 1)
    noise = rng.normal(size=base_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(600) < 400, 0.950001, 0.949999)[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    corpus_df = embeddings_frame(spark, enumerate(vectors.tolist()))
    actual = sorted(
        collect_rows(
            near_duplicate_vectors(corpus_df, 0.95, CodeSearchConfig(bucket_rows=8))
        )
    )
    assert sum(row[1:] == (1, row[0] - 600) for row in actual[600:1000]) >= 0.97 * 400
    assert all(row[1:] == (0, row[0]) for row in actual[1000:])


@pytest.mark.parametrize("differing_axes", [768, 32])
def test_matches_high_dimensional_pairs_differing_along_high_variance_axes(
    spark, differing_axes
):
    rng = np.random.default_rng(8)
    # Variance decays across dimensions, as it does in text embeddings.
    base_vectors, offsets = rng.normal(size=(2, 600, 768)) / np.sqrt(np.arange(1, 769))
    base_vectors = normalize_rows(base_vectors)
    offsets = offsets * (np.arange(768) < differing_axes)
    orthogonal = normalize_rows(
        offsets - (offsets * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    vectors = np.vstack(
        [base_vectors, 0.9501 * base_vectors + np.sqrt(1 - 0.9501**2) * orthogonal]
    )
    corpus_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(1200), "embedding": list(vectors)})
    )

    actual = sorted(
        collect_rows(
            near_duplicate_vectors(corpus_df, 0.95, CodeSearchConfig(bucket_rows=8))
        )
    )

    counts = np.array(actual)[:, 1]
    expected_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert int(counts.sum()) >= 0.99 * int(expected_counts.sum())
    assert (counts <= expected_counts).all()


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(3)
    sample = normalize_rows(rng.normal(size=(1000, 16)) * np.linspace(0.2, 3, 16) + 2)
    centered = sample - sample.mean(axis=0)
    initial_rotation = generate_random_rotation(rng, 16)
    learned_rotation = binary_codes.learn_rotation(centered, initial_rotation)
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert (
        np.abs(centered @ learned_rotation).sum()
        > 1.02 * np.abs(centered @ initial_rotation).sum()
    )
    codes = binary_codes.Quantizer.fit(sample, rng).encode(sample)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.15
    )
