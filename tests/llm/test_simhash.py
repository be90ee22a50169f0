"""Tests for SimHash and Hamming distance search against brute-force references."""

import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colsight.llm import pigeonhole
from colsight.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    brute_force_components,
    documents,
    min_component_ids,
    generate_prose,
)
from tests.support import NO_BROADCASTS, assert_rows, frame, collect_rows, settings


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def within(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def nodes_frame(spark, fingerprints: np.ndarray):
    return frame(spark, zip(fingerprints.view(np.int64).tolist()), "node bigint")


def generate_clustered_fingerprints(rng: random.Random) -> np.ndarray:
    """Generate a dense cluster near zero, a sparse one near all ones, and random fingerprints."""

    def random_mask(num_set_bits: int, width: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(width), num_set_bits))

    dense = [random_mask(rng.randrange(8), 24) for _ in range(300)]
    sparse = [2**64 - 1 ^ random_mask(rng.randrange(6), 64) for _ in range(200)]
    return np.unique(
        np.array(dense + sparse + [rng.getrandbits(64) for _ in range(99)], np.uint64)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    originals = [generate_prose(rng, 900) for _ in range(4)]
    variants = [
        text + f" {generate_prose(rng, 3 * step)}"
        for text in originals
        for step in range(6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        originals[0].upper(),
        generate_prose(rng, 40_000),
        *["a b c d"] * 20,
    ]
    rng.shuffle(texts)
    null_id_rows = [
        (None, originals[1]),
        (None, "only a null id"),
        (None, "only a null id"),
    ]
    return [
        *enumerate(texts),
        *null_id_rows,
        (-1, "a b c d"),
        (-1, "a b c d"),
        (-1, "A b c d"),
    ]


def test_fingerprints_and_components_match_brute_force(spark, rows):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    ids = [doc_id for doc_id, _ in rows]
    assert within(fingerprints, 2).sum() > within(fingerprints, 0).sum()
    expected = zip(
        ids,
        fingerprints.view(np.int64).tolist(),
        min_component_ids(ids, within(fingerprints, 2)),
    )
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, " Éa\tB\n c ")])
    assert docs.select(simhash() == F.xxhash64(F.lit("Éa b c"))).first()[0]


def test_dedup_keeps_only_first_row_per_component_with_broadcasts_disabled(spark, rows):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    component_by_row = dict(zip(rows, brute_force_components(within(fingerprints, 2))))
    min_id_by_row = dict(
        zip(
            rows,
            min_component_ids([doc_id for doc_id, _ in rows], within(fingerprints, 2)),
        )
    )
    docs = documents(spark, rows)
    with settings(spark, NO_BROADCASTS):
        deduplicated = drop_near_duplicates(docs)
        actual = collect_rows(deduplicated)
    assert deduplicated.columns == docs.columns
    assert sorted(component_by_row[row[:2]] for row in actual) == sorted(
        set(component_by_row.values())
    )
    assert all(
        row == (min_id_by_row[row[:2]], row[1], *["kept"] * len(CONFLICTING_COLUMNS))
        for row in actual
    )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(0, 1024), (2, 40), (5, 1024)])
def test_hamming_links_preserve_connected_components(
    spark, monkeypatch, distance, bucket_rows
):
    # A very low probe cost produces non-uniform thresholds even for a table this small.
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 0.01)
    fingerprints = generate_clustered_fingerprints(random.Random(distance))
    links = pigeonhole.find_hamming_links(
        nodes_frame(spark, fingerprints), len(fingerprints), distance, bucket_rows
    )
    edges = np.array(collect_rows(links), np.int64).reshape(-1, 2).view(np.uint64)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[tuple(np.searchsorted(fingerprints, edges).T)] = True
    assert (
        brute_force_components(adjacency | adjacency.T)
        == brute_force_components(within(fingerprints, distance))
    ).all()


def test_large_corpus_uses_wide_partitions_with_full_recall(spark):
    fingerprints = generate_clustered_fingerprints(random.Random(3))
    index = pigeonhole.PigeonholeIndex.fit(
        nodes_frame(spark, fingerprints), 10**10, distance=2
    )
    assert list(map(len, index.partitions)) == [32, 32]
    thresholds = pigeonhole.allocate_thresholds(index.costs(fingerprints), 2)
    assert len({tuple(column) for column in thresholds.T}) > 1

    batches = index.entries(
        iter([pa.record_batch({"node": fingerprints.view(np.int64)})])
    )
    entries = pa.Table.from_batches(batches).to_pandas()
    candidate_pairs = entries[entries.probing].merge(
        entries[entries.indexed], on="bucket"
    )
    near_pairs = fingerprints.view(np.int64)[np.argwhere(within(fingerprints, 2))]
    assert set(map(tuple, near_pairs)) <= set(
        zip(candidate_pairs.node_x, candidate_pairs.node_y)
    )


def test_allocated_thresholds_are_valid_and_minimize_cost():
    costs = np.random.default_rng(0).random((4, 4, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs, distance=4)
    assert (thresholds.sum(axis=0) == 4 - 4 + 1).all()
    valid_allocations = [
        units for units in itertools.product(range(4), repeat=4) if sum(units) == 5
    ]
    min_costs = np.min(
        [costs[range(4), units].sum(axis=0) for units in valid_allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    assert actual_costs == pytest.approx(min_costs)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    latent_bits = np.tile(rng.integers(2, size=(2000, 4)), 16)
    bits = (latent_bits ^ (rng.random(latent_bits.shape) < 0.2)).astype(float)
    partitions = pigeonhole.group_bits(bits.T @ bits / len(bits), 4)
    assert sorted(sorted(set(partition % 4)) for partition in partitions) == [
        [0],
        [1],
        [2],
        [3],
    ]
