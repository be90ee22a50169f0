"""Exact Hamming self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to
`distance - m + 1`. Two fingerprints within `distance` are then within the threshold in at least
one partition. Any such allocation is valid, so each fingerprint uses the one that minimises its
estimated candidate count (Qin et al., "GPH: similarity search in Hamming space", ICDE 2018).
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.llm.batches import map_groups, lengths_to_offsets, sum_counts
from colsight.llm.characters import mix_bits
from colsight.operators.graph import find_min_reachable_nodes
from colsight.operators.joins import lookup_join
from colsight.tasks import Batches, map_batches
from colsight.workspace import materialize_with_stats, save

BITS = 64
BUCKET_ROWS = 1024
# Maximum probe radius within a partition; larger distances use more partitions instead.
MAX_PARTITION_THRESHOLD = 2
# Cost of shuffling one probe, measured in candidate verifications.
PROBE_COST = 8
# Histograms are built per slice of a partition, and slices are assumed to be independent.
_SLICE_BITS = 11
_PROBES_PER_STEP = 1024
# `free` is a mask of the bits on which the rows of a bucket may still differ.
_ENTRIES_SCHEMA = (
    "bucket bigint, node bigint, free bigint, indexed boolean, probing boolean"
)


def find_hamming_links(
    nodes: DataFrame, count: int, distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return (node, neighbor) edges that connect all fingerprints within `distance` of each other.

    `nodes` holds `count` distinct fingerprints in its `node` column. Each task reduces its verified
    pairs to a spanning forest, which preserves connected components while emitting few edges for
    dense clusters.

    Buckets larger than `bucket_rows` are split repeatedly by the same principle on their remaining
    bits. Splitting loses no pairs, and it terminates because the fingerprints are distinct.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}.")
    nodes = nodes.select("node")
    index = PigeonholeIndex.fit(nodes, count, distance)

    def split_oversized(batches: Batches) -> Batches:
        return (part for batch in batches for part in _split_buckets(batch, distance))

    entries = map_batches(nodes, index.entries, _ENTRIES_SCHEMA)
    finalized = entries.limit(0)
    while True:
        entries = save(entries)
        bucket_sizes = (
            entries.filter(F.bit_count("free") > distance).groupBy("bucket").count()
        )
        oversized = materialize_with_stats(
            bucket_sizes.filter(F.col("count") > bucket_rows).select("bucket")
        )
        if not oversized.rows:
            break
        finalized = finalized.unionByName(
            lookup_join(entries, oversized, ["bucket"], "anti")
        )
        entries = map_batches(
            lookup_join(entries, oversized, ["bucket"], "semi"),
            split_oversized,
            _ENTRIES_SCHEMA,
        )
    buckets = finalized.unionByName(entries)
    schema = "node bigint, neighbor bigint"
    return map_groups(buckets, "bucket", lambda batch: _verify(batch, distance), schema)


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions and the statistics used to estimate their candidate counts.

    `shares[p][s][d, v]` is the fraction of all fingerprints whose slice `s` of partition `p` is at
    Hamming distance `d` from the value `v`.
    """

    distance: int
    count: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]
    probe_cost: float

    @classmethod
    def fit(cls, nodes: DataFrame, count: int, distance: int) -> "PigeonholeIndex":
        """Compute bit correlations, then histograms, over all fingerprints; both are fixed-size."""

        def count_bit_pairs(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = unpack_bits(_as_uint64(batch["node"])).astype(float)
            counts += (bits.T @ bits).astype(np.int64)

        cooccurrence = sum_counts(nodes, count_bit_pairs, (BITS, BITS)) / max(count, 1)
        # With partitions of log2(count) bits, a bucket holds about one fingerprint.
        target_partitions = min(round(BITS / math.log2(count + 2)), distance + 1)
        partitions = group_bits(
            cooccurrence,
            max(target_partitions, distance // (MAX_PARTITION_THRESHOLD + 1) + 1),
        )
        slices = [
            bits for partition in partitions for bits in _split_bit_partition(partition)
        ]

        def count_slice_values(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = unpack_bits(_as_uint64(batch["node"]))
            for histogram, slice_bits in zip(counts, slices):
                np.add.at(histogram, _bits_to_int(bits, slice_bits), 1)

        histograms = iter(
            sum_counts(nodes, count_slice_values, (len(slices), 2**_SLICE_BITS))
        )
        shares = [
            [_shares_by_distance(next(histograms)) for _ in _split_bit_partition(bits)]
            for bits in partitions
        ]
        return cls(distance, count, partitions, shares, PROBE_COST)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidates plus probe cost, indexed by partition, threshold + 1, fingerprint."""
        bits = unpack_bits(fingerprints)
        radii = range(MAX_PARTITION_THRESHOLD + 1)
        costs = np.zeros((len(self.partitions), len(radii) + 1, len(fingerprints)))
        for cost, partition, shares in zip(costs, self.partitions, self.shares):
            distance_probs = [radius == 0 for radius in radii]
            for slice_bits, table in zip(_split_bit_partition(partition), shares):
                slice_probs = table[:, _bits_to_int(bits, slice_bits)]
                distance_probs = [
                    sum(distance_probs[d] * slice_probs[r - d] for d in range(r + 1))
                    for r in radii
                ]
            probe_counts = np.array(
                [[math.comb(len(partition), radius)] for radius in radii]
            )
            cost[1:] = np.cumsum(
                self.count * np.array(distance_probs) + self.probe_cost * probe_counts,
                axis=0,
            )
        return costs

    def entries(self, batches: Batches) -> Batches:
        """Yield an index entry per fingerprint and partition, plus probes up to its threshold."""
        for batch in batches:
            nodes = _as_uint64(batch["node"])
            thresholds = allocate_thresholds(self.costs(nodes), self.distance)
            for partition, threshold in zip(self.partitions, thresholds):
                mask = _build_bitmask(partition)
                yield _build_entry_batch(
                    _bucket(nodes, mask), nodes, ~mask, True, threshold >= 0
                )
                for radius in range(1, threshold.max() + 1):
                    queries = nodes[threshold >= radius]
                    for flip_mask in map(
                        _build_bitmask, combinations(partition, radius)
                    ):
                        yield _build_entry_batch(
                            _bucket(queries ^ flip_mask, mask),
                            queries,
                            ~mask,
                            False,
                            True,
                        )


def group_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Group correlated bits into near-equal partitions, given how often each pair is set together.

    This concentrates the skew in a few partitions, which threshold allocation can then avoid.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    abs_correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(range(BITS), num_partitions)):
        partition = []
        while len(partition) < size:
            most_correlated = (
                abs_correlation[np.ix_(unassigned, partition or unassigned)]
                .sum(axis=1)
                .argmax()
            )
            partition.append(unassigned.pop(most_correlated))
        partitions.append(np.array(partition))
    return partitions


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Find the cheapest valid thresholds per partition and fingerprint by dynamic programming.

    A threshold of t uses t + 1 units of budget, and the total must be exactly `distance + 1`.
    """
    num_partitions, num_options, num_fingerprints = costs.shape
    budget = distance + 1
    min_costs = np.full((budget + 1, num_fingerprints), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        totals = np.full((num_options, budget + 1, num_fingerprints), np.inf)
        for units in range(min(num_options, budget + 1)):
            totals[units, units:] = min_costs[: budget + 1 - units] + cost[units]
        choices.append(totals.argmin(axis=0))
        min_costs = totals.min(axis=0)
    thresholds = np.empty((num_partitions, num_fingerprints), int)
    remaining = np.full(num_fingerprints, budget)
    for partition in reversed(range(num_partitions)):
        units = choices[partition][remaining, np.arange(num_fingerprints)]
        thresholds[partition], remaining = units - 1, remaining - units
    return thresholds


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each unsigned value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _split_buckets(batch: pa.RecordBatch, distance: int) -> Batches:
    """Split buckets on `distance + 1` parts of their free bits; any match agrees on some part."""
    for free_mask in batch["free"].unique():
        group = batch.filter(batch["free"].to_numpy() == free_mask.as_py())
        buckets, nodes, masks = (
            _as_uint64(group[name]) for name in ("bucket", "node", "free")
        )
        role_flags = [
            group[name].to_numpy(zero_copy_only=False)
            for name in ("indexed", "probing")
        ]
        free_bits = np.flatnonzero(unpack_bits(masks[:1]))
        for part in range(distance + 1):
            mask = _build_bitmask(free_bits[part :: distance + 1])
            yield _build_entry_batch(
                mix_bits(buckets) + _bucket(nodes, mask),
                nodes,
                masks & ~mask,
                *role_flags,
            )


def _verify(batch: pa.RecordBatch, distance: int) -> Batches:
    """Compare every probe with the fingerprints indexed in its bucket."""
    buckets = batch["bucket"].to_numpy()
    nodes, node_idx = np.unique(_as_uint64(batch["node"]), return_inverse=True)
    indexed_rows, probe_rows = (
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False))
        for role in ("indexed", "probing")
    )
    roots = np.arange(len(nodes))
    for chunk_start in range(0, len(probe_rows), _PROBES_PER_STEP):
        probes = probe_rows[chunk_start : chunk_start + _PROBES_PER_STEP]
        bucket_starts = np.searchsorted(buckets[indexed_rows], buckets[probes], "left")
        bucket_sizes = (
            np.searchsorted(buckets[indexed_rows], buckets[probes], "right")
            - bucket_starts
        )
        offsets = lengths_to_offsets(bucket_sizes)
        candidates = indexed_rows[
            np.repeat(bucket_starts - offsets[:-1], bucket_sizes)
            + np.arange(offsets[-1])
        ]
        pairs = node_idx[np.stack([np.repeat(probes, bucket_sizes), candidates])]
        is_match = np.bitwise_count(nodes[pairs[0]] ^ nodes[pairs[1]]) <= distance
        roots = find_min_reachable_nodes(roots[pairs[:, is_match]], len(nodes))[roots]
    is_non_root = roots != np.arange(len(nodes))
    signed_nodes = nodes.view(np.int64)
    yield pa.record_batch(
        {
            "node": signed_nodes[is_non_root],
            "neighbor": signed_nodes[roots[is_non_root]],
        }
    )


def _build_entry_batch(
    buckets: np.ndarray,
    nodes: np.ndarray,
    free_mask: np.ndarray,
    indexed: np.ndarray | bool,
    probing: np.ndarray | bool,
) -> pa.RecordBatch:
    *int_columns, indexed, probing = map(
        np.ascontiguousarray,
        np.broadcast_arrays(buckets, nodes, free_mask, indexed, probing),
    )
    columns = [*(column.view(np.int64) for column in int_columns), indexed, probing]
    return pa.record_batch(columns, ["bucket", "node", "free", "indexed", "probing"])


def _shares_by_distance(histogram: np.ndarray) -> np.ndarray:
    values = np.arange(len(histogram))
    frequencies = histogram / max(histogram.sum(), 1)
    flip_masks = [
        values[np.bitwise_count(values) == radius]
        for radius in range(MAX_PARTITION_THRESHOLD + 1)
    ]
    return np.array(
        [frequencies[values[:, None] ^ masks].sum(axis=1) for masks in flip_masks]
    )


def _bucket(fingerprints: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return mix_bits(mix_bits(fingerprints & mask) + mask)


def _build_bitmask(bits: np.ndarray) -> np.ndarray:
    return np.array([sum(1 << int(bit) for bit in bits)], np.uint64)


def _split_bit_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _SLICE_BITS))


def _bits_to_int(bits: np.ndarray, members: np.ndarray) -> np.ndarray:
    return bits[:, members] @ (1 << np.arange(len(members)))


def _as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
