"""Compare sets that have no rare members, such as columns drawn from the same vocabulary.

Filtering cannot prune these pairs, so their overlaps are counted directly. Sets are
hash-partitioned into bands, and each pair of bands forms a tile. A pair's overlap is computed
entirely within its tile, so tasks emit only the similar pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.tasks import ship_library
from colsight.workspace import materialize_with_stats

# Each task holds two bands in memory and builds an inverted index on one of them.
MEMBERS_PER_BAND = 4_000_000
PAIRS_PER_BATCH = 100_000

_RESULT_COLUMNS = ["set_id", "size", "other_set_id", "other_size", "shared"]


def find_similar_sets_tiled(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return set pairs from different groups with a Jaccard similarity of at least `threshold`.

    `sets` must have `set_id`, `size`, `group_id` and `members`, an array of the distinct bigints
    that the set could share with another set.
    """
    spark = sets.sparkSession
    materialized = materialize_with_stats(
        sets, members=F.expr("coalesce(sum(size(members)), 0)")
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_bands = max(
        ceil(materialized.figures["members"] / MEMBERS_PER_BAND), isqrt(4 * parallelism)
    )
    banded = materialized.frame.withColumn(
        "band", F.pmod(F.xxhash64("set_id"), num_bands)
    )
    replicated = banded.selectExpr(
        "*", f"explode(sequence(0, {num_bands - 1})) AS across"
    ).selectExpr(
        *banded.columns,
        f"least(band, across) * {num_bands} + greatest(band, across) AS tile",
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        left_band, right_band = divmod(tile["tile"][0].as_py(), num_bands)
        left, right = (
            tile.filter(pc.equal(tile["band"], band))
            for band in (left_band, right_band)
        )
        if len(left) and len(right):
            yield from _to_record_batches(
                _iter_similar_pairs(
                    left, right, threshold, same_band=left_band == right_band
                )
            )

    ship_library(spark)
    tiles = replicated.repartition(num_bands * (num_bands + 1) // 2, "tile").groupBy(
        "tile"
    )
    return tiles.applyInArrow(
        process_tile, ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    )


def _iter_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction, same_band: bool
) -> Iterator[np.ndarray]:
    """Yield an array of result columns for each set in `left` that has matches in `right`."""
    right = right.sort_by([("group_id", "ascending")])
    right_ids, right_sizes, right_groups = (
        right[name].to_numpy() for name in ("set_id", "size", "group_id")
    )
    encoded = pc.list_flatten(right["members"]).combine_chunks().dictionary_encode()
    num_right = len(right)
    # Build an inverted index from member to sets. Each group is contiguous within a posting list.
    row_indices = np.repeat(
        np.arange(num_right), pc.list_value_length(right["members"]).to_numpy()
    )
    index = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * num_right + row_indices
    )
    postings = index % num_right
    posting_offsets = np.searchsorted(
        index, np.arange(len(encoded.dictionary) + 1) * num_right
    )

    left_codes = pc.index_in(
        pc.list_flatten(left["members"]), encoded.dictionary
    ).fill_null(-1)
    left_end_offsets = np.cumsum(pc.list_value_length(left["members"]).to_numpy())
    left_member_lists = np.split(
        left_codes.to_numpy().astype(np.int64), left_end_offsets[:-1]
    )
    left_metadata = (left[name].to_pylist() for name in ("set_id", "size", "group_id"))
    numerator, denominator = threshold.as_integer_ratio()
    for members, set_id, size, group_id in zip(left_member_lists, *left_metadata):
        members = members[members >= 0]
        min_overlap = max(1, -(-size * numerator // denominator))
        if len(members) < min_overlap:
            continue
        group_start, group_end = np.searchsorted(right_groups, [group_id, group_id + 1])
        starts, ends = posting_offsets[members], posting_offsets[members + 1]
        if group_start < group_end:
            skip_starts, skip_ends = (
                index.searchsorted(members * num_right + n)
                for n in (group_start, group_end)
            )
            # Within a single band, probe only later groups so that each pair is emitted once.
            starts, ends = (
                (skip_ends, ends)
                if same_band
                else (np.r_[starts, skip_ends], np.r_[skip_starts, ends])
            )
        hits = np.concatenate(
            [postings[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        overlaps = np.bincount(hits)
        matches = np.flatnonzero(overlaps >= min_overlap)
        matches = matches[
            overlaps[matches] * (numerator + denominator)
            >= (size + right_sizes[matches]) * numerator
        ]
        if len(matches):
            yield np.stack(
                np.broadcast_arrays(
                    set_id,
                    size,
                    right_ids[matches],
                    right_sizes[matches],
                    overlaps[matches],
                )
            )


def _to_record_batches(pair_arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for pairs in pair_arrays:
        buffer.append(pairs)
        num_rows += pairs.shape[1]
        if num_rows >= PAIRS_PER_BATCH:
            yield pa.record_batch(list(np.hstack(buffer)), _RESULT_COLUMNS)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), _RESULT_COLUMNS)
