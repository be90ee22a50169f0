"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each task packs its own partition in size-bounded groups, so tokens are never shuffled.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.llm.batches import (
    from_binary,
    lengths_to_offsets,
    rebatch_by_size,
    to_binary,
    encode_utf8,
)
from colsight.llm.tokens import Encoder
from colsight.tasks import Batches, map_batches

GROUP_BYTES = 8 * 1024 * 1024
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class Span(NamedTuple):
    """A contiguous range of tokens within a group's concatenated documents."""

    length: int
    position: int


class Window(NamedTuple):
    """The spans packed into one sequence, and their total length."""

    load: int
    spans: list[Span]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    max_padding: float = 0.01,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most `capacity` tokens.

    Each output row is one piece: `length` tokens from position `start` of a document with
    `doc_tokens` tokens, placed at `offset` in `sequence_id`. `ids` holds the token ids as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Long documents fill whole sequences first. A document's remainder is split further only if
    keeping it whole would push its group's padding fraction above `max_padding`. A group is about
    `group_bytes` of text.

    Null or empty text yields only the end-of-document token. Duplicate rows, and rows with a null
    or duplicate `doc_id`, are each packed in full. Ties are broken by position. Other columns are
    ignored, and empty input gives empty output.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1."
        )

    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for group in rebatch_by_size(batches, "text", group_bytes):
            token_ids, doc_offsets = from_binary(
                encoder.encode(group["text"]), encoder.dtype
            )
            windows = plan_windows(np.diff(doc_offsets).tolist(), capacity, max_padding)
            np.random.default_rng(next_sequence_id).shuffle(windows)
            yield _pieces(
                windows, next_sequence_id, group["doc_id"], token_ids, doc_offsets
            )
            next_sequence_id += len(windows)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    # Sort deterministically so that a retried task produces the same sequences.
    return map_batches(
        texts.sortWithinPartitions(F.xxhash64("doc_id"), "text"),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, `n_tokens` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def plan_windows(lengths: list[int], capacity: int, max_padding: float) -> list[Window]:
    """Pack documents of the given lengths into windows of at most `capacity` tokens.

    The window count starts at its lower bound and increases until differencing leaves no window
    over capacity. If it reaches the limit set by `max_padding`, the overflow is split off and
    redistributed instead.
    """
    full_windows, remainders = [], []
    for position, length in zip(lengths_to_offsets(lengths).tolist(), lengths):
        end = position + length - length % capacity
        full_windows += [
            Window(capacity, [Span(capacity, start)])
            for start in range(position, end, capacity)
        ]
        if length % capacity:
            remainders.append(Span(length % capacity, end))
    if not remainders:
        return full_windows

    num_windows = math.ceil(sum(span.length for span in remainders) / capacity)
    max_windows = int(sum(lengths) / (1 - max_padding) / capacity) - len(full_windows)
    while True:
        windows = partition_by_differencing(remainders, num_windows)
        overflow = sum(max(window.load - capacity, 0) for window in windows)
        if not overflow or num_windows >= max_windows:
            return full_windows + _redistribute_overflow(windows, num_windows, capacity)
        num_windows = min(
            max_windows,
            num_windows + max(math.ceil(overflow / capacity), num_windows // 100),
        )


def partition_by_differencing(spans: list[Span], num_windows: int) -> list[Window]:
    """Partition spans into at most `num_windows` windows of nearly equal load.

    Each span starts as its own partial partition. The two partitions with the largest gap between
    maximum and minimum load are merged, pairing high-load windows with low-load ones, until one
    remains (Karmarkar and Karp, "The differencing method of set partitioning", 1982). Empty
    windows are not stored, so the cost of a merge scales with its smaller side.
    """
    partitions = [
        (-span.length, span.position, span.length, [Window(span.length, [span])])
        for span in spans
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, first = heapq.heappop(partitions)
        _, _, other_max_load, second = heapq.heappop(partitions)
        merged, smaller = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        num_empty = min(num_windows - len(merged), len(smaller))
        least_loaded = [Window(0, []) for _ in range(num_empty)]
        least_loaded += [heapq.heappop(merged) for _ in range(len(smaller) - num_empty)]
        max_load = max(max_load, other_max_load)
        for target, source in zip(least_loaded, sorted(smaller, reverse=True)):
            target.spans.extend(source.spans)
            heapq.heappush(merged, Window(target.load + source.load, target.spans))
            max_load = max(max_load, target.load + source.load)
        load_gap = max_load - (merged[0].load if len(merged) == num_windows else 0)
        heapq.heappush(partitions, (-load_gap, tiebreaker, max_load, merged))
    return partitions[0][-1]


def _redistribute_overflow(
    windows: list[Window], num_windows: int, capacity: int
) -> list[Window]:
    """Move tokens that exceed `capacity` from the longest spans to the least-loaded windows."""
    packed = [Window(0, []) for _ in range(num_windows - len(windows))]
    overflow = []
    for load, spans in windows:
        spans = sorted(spans)
        while load > capacity:
            length, position = spans.pop()
            num_retained = max(length - (load - capacity), 0)
            if num_retained:
                spans.append(Span(num_retained, position))
            overflow.append(Span(length - num_retained, position + num_retained))
            load -= length - num_retained
        packed.append(Window(load, spans))
    heapq.heapify(packed)
    for length, position in sorted(overflow, reverse=True):
        while length:
            load, spans = packed[0]
            num_moved = min(length, capacity - load)
            heapq.heapreplace(
                packed, Window(load + num_moved, [*spans, Span(num_moved, position)])
            )
            length = length - num_moved
            position = position + num_moved
    return [window for window in packed if window.load]


def _pieces(
    windows: list[Window],
    first_sequence_id: int,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
) -> pa.RecordBatch:
    lengths, positions = np.array(
        [span for window in windows for span in window.spans]
    ).T
    sequence_idx = np.repeat(
        np.arange(len(windows)), [len(window.spans) for window in windows]
    )
    doc_idx = np.searchsorted(doc_offsets, positions, side="right") - 1
    piece_offsets = np.append(np.sort(positions), len(token_ids))
    sequence_starts = lengths_to_offsets([window.load for window in windows])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": positions - doc_offsets[doc_idx],
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": lengths_to_offsets(lengths)[:-1] - sequence_starts[sequence_idx],
            "ids": to_binary(token_ids.astype("<u4"), piece_offsets).take(
                np.searchsorted(piece_offsets, positions)
            ),
        }
    )
