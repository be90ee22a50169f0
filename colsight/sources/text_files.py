"""Read lines from text files in splits, inside Spark tasks.

Spark's built-in text reader skips names that start with `_` or `.`, fails on names with a colon,
infers the codec from the extension and drops a leading U+FEFF. Downloaded files hit all of these
cases, so tasks open files by name and detect compression from the file content.
"""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from colsight.sources.hadoop_codecs import open_decompressed
from colsight.storage import Listing, num_tasks_for_files, resolve_filesystem
from colsight.tasks import Batches, map_batches

CHUNK_BYTES = 8 * 1024 * 1024
_FIRST_CHUNK_BYTES = 64 * 1024
_LINE_FEED, _RETURN = b"\n\r"
# Magic bytes that identify each compression codec.
_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}


class Lines(NamedTuple):
    """Complete lines with their terminators. Line `i` is `content[bounds[i]:bounds[i + 1]]`.

    `content` starts at byte `position` of the text. Its first `owned` lines start in the split.
    """

    position: int
    content: bytes
    bounds: np.ndarray
    owned: int


class Split(NamedTuple):
    """A byte range of a file. Each line belongs to the split in which it starts.

    Compressed files are not splittable, so their first split owns all of their lines.
    """

    files: fs.FileSystem
    path: str
    start: int
    end: float

    def lines(self, returns_break: bool = False) -> Iterator[Lines]:
        """Lazily yield the split's lines, continuing past its end until the caller stops.

        A line ends at a line feed or, if `returns_break` is set, at a lone carriage return.
        """
        with self._open() as (stream, end):
            position, buffer, chunk_size = (
                max(self.start - 1, 0),
                [],
                _FIRST_CHUNK_BYTES,
            )
            skip_lines = int(self.start > 0)
            while stream is not None and (
                (chunk := stream.read(chunk_size)) or any(buffer)
            ):
                chunk_size = min(4 * chunk_size, CHUNK_BYTES)
                buffer.append(chunk)
                if (
                    chunk
                    and b"\n" not in chunk
                    and not (returns_break and b"\r" in chunk)
                ):
                    continue
                content = b"".join(buffer)
                bounds = _line_bounds(content, returns_break, is_last=not chunk)
                if len(bounds) > 1:
                    bounds, skip_lines = bounds[skip_lines:], 0
                    owned = int(np.searchsorted(position + bounds[:-1], end))
                    yield Lines(position, content, bounds, owned)
                position, buffer = position + int(bounds[-1]), [content[bounds[-1] :]]

    def own_lines(self, returns_break: bool = False) -> Iterator[Lines]:
        """Yield only the lines that start in this split."""
        for lines in self.lines(returns_break):
            yield lines._replace(bounds=lines.bounds[: lines.owned + 1])
            if lines.owned < len(lines.bounds) - 1:
                return

    @contextmanager
    def _open(self) -> Iterator[tuple[pa.NativeFile | BinaryIO | None, float]]:
        """Yield a stream positioned one byte before the split, and the split's end offset in it."""
        with self.files.open_input_file(self.path) as file:
            header = file.read(16)
            codec = next(
                (
                    name
                    for name, magic in _SIGNATURES.items()
                    if re.match(magic, header)
                ),
                None,
            )
            decompressed = (
                pa.CompressedInputStream(file, codec)
                if codec
                else open_decompressed(file)
            )
            file.seek(max(self.start - 1, 0))
            if decompressed is None:
                yield file, self.end
            else:
                yield None if self.start else decompressed, math.inf


def split_bytes(listing: Listing) -> int:
    """The size of a split, which is `spark.sql.files.maxPartitionBytes`."""
    return listing.frame.sparkSession._jconf.filesMaxPartitionBytes()


def plan_splits(listing: Listing) -> DataFrame:
    """Return one row per split with its `start` and `end` offsets. Empty files have no splits."""
    split_size = split_bytes(listing)
    start_expr = f"explode(sequence(0L, size - 1, {split_size}L)) AS start"
    splits = listing.frame.filter("size > 0").selectExpr(
        "file_name", "size", start_expr
    )
    return splits.selectExpr("*", f"least(start + {split_size}L, size) AS end")


def map_splits(
    listing: Listing,
    splits: DataFrame,
    read_split: Callable[[Split, dict], Iterator[dict[str, pa.Array]]],
    schema: str,
) -> DataFrame:
    """Apply `read_split` to each split and its row, prepending `file_name` to the output."""
    filesystem, root = resolve_filesystem(splits.sparkSession, listing.folder)

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            split = Split(
                filesystem, f"{root}/{row['file_name']}", row["start"], row["end"]
            )
            for output_batch in map(pa.record_batch, read_split(split, row)):
                file_names = pa.repeat(
                    pa.scalar(row["file_name"], pa.string()), len(output_batch)
                )
                buffer.append(output_batch.add_column(0, "file_name", file_names))
                if (
                    buffered_bytes := buffered_bytes + buffer[-1].nbytes
                ) >= CHUNK_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    num_tasks = num_tasks_for_files(
        splits.sparkSession, listing.count
    ) + listing.size // split_bytes(listing)
    repartitioned = splits.repartition(num_tasks, "file_name", "start")
    return map_batches(repartitioned, read_partition, f"file_name string, {schema}")


def cut(content: bytes, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `content` between consecutive offsets in `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def slice_lines(content: bytes, bounds: np.ndarray) -> pa.Array:
    """Slice `content` like `cut`, stripping a trailing LF, CRLF or CR from each slice."""
    data = np.frombuffer(content, np.uint8)
    starts = bounds[:-1]
    ends = bounds[1:]
    for terminator in (_LINE_FEED, _RETURN):
        ends = ends - ((ends > starts) & (data[ends - 1] == terminator))
    interleaved_bounds = np.append(np.column_stack([starts, ends]), bounds[-1])
    return cut(content, interleaved_bounds).take(np.arange(0, 2 * len(starts), 2))


def _line_bounds(content: bytes, returns_break: bool, is_last: bool) -> np.ndarray:
    data = np.frombuffer(content, np.uint8)
    is_end = data == _LINE_FEED
    if returns_break:
        is_end[:-1] |= (data[:-1] == _RETURN) & (data[1:] != _LINE_FEED)
    is_end[-1] |= is_last
    return np.concatenate([[0], np.flatnonzero(is_end) + 1])
