"""Decompress Hadoop deflate, Snappy and LZ4 files, detected by layout as they lack magic bytes."""

import io
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa

_READ_BYTES = 16 * 1024
_ZLIB_HEADERS = (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
_MAX_BLOCK_BYTES = 64 * 1024 * 1024


def open_decompressed(file: pa.NativeFile) -> io.BufferedReader | None:
    """Return a decompressed stream, or None if the format is not recognized.

    Reading from the stream raises an error if the file is corrupt.
    """
    head = file.read_at(_READ_BYTES, 0)
    if head.startswith(_ZLIB_HEADERS) and _is_deflated(head):
        return io.BufferedReader(_ChunkStream(_inflate(file)))
    block_size, compressed_size = (
        int.from_bytes(head[offset : offset + 4], "big") for offset in (0, 4)
    )
    if head == bytes(4) or (
        0 < block_size <= _MAX_BLOCK_BYTES
        and 0 < compressed_size <= 2 * block_size + 32
    ):
        return io.BufferedReader(_ChunkStream(_decompress_blocks(file)))
    return None


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _is_deflated(head: bytes) -> bool:
    """Distinguish deflate data from plain text that happens to start with the zlib header `x^`."""
    if not head.startswith(b"x^"):
        return True
    decompressor = zlib.decompressobj()
    try:
        decompressor.decompress(head)
    except zlib.error:
        return False
    return (
        decompressor.eof
        or len(head) == _READ_BYTES
        or "�" in head.decode(errors="replace")
    )


def _inflate(file: pa.NativeFile) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    while compressed := decompressor.unused_data or file.read(_READ_BYTES):
        if decompressor.eof:
            decompressor = zlib.decompressobj()
        yield decompressor.decompress(compressed)
    if not decompressor.eof:
        raise OSError("The compressed file is cut off.")


def _decompress_blocks(file: pa.NativeFile) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each an uncompressed length followed by length-prefixed chunks."""
    read = partial(_read_exactly, file)
    while file.tell() < file.size():
        remaining_bytes = int.from_bytes(read(4), "big")
        while remaining_bytes:
            decompressed = _decompress_chunk(
                read(int.from_bytes(read(4), "big")), remaining_bytes
            )
            remaining_bytes -= len(decompressed)
            yield decompressed


def _read_exactly(file: pa.NativeFile, count: int) -> bytes:
    if file.tell() + count > file.size():
        raise OSError("The compressed file is cut off.")
    return file.read(count)


def _decompress_chunk(chunk: bytes, max_length: int) -> bytes:
    for codec, get_length in (
        ("snappy", _snappy_uncompressed_length),
        ("lz4_raw", _lz4_uncompressed_length),
    ):
        try:
            if 0 < (length := get_length(chunk)) <= max_length:
                return pa.decompress(chunk, length, codec, asbytes=True)
        except (OSError, IndexError):
            continue
    raise OSError("A compressed block is neither Snappy nor LZ4.")


def _snappy_uncompressed_length(chunk: bytes) -> int:
    varint_end = next(
        (offset for offset, byte in enumerate(chunk[:5]) if byte < 128), -1
    )
    return sum(
        (byte & 127) << 7 * offset
        for offset, byte in enumerate(chunk[: varint_end + 1])
    )


def _lz4_uncompressed_length(chunk: bytes) -> int:
    """Sum the literal and match lengths, since raw LZ4 does not store the uncompressed length."""

    def decode_length(count: int, offset: int) -> tuple[int, int]:
        has_more = count == 15
        while has_more:
            count = count + chunk[offset]
            has_more = chunk[offset] == 255
            offset = offset + 1
        return count, offset

    length, offset = 0, 0
    while True:
        token = chunk[offset]
        literal_length, offset = decode_length(token >> 4, offset + 1)
        if offset + literal_length >= len(chunk):
            return length + literal_length
        match_length, offset = decode_length(token & 15, offset + literal_length + 2)
        length += literal_length + match_length + 4
