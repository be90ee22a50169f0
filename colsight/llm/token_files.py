"""Read and write a corpus as entropy-coded token ids in independently decodable blocks.

A corpus directory contains:

- `frequencies.bin`: the frequency table shared by all blocks, computed over the whole corpus;
- `shard-<number>.rans`: concatenated blocks, with documents in ascending `doc_id` order;
- `checkpoints/`: one Parquet row per block, with its offsets in the shard and the token stream.
  It is written last, so its presence marks the corpus as complete.

Block layout (little-endian): `_HEADER`, one `_DOCUMENT_DTYPE` record per document, the 64-bit lane
states, the 32-bit code words, and a CRC-32 of all preceding bytes.
"""

import math
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.llm.batches import (
    from_binary,
    lengths_to_offsets,
    rebatch_by_size,
    sum_counts,
    to_binary,
    encode_utf8,
)
from colsight.llm.rans import FrequencyTable
from colsight.llm.tokens import Encoder
from colsight.operators.ranking import with_preceding_sums
from colsight.storage import exists, resolve_filesystem
from colsight.tasks import Batches, map_batches
from colsight.workspace import materialize_with_stats, save

SHARD_TOKENS = 2**24
BLOCK_TOKENS = 2**21

_MAGIC = b"rAN1"
# Magic, frequency table CRC-32, CRC-32 of the token ids as uint32, document count, lane count.
_HEADER = struct.Struct("<4sIIII")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "<u4"), ("n_tokens", "<u4")]
)
_CHECKSUM = struct.Struct("<I")
_BLOCKS_SCHEMA = "shard bigint, byte_offset bigint, byte_count bigint, n_tokens bigint"


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    corpus_dir: str,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize the full `text` of every row and write the token ids to a new corpus directory.

    A null or empty text is encoded as just the end token. Null `doc_id` values sort first; rows
    with the same `doc_id` are all written, ordered by a hash of their token ids. Other columns are
    ignored. Documents are never split across blocks, so a very long one produces an oversized
    block. Empty input produces a corpus with no blocks.
    """
    spark = docs.sparkSession
    if exists(spark, corpus_dir):
        raise FileExistsError(f"{corpus_dir} exists already")
    bytes_per_token = encoder.dtype.itemsize

    def tokenize(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", 4 * block_tokens):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    def count_tokens(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(counts, from_binary(batch["ids"], encoder.dtype)[0], 1)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    # Tiebreakers let a shard boundary fall anywhere within a run of equal or null `doc_id` values.
    tiebreakers = {
        "content": F.xxhash64("ids"),
        "arrival": F.monotonically_increasing_id(),
    }
    tokenized = map_batches(texts, tokenize, "doc_id bigint, ids binary")
    encoded = materialize_with_stats(tokenized.withColumns(tiebreakers), as_table=True)
    counts = sum_counts(encoded.frame.select("ids"), count_tokens, (encoder.id_count,))
    table = FrequencyTable.from_counts(counts)

    fs, root = resolve_filesystem(spark, corpus_dir)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/frequencies.bin") as stream:
        stream.write(table.to_bytes())

    def write_shard(batches: Batches) -> Batches:
        # Retries are idempotent: every attempt writes the same bytes and commits by renaming.
        shard = TaskContext.get().partitionId()
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        block_metadata = []
        with fs.open_output_stream(temp_path) as stream:
            for batch in rebatch_by_size(
                batches, "ids", bytes_per_token * block_tokens
            ):
                token_ids, offsets = from_binary(batch["ids"], encoder.dtype)
                block = encode_block(table, batch["doc_id"], token_ids, offsets)
                location = {
                    "shard": shard,
                    "byte_offset": stream.tell(),
                    "byte_count": len(block),
                }
                block_metadata.append({**location, "n_tokens": len(token_ids)})
                stream.write(block)
        fs.move(temp_path, _shard_path(root, shard))
        if block_metadata:
            yield pa.RecordBatch.from_pylist(block_metadata)

    num_shards = max(1, math.ceil(encoded.size / (bytes_per_token * shard_tokens)))
    partitioned = encoded.frame.repartitionByRange(num_shards, "doc_id", *tiebreakers)
    ordered = partitioned.sortWithinPartitions("doc_id", *tiebreakers).drop(
        *tiebreakers
    )
    blocks = save(map_batches(ordered, write_shard, _BLOCKS_SCHEMA))
    checkpoints = with_preceding_sums(
        blocks, ["shard", "byte_offset"], start=F.col("n_tokens")
    )
    checkpoints.write.parquet(f"{corpus_dir}/checkpoints")


def read_tokens(
    spark: SparkSession, corpus_dir: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read a corpus directory as rows of `doc_id`, `start`, `n_tokens` and `ids`.

    The `start` column is the document's offset in the token stream, and `ids` holds little-endian
    unsigned 32-bit integers. Only documents that overlap the token range [`start`, `stop`) are
    returned, and only their blocks are read. A corrupt block fails the job.
    """
    fs, root = resolve_filesystem(spark, corpus_dir)
    with fs.open_input_file(f"{root}/frequencies.bin") as stream:
        table = FrequencyTable.from_bytes(stream.read())

    def read_blocks(batches: Batches) -> Batches:
        for block in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(_shard_path(root, block["shard"])) as shard_file:
                data = shard_file.read_at(block["byte_count"], block["byte_offset"])
            doc_ids, token_ids, offsets = decode_block(table, data)
            spans = {
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {"doc_id": doc_ids, **spans, "ids": to_binary(token_ids, offsets)}
            )

    overlaps = F.col("start") + F.col("n_tokens") > start
    if stop is not None:
        overlaps &= F.col("start") < stop
    reader = spark.read.schema(f"{_BLOCKS_SCHEMA}, start bigint")
    blocks = reader.parquet(f"{corpus_dir}/checkpoints").filter(overlaps)
    num_blocks, num_tokens = blocks.agg(F.count("*"), F.sum("n_tokens")).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_blocks, parallelism), (num_tokens or 0) // SHARD_TOKENS
    )
    partitioned = blocks.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(partitioned, read_blocks, schema).filter(overlaps)


def encode_block(
    table: FrequencyTable, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Encode documents as one block. Consecutive `offsets` delimit each document's token ids."""
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets)
    states, words = table.encode(token_ids)
    ids_checksum = zlib.crc32(token_ids.astype("<u4"))
    header = _HEADER.pack(
        _MAGIC, table.checksum, ids_checksum, len(documents), len(states)
    )
    body = b"".join([header, documents.tobytes(), states.tobytes(), words.tobytes()])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(
    table: FrequencyTable, block: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block from `encode_block`. Raises `ValueError` unless all three checksums match."""
    body = block[: -_CHECKSUM.size]
    if (
        not body.startswith(_MAGIC)
        or _CHECKSUM.pack(zlib.crc32(body)) != block[len(body) :]
    ):
        raise ValueError("A token block is damaged: its checksum does not match.")
    _, table_checksum, ids_checksum, num_documents, num_lanes = _HEADER.unpack_from(
        body
    )
    if table_checksum != table.checksum:
        raise ValueError("A token block was encoded with another frequency table.")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, num_documents, _HEADER.size)
    states = np.frombuffer(body, "<u8", num_lanes, _HEADER.size + documents.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=_HEADER.size + documents.nbytes + states.nbytes
    )
    offsets = lengths_to_offsets(documents["n_tokens"])
    token_ids = table.decode(states, words, int(offsets[-1]))
    if zlib.crc32(token_ids) != ids_checksum:
        raise ValueError("A token block decoded to other ids than were written.")
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["id_is_null"] > 0)
    return doc_ids, token_ids, offsets


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.rans"
