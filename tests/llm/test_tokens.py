"""Exact round-trip tests for token files and sequence packing against the reference tokenizer."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh64_intdigest

from colsight.llm import packing, token_files, tokens
from colsight.llm.batches import rebatch_by_size
from colsight.llm.rans import FrequencyTable
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, tokenizer_file
from tests.support import assert_rows, collect_rows, settings

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None, dtype: str = "<u4") -> bytes:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, EOS_TOKEN_ID], dtype).tobytes()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, n) for n in range(150)),
    ]
    base_rows = list(zip(rng.sample(range(-50, 10**6), len(texts)), texts))
    return [
        *base_rows,
        (None, "no id"),
        (2**62, "twice"),
        (2**62, "twice"),
        (2**62, "same id"),
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    small_limits = {
        "REMEMBERED_BYTES": 20_000,
        "_SLICE_BYTES": 9000,
        "_BYTES_PER_CALL": 300,
    }
    for limit, size in small_limits.items():
        monkeypatch.setattr(tokens, limit, size)
    rng = random.Random(2)
    fragments = [*"   \n\n\t.,'sdAΣé7!\xa0\x85  　́\x1f中", "<|endoftext|>", "'ll"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 30)) for n in range(3000)),
    ]
    encoder = tokens.Encoder(spark, tokenizer_file(name), EOS_TOKEN_ID)
    encoded = encoder.encode(pa.array([(text or "").encode() for text in texts]))
    assert encoded.to_pylist() == [
        reference_token_ids(name, text, "<u2") for text in texts
    ]
    assert encoder.encode(pa.array([b""])).to_pylist() == [
        reference_token_ids(name, "", "<u2")
    ]


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "whole.json"))
    text = "one, two.\nthree"
    encoder = tokens.Encoder(spark, str(tmp_path / "whole.json"), end_id=70_000)
    (encoded,) = encoder.encode(pa.array([text.encode()])).to_pylist()
    assert np.frombuffer(encoded, "<u4").tolist() == [
        *tokenizer.encode(text).ids,
        70_000,
    ]


@pytest.mark.parametrize(
    ("count", "variety"), [(0, 1), (1, 1), (999, 1), (513, 9), (90_001, 3000)]
)
def test_rans_round_trips_and_compresses_near_entropy_bound(count, variety):
    symbols = np.random.default_rng(count).zipf(1.3, count) % variety
    counts = np.bincount(symbols, minlength=variety + 1)
    table = FrequencyTable.from_bytes(FrequencyTable.from_counts(counts).to_bytes())
    states, words = table.encode(symbols)
    assert (table.decode(states, words, count) == symbols).all()
    assert 8 * words.nbytes <= 1.01 * np.log2(count / counts[symbols]).sum()
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.array([variety]))


def test_token_files_return_every_document_in_id_order(spark, rows, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    encoder = tokens.Encoder(spark, tokenizer_file(WORDS), EOS_TOKEN_ID)
    docs = documents(spark, rows)
    token_files.write_tokens(
        docs, encoder, corpus_dir, shard_tokens=20_000, block_tokens=2000
    )
    assert len(list((tmp_path / "corpus").glob("*.rans"))) > 2

    def sort_key(row: tuple) -> tuple:
        signed_hash_key = (
            xxh64_intdigest(reference_token_ids(WORDS, row[1], "<u2"), 42) ^ 2**63
        )
        return row[0] is not None, row[0], signed_hash_key

    expected, start = [], 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = reference_token_ids(WORDS, text)
        expected.append((doc_id, start, len(ids) // 4, ids))
        start += len(ids) // 4
    assert_rows(token_files.read_tokens(spark, corpus_dir), expected)
    docs_in_range = token_files.read_tokens(
        spark, corpus_dir, expected[40][1], expected[45][1] + 1
    )
    assert_rows(docs_in_range, expected[40:46])
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs, encoder, corpus_dir)

    # Corrupt the last block by flipping one bit; the first block must remain readable.
    shard = max((tmp_path / "corpus").glob("*.rans"))
    content = bytearray(shard.read_bytes())
    content[-9] ^= 1
    shard.write_bytes(content)
    assert_rows(token_files.read_tokens(spark, corpus_dir, stop=1), expected[:1])
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_tokens(spark, corpus_dir).collect()


def test_decode_block_rejects_mismatched_frequency_table():
    table, mismatched_table = (
        FrequencyTable.from_counts(np.array(counts)) for counts in ([1, 2], [2, 1])
    )
    block = token_files.encode_block(
        table, pa.array([5]), np.array([0, 1]), np.array([0, 2])
    )
    with pytest.raises(ValueError, match="another frequency table"):
        token_files.decode_block(mismatched_table, block)


def test_each_token_is_packed_exactly_once_into_contiguous_sequences(spark, rows):
    encoder = tokens.Encoder(spark, tokenizer_file(BYTES), EOS_TOKEN_ID)
    packed = packing.pack_documents(
        documents(spark, rows), encoder, 128, group_bytes=30_000
    )
    chunks = collect_rows(packed)

    def explode_tokens(
        doc_id: int | None, doc_tokens: int, start: int, ids: bytes
    ) -> list[tuple]:
        return [
            (doc_id, doc_tokens, *pair)
            for pair in enumerate(np.frombuffer(ids, "<u4"), start)
        ]

    actual = Counter()
    expected = Counter()
    sequences = defaultdict(bytes)
    for doc_id, start, length, doc_tokens, sequence_id, offset, ids in sorted(
        chunks, key=lambda chunk: chunk[4:6]
    ):
        assert len(ids) == 4 * length > 0 and len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
        actual.update(explode_tokens(doc_id, doc_tokens, start, ids))
    for doc_id, text in rows:
        ids = reference_token_ids(BYTES, text)
        expected.update(explode_tokens(doc_id, len(ids) // 4, 0, ids))
    assert actual == expected
    assert max(map(len, sequences.values())) <= 4 * 128
    assert actual.total() > 0.98 * 128 * len(sequences)

    assembled = packing.assemble_sequences(packed, 128, pad_id=1).select(
        "sequence_id", "ids"
    )
    padding = (1).to_bytes(4, "little") * 128
    assert_rows(
        assembled,
        [
            (sequence_id, (ids + padding)[:512])
            for sequence_id, ids in sequences.items()
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(packed.select("*"), chunks)


def test_differencing_matches_published_partitions():
    spans = [
        packing.Span(length, start) for start, length in enumerate([8, 7, 6, 5, 4])
    ]
    assert sorted(
        window.load for window in packing.partition_by_differencing(spans, 2)
    ) == [14, 16]
    assert sorted(
        window.load for window in packing.partition_by_differencing(spans, 3)
    ) == [8, 11, 11]


def test_adds_windows_until_documents_fit_unsplit_or_padding_limit_is_reached():
    unsplit_windows = packing.plan_windows([60] * 10, 100, max_padding=0.5)
    assert [window.load for window in unsplit_windows] == [60] * 10
    assert [window.load for window in packing.plan_windows([60] * 10, 100, 0.01)] == [
        100
    ] * 6


@pytest.mark.parametrize("seed", range(40))
def test_windows_cover_each_token_once_for_random_lengths(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64])
    max_padding = rng.choice([0, 0.02, 0.3])
    lengths = [
        rng.randint(1, rng.choice([3, 50, 200])) for _ in range(rng.randint(1, 80))
    ]
    windows = packing.plan_windows(lengths, capacity, max_padding)
    assert all(
        0 < sum(size for size, _ in spans) == load <= capacity
        for load, spans in windows
    )
    positions = [
        start + n
        for window in windows
        for length, start in window.spans
        for n in range(length)
    ]
    assert sorted(positions) == list(range(sum(lengths)))
    assert (len(windows) - 1) * capacity * (1 - max_padding) < sum(lengths)


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": [b"x" * (n * 37 % 500) for n in range(100)]})
    sizes = [
        list(map(len, rebatch_by_size(iter(table.to_batches(n)), "text", 900)))
        for n in (1, 7, 100)
    ]
    assert sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 100
