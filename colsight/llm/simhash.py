"""SimHash near-duplicate detection: find texts whose 64-bit fingerprints differ in few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates costs the same as one document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colsight.llm.batches import map_texts
from colsight.llm.groups import find_duplicate_groups
from colsight.llm.pigeonhole import BITS, find_hamming_links, unpack_bits
from colsight.operators.joins import lookup_join
from colsight.workspace import materialize_with_stats, save

SEED = 42
# Hashes are processed in chunks small enough that the 16-bit per-bit counts cannot overflow.
_HASHES_PER_STEP = 2**15


def simhash(text: Column | str = "text", shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, reinterpreted as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    `shingle_size` words (or all words of a shorter text) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so a tie leaves it clear.
    Null texts and texts with no words return zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text, shingle_size) for text in texts.to_pylist()]
        )
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_texts(text, compute_fingerprints, "bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Documents are linked when the Hamming distance between their fingerprints is at most
    `max_distance`. `component_id` is the smallest id in the connected component, and is null only
    if all its ids are null. Null and empty texts have fingerprint zero and are linked normally.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = save(
        docs.select("doc_id", simhash("text", shingle_size).alias("node"))
    )
    grouped = lookup_join(
        fingerprints, _group_fingerprints(fingerprints, max_distance), ["node"], "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicates`.

    The row with the smallest `doc_id` is kept, with nulls ordered last and ties broken by a content
    hash. Only the keys of the rows to drop are joined back to the documents.
    """
    keys = ["id", "digest"]
    key_exprs = [
        F.expr("coalesce(doc_id, 0) AS id"),
        F.xxhash64("doc_id", "text").alias("digest"),
    ]
    fingerprints = save(
        docs.select("doc_id", *key_exprs, simhash("text", shingle_size).alias("node"))
    )
    members = lookup_join(
        fingerprints, _group_fingerprints(fingerprints, max_distance), ["node"]
    )
    members = save(
        members.groupBy("component", F.isnull("doc_id").alias("unnamed"), *keys).count()
    )
    sort_key = F.struct("unnamed", *keys)
    canonical_keys = members.groupBy("component").agg(F.min(sort_key).alias("winner"))
    is_canonical = sort_key == F.col("winner")
    duplicates = lookup_join(members, canonical_keys, ["component"]).filter(
        ~is_canonical | (F.col("count") > 1)
    )
    duplicate_keys = materialize_with_stats(
        duplicates.select(*keys, is_canonical.alias("wins")), repeats=F.count_if("wins")
    )

    keyed_docs = docs.select(F.struct("*").alias("row"), *key_exprs)
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.view(*keys), keys, "anti"
    ).select("row")
    if duplicate_keys.figures["repeats"]:
        tied_rows = lookup_join(
            keyed_docs, duplicate_keys.view(*keys, where="wins"), keys, "semi"
        )
        one_per_key = tied_rows.groupBy(*keys).agg(
            F.expr("min_by(row, xxhash64(to_json(row))) AS row")
        )
        deduplicated = deduplicated.union(one_per_key.select("row"))
    return deduplicated.select("row.*")


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    nodes = materialize_with_stats(
        fingerprints.groupBy("node").agg(*aggregations), as_table=True
    )
    return find_duplicate_groups(
        nodes.frame, find_hamming_links(nodes.frame, nodes.rows, max_distance)
    )


def _majority_bits(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_hashes = 0
    while len(chunk := np.fromiter(islice(hashes, _HASHES_PER_STEP), np.uint64)):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
        num_hashes += len(chunk)
    return 2 * bit_counts > num_hashes
