"""Toxicity scoring with a factorization machine over hashed term features.

Each term has a linear weight and a small latent factor vector, and each pair of terms in a text
contributes the dot product of their vectors. This captures interactions that a linear model cannot,
such as an insult and a group name that are toxic only when they co-occur.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.llm.batches import (
    map_texts,
    lengths_to_offsets,
    rebatch_by_size,
    run_bounds,
    slices_by_size,
    to_binary,
    encode_utf8,
)
from colsight.llm.characters import (
    SPACE,
    Characters,
    SpanHasher,
    find_true_runs,
    iter_sections,
)
from colsight.llm.factorization import FactorizationMachine, SparseRows
from colsight.llm.sampling import sample_labelled_texts
from colsight.tasks import Batches, map_batches
from colsight.workspace import save

# Word prefixes of these lengths are also terms, so inflected forms share parameters.
STEM_LENGTHS = (3, 4, 5, 6)
_HASH_BITS = 40
_FILTER_BITS = 20
# Critical value of the G-test at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.8
_TYPICAL_WORD_COUNT = 100
# Down-weight shared buckets: a text activates many, so their pairwise interactions would overfit.
_SHARED_BUCKET_VALUE = 0.5
_TERM_COUNT_BATCH_BYTES = 8 * 1024 * 1024
_TERM_COUNT_BATCH_ROWS = 1024


class Terms(NamedTuple):
    """The text index and hash of each term occurrence, plus the word count of each text."""

    owners: np.ndarray
    hashes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: Characters) -> "Terms":
        """Tokenize texts into lowercase alphanumeric words and hash each word and its stems."""
        characters = texts.folded(keep_digits=True)
        hasher = SpanHasher(characters.codes)
        starts, ends = find_true_runs(characters.codes != SPACE)
        word_text_ids = characters.owners(starts)
        # Include the trailing space so a whole word hashes differently from an identical stem.
        text_ids = [word_text_ids]
        hashes = [hasher(starts, ends + 1)]
        for length in STEM_LENGTHS:
            word_indices = np.flatnonzero(ends - starts >= length)
            text_ids.append(word_text_ids[word_indices])
            hashes.append(hasher(starts[word_indices], starts[word_indices] + length))
        truncated_hashes = (np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)).view(
            np.int64
        )
        word_counts = np.bincount(word_text_ids, minlength=len(texts.bounds) - 1)
        return cls(np.concatenate(text_ids), truncated_hashes, word_counts)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from term hashes to feature columns.

    Terms in the sorted `hashes` get dedicated columns. All others are hashed into shared `buckets`.
    """

    hashes: np.ndarray
    buckets: int

    @property
    def width(self) -> int:
        """The number of feature columns."""
        return len(self.hashes) + self.buckets

    def encode(self, texts: pa.Array) -> SparseRows:
        """Encode each text as a sparse row of sublinear, length-normalized term frequencies."""
        key_chunks, word_counts = [], np.zeros(len(texts))
        for row_ids, section in iter_sections(texts):
            terms = Terms.of(section)
            columns = len(self.hashes) + terms.hashes % self.buckets
            candidates = np.flatnonzero(
                self._filter[terms.hashes >> (_HASH_BITS - _FILTER_BITS)]
            )
            vocab_indices = np.searchsorted(self.hashes[:-1], terms.hashes[candidates])
            in_vocab = self.hashes[vocab_indices] == terms.hashes[candidates]
            columns[candidates[in_vocab]] = vocab_indices[in_vocab]
            key_chunks.append(row_ids[terms.owners] << 32 | columns)
            word_counts[row_ids] += terms.words
        packed_keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        text_ids, columns = np.divmod(packed_keys, 2**32)
        values = (
            np.sqrt(counts) / (1 + word_counts[text_ids] / _TYPICAL_WORD_COUNT) ** 0.25
        )
        values[columns >= len(self.hashes)] *= _SHARED_BUCKET_VALUE
        return SparseRows(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)), columns, values
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        occupied = np.zeros(2**_FILTER_BITS, bool)
        occupied[self.hashes >> (_HASH_BITS - _FILTER_BITS)] = True
        return occupied


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a hashed vocabulary and a factorization machine."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is toxic.

        Null and empty texts are scored as texts with no words, and identical texts get identical
        scores. The model is broadcast; its size is bounded by the vocabulary limits, regardless of
        corpus size.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_model.value.score_batch(texts), "double"
        )

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return toxicity probabilities for an Arrow array of UTF-8 texts. See `score`."""
        return pa.array(self.machine.probabilities(self.vocabulary.encode(texts)))


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rows_per_class: int = 15_000,
    max_predictive_terms: int = 4096,
    max_frequent_terms: int = 256,
    rank: int = 4,
    weight_penalty: float = 1.0,
    factor_penalty: float = 1.0,
    shared_buckets: int = 2**15,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label (0 is clean).

    Samples about `rows_per_class` distinct texts per class. Up to `max_predictive_terms` terms that
    are individually associated with the label, plus the `max_frequent_terms` most frequent terms,
    get dedicated parameters. All other terms are hashed into `shared_buckets` buckets, each with
    its own weight and factors, which bounds the model size without dropping any term. With `rank`
    0 the model is linear.

    Null labels, null ids and extra columns are ignored, and duplicate rows count once. If there
    are no labelled rows, every text scores 0.5.
    """
    if shared_buckets < 1:
        raise ValueError("shared_buckets must be at least 1.")
    binary_labels_df = labels_df.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    sample_df, _ = sample_labelled_texts(
        docs_df, binary_labels_df, "toxic", rows_per_class
    )
    sample_df = sample_df.select("label", encode_utf8("text").alias("text"))
    vocabulary = Vocabulary(
        _select_terms(sample_df, max_predictive_terms, max_frequent_terms),
        shared_buckets,
    )
    features, labels = _collect_training_data(sample_df, vocabulary)
    penalties = weight_penalty / _compute_prior_scales(
        features, labels, vocabulary.width
    )
    machine = FactorizationMachine.fit(
        features, labels, penalties, factor_penalty, rank
    )
    return ToxicityModel(vocabulary, machine)


def _select_terms(
    sample_df: DataFrame, max_predictive: int, max_frequent: int
) -> np.ndarray:
    """Return the sorted hashes of the top terms by G statistic and by document frequency."""
    num_docs, num_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    partial_df = map_batches(
        sample_df, _count_terms, "term bigint, texts bigint, toxic bigint"
    )
    totals_df = partial_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )
    counts_df = save(totals_df.filter("texts > 1"))

    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    g_stat = _g_statistic(
        doc_freq,
        toxic_freq,
        num_docs,
        num_toxic,
        lambda x: F.log(F.greatest(F.lit(x), F.lit(1))),
    )
    significant_df = counts_df.filter(g_stat > _G_TEST_CRITICAL_VALUE).orderBy(
        g_stat.desc(), "term"
    )
    selected_df = significant_df.limit(max_predictive).union(
        counts_df.orderBy(doc_freq.desc(), "term").limit(max_frequent)
    )
    return np.unique(selected_df.select("term").toArrow()["term"].to_numpy())


def _g_statistic(
    doc_freq: Column | np.ndarray,
    toxic_freq: Column | np.ndarray,
    num_docs: int,
    num_toxic: int,
    log: Callable,
) -> Column | np.ndarray:
    """Compute the G statistic of the term-by-label contingency table. `log` must map 0 to 0."""

    def sum_x_log_x(*counts: Column | np.ndarray | int) -> Column | np.ndarray:
        return sum(log(count) * count for count in counts)

    clean_freq = doc_freq - toxic_freq
    num_clean = num_docs - num_toxic
    joint_sum = sum_x_log_x(
        toxic_freq, clean_freq, num_toxic - toxic_freq, num_clean - clean_freq, num_docs
    )
    return 2 * (
        joint_sum - sum_x_log_x(doc_freq, num_docs - doc_freq, num_toxic, num_clean)
    )


def _compute_prior_scales(
    features: SparseRows, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute the prior scale (inverse regularization strength) of each feature's linear weight.

    The scale grows with the squared log ratio of the feature's rates in toxic and clean texts
    (following Wang and Manning, "Baselines and bigrams", 2012), and with its G statistic.
    """
    num_docs = len(labels)
    num_toxic = int(labels.sum())
    doc_freq, toxic_freq = np.zeros((2, num_features))
    for row_ids in np.array_split(
        np.arange(num_docs), num_docs // _TERM_COUNT_BATCH_ROWS + 1
    ):
        doc_freq += np.bincount(features.take(row_ids).columns, minlength=num_features)
        toxic_freq += np.bincount(
            features.take(row_ids[labels[row_ids] == 1]).columns, minlength=num_features
        )
    g_stat = _g_statistic(
        doc_freq, toxic_freq, num_docs, num_toxic, lambda x: np.log(np.maximum(x, 1))
    )
    clean_freq = doc_freq - toxic_freq
    num_clean = num_docs - num_toxic
    smoothing = 1 / (num_docs + 1)
    ratio = (toxic_freq / max(num_toxic, 1) + smoothing) / (
        clean_freq / max(num_clean, 1) + smoothing
    )
    return np.log(ratio) ** 2 * np.minimum(g_stat / _G_TEST_CRITICAL_VALUE, 4) + 0.01


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's total and toxic document frequency per batch of a few megabytes."""
    for batch in rebatch_by_size(batches, "text", _TERM_COUNT_BATCH_BYTES):
        labels, key_chunks = batch["label"].to_numpy(), []
        for row_slice in slices_by_size(batch["text"]):
            pairs = np.empty(0, np.int64)
            for row_ids, section in iter_sections(batch["text"][row_slice]):
                terms = Terms.of(section)
                pairs = np.sort(
                    np.append(pairs, row_ids[terms.owners] << _HASH_BITS | terms.hashes)
                )
                pairs = pairs[run_bounds(pairs)[:-1]]
            text_ids, hashes = np.divmod(pairs, 2**_HASH_BITS)
            key_chunks.append(hashes << 1 | labels[row_slice][text_ids])
        packed_keys = np.sort(np.concatenate(key_chunks))
        offsets = run_bounds(packed_keys >> 1)
        counts = {
            "texts": np.diff(offsets),
            "toxic": np.diff(lengths_to_offsets(packed_keys & 1)[offsets]),
        }
        yield pa.record_batch({"term": packed_keys[offsets[:-1]] >> 1, **counts})


def _collect_training_data(
    sample_df: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver in an order independent of partitioning."""
    entry_dtype = np.dtype(
        [("at", np.min_scalar_type(vocabulary.width)), ("value", np.float16)]
    )

    def encode(texts: pa.Array) -> pa.Array:
        offsets, columns, values = vocabulary.encode(texts)
        packed = np.empty(len(columns), entry_dtype)
        packed["at"], packed["value"] = columns, values
        return to_binary(packed.view(np.uint8), offsets * entry_dtype.itemsize)

    entries_col = map_texts("text", encode, "binary").alias("entries")
    encoded_df = save(
        sample_df.select("label", F.xxhash64("text", "label").alias("key"), entries_col)
    )
    index = (
        encoded_df.selectExpr("key", "label", "length(entries) AS size")
        .toArrow()
        .sort_by("key")
    )
    keys = index["key"].to_numpy()
    offsets = lengths_to_offsets(index["size"].to_numpy() // entry_dtype.itemsize)
    # Stream one partition at a time into a preallocated array to avoid a second copy on the driver.
    packed = np.zeros(offsets[-1], entry_dtype)
    for key, row_bytes in encoded_df.select("key", "entries").toLocalIterator():
        row_id = np.searchsorted(keys, key)
        packed[offsets[row_id] : offsets[row_id + 1]] = np.frombuffer(
            row_bytes, entry_dtype
        )
    return SparseRows(offsets, packed["at"], packed["value"]), index["label"].to_numpy()
