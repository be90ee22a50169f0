"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.llm.batches import iter_groups, map_texts, slices_by_size, encode_utf8
from colsight.llm.characters import SPACE, Characters, iter_sections
from colsight.llm.sampling import stratified_sample
from colsight.tasks import Batches, map_batches

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseLikelihoods:
    """A sparse language-by-bucket matrix of log-likelihoods that stores only observed cells.

    Language `i` is the slice `bounds[i]:bounds[i + 1]` of `buckets` and `values`. Its other buckets
    default to `floors[i]` if they were observed in any language, as recorded by the `shown` mask.
    """

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    floors: np.ndarray
    shown: np.ndarray

    @classmethod
    def from_counts(
        cls,
        cells: np.ndarray,
        counts: np.ndarray,
        shape: tuple[int, int],
        smoothing: float,
    ) -> "SparseLikelihoods":
        """Build smoothed log-likelihoods from `counts` at the sorted row-major indices `cells`."""
        language_ids, buckets = np.divmod(cells, shape[1])
        totals = np.bincount(language_ids, counts, shape[0]) + smoothing * shape[1]
        return cls(
            np.searchsorted(language_ids, np.arange(shape[0] + 1)),
            buckets.astype(np.uint32),
            np.log((counts + smoothing) / totals[language_ids]).astype(np.float32),
            np.log(smoothing / totals).astype(np.float32),
            np.bincount(buckets, minlength=shape[1]) > 0,
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of languages and the number of buckets."""
        return len(self.floors), len(self.shown)

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield one dense row per language."""
        observed_buckets = np.flatnonzero(self.shown)
        for floor, (start, end) in zip(self.floors, pairwise(self.bounds)):
            # N-grams unseen in every language score 0, to avoid favouring the one with least text.
            row = np.zeros(len(self.shown), np.float32)
            row[observed_buckets] = floor
            row[self.buckets[start:end]] = self.values[start:end]
            yield row


@dataclass(frozen=True)
class LanguageModel:
    """The log-prior of each language, and the log-likelihood of each hash bucket per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray | SparseLikelihoods

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely `lang` for the whole text and its posterior `score`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties go to the language that sorts first. The model is broadcast, and the
        cost grows with the number of languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang string, score double"
        return map_texts(
            text, lambda texts: broadcast_model.value.predict_batch(texts), schema
        )

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        """Predict the language and score for an array of UTF-8 texts; see `predict`."""
        log_joint, has_ngrams = self._log_joint(texts)
        best_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = log_joint[:, has_ngrams]
            best_ids[has_ngrams] = log_joint.argmax(axis=0)
            scores[has_ngrams] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    def _log_joint(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return language-by-text joint log-probabilities and a mask of texts with any n-gram."""
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        has_ngrams = np.zeros(len(texts), bool)
        bits = self.log_likelihoods.shape[1].bit_length() - 1
        for rows, section in iter_sections(texts):
            ngrams = []
            for buckets, offsets in hashed_ngrams(section, bits):
                nonempty = np.flatnonzero(np.diff(offsets))
                has_ngrams[rows[nonempty]] = True
                ngrams.append((buckets, offsets[nonempty], rows[nonempty]))
            for total, weights in zip(log_joint, self.log_likelihoods):
                for buckets, starts, row_ids in ngrams:
                    total[row_ids] += np.add.reduceat(
                        weights.take(buckets), starts, dtype=float
                    )
        return log_joint, has_ngrams


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 20_000,
    bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model by counting the n-grams of `text` per `lang` in `2 ** bits` hash buckets.

    About `rows_per_language` rows of each language are sampled, keyed on `doc_id` and text; the
    priors use all rows. Rows with a null language are skipped, and duplicate rows count each time.
    Other columns are ignored. Empty input produces a model with no languages.

    There is no limit on the number of languages. Each one takes 8 bytes per bucket observed in its
    sample: a few kilobytes for a rare language tag, and at most `8 * 2 ** bits` bytes.
    """
    sample, sizes = stratified_sample(
        docs, "lang", rows_per_language, F.struct("doc_id", "text")
    )
    language_to_id = {name: index for index, name in enumerate(sizes)}

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            ids = pa.array(
                [language_to_id[name] for name in batch["lang"].to_pylist()], pa.int64()
            )
            sorted_batch = batch.append_column("number", ids).sort_by("number")
            for group in iter_groups(sorted_batch, "number"):
                counts = np.zeros(2**bits, np.int64)
                for chunk in slices_by_size(group["text"]):
                    for _, section in iter_sections(group["text"][chunk]):
                        for buckets, _ in hashed_ngrams(section, bits):
                            np.add.at(counts, buckets, 1)
                nonzero = np.flatnonzero(counts)
                row_offset = group["number"][0].as_py() << bits
                yield pa.record_batch(
                    {"cell": row_offset + nonzero, "n": counts[nonzero]}
                )

    texts = sample.select("lang", encode_utf8("text").alias("text"))
    partial_counts = map_batches(texts, count_ngrams, "cell bigint, n bigint")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("cell")
    )
    cells = totals["cell"].to_numpy()
    counts = totals["n"].to_numpy()
    likelihoods = SparseLikelihoods.from_counts(
        cells, counts, (len(sizes), 2**bits), smoothing
    )
    row_counts = np.array([*sizes.values()])
    return LanguageModel(
        list(sizes), np.log(row_counts / row_counts.sum()), likelihoods
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    All columns are preserved. `languages` defaults to every language in the model.
    """
    prediction = model.predict()
    allowed = [name for name in languages or model.languages if name != UNDETERMINED]
    return docs.filter(
        prediction["lang"].isin(allowed) & (prediction["score"] >= min_score)
    )


def hashed_ngrams(
    texts: Characters, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-grams' hash buckets and each text's offsets into them.

    N-grams are lowercased and span at most one word plus the spaces on either side of it.
    """
    codes = texts.folded().codes
    is_letter = codes != SPACE
    hashes = codes * _HASH_MULTIPLIER
    valid = is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[length - 1 :]
            ) * _HASH_MULTIPLIER
            inner = is_letter[length - 2 : -1]
            valid = (inner | is_letter[1:]) if length == 2 else (valid[:-1] & inner)
        starts = np.flatnonzero(valid)
        buckets = (hashes.take(starts) >> (32 - bits)).astype(np.intp)
        yield buckets, np.searchsorted(starts, texts.bounds)
