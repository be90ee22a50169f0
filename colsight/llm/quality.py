"""Rank documents by quality with a Bradley-Terry model and filter them at a corpus quantile.

A document's strength is a linear function of its text features, and it is preferred to another
with probability sigmoid(difference of strengths). The features describe surface form rather than
vocabulary, so one model works across many languages.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.llm.batches import map_texts
from colsight.llm.sampling import sample_labelled_texts, stratified_sample
from colsight.llm.text_form import FEATURE_COUNT, extract_surface_features

# Strengths are clipped and binned to bound the size of their histogram.
_MAX_STRENGTH = 100.0
_STEPS_PER_UNIT = 1024
_NEWTON_STEPS = 50
_PAIRS_PER_STEP = 4096
# Within this distance of zero, the predicted odds of either high or low quality are under 3 to 1.
BORDERLINE_STRENGTH = 1.0


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model whose bias puts zero between preferred and rejected training texts.

    `poor_share` is the fraction of labelled documents that have the lowest grade.
    """

    weights: np.ndarray
    bias: float
    poor_share: float

    def strength(self, text: Column | str = "text") -> Column:
        """Return the strength of the full text. Null is treated as empty; identical texts tie."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            logits = (extract_surface_features(texts) * self.weights).sum(
                axis=1
            ) + self.bias
            return pa.array(logits.clip(-_MAX_STRENGTH, _MAX_STRENGTH))

        return map_texts(text, compute_strengths, "double")


def fit_from_pairs(
    pairs: DataFrame, max_pairs: int = 20_000, l2_penalty: float = 1e-7
) -> Ranker:
    """Fit a ranker on up to about `max_pairs` distinct (`preferred`, `rejected`) text pairs.

    Null texts are treated as empty. With no pairs, all documents get the same strength.
    """
    texts = pairs.select("preferred", "rejected", F.lit(0).alias("all"))
    key = F.xxhash64("preferred", "rejected").alias("key")
    sample = stratified_sample(texts, "all", max_pairs, key)[0].distinct()
    table = (
        sample.select(key, *map(_extract_features, ("preferred", "rejected")))
        .toArrow()
        .sort_by("key")
    )
    features = np.concatenate(
        [_to_feature_matrix(table["preferred"]), _to_feature_matrix(table["rejected"])]
    )
    preferred = np.arange(len(table))
    return Ranker(
        *_fit_bradley_terry(features, preferred, preferred + len(table), l2_penalty),
        0.5,
    )


def fit_from_grades(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "quality",
    rows_per_grade: int = 10_000,
    pairs_per_doc: int = 4,
    l2_penalty: float = 1e-7,
) -> Ranker:
    """Fit a ranker on the numeric `grade_col` of each `doc_id` in `labels`; higher is preferred.

    About `rows_per_grade` distinct texts are sampled per grade, and each is paired with
    `pairs_per_doc` random documents of other grades. Null grades, null ids and other columns are
    ignored, and duplicate rows count once. With fewer than two grades, all documents get the same
    strength.
    """
    sample, counts = sample_labelled_texts(docs, labels, grade_col, rows_per_grade)
    featurized = sample.select(
        "label", F.xxhash64("text").alias("key"), _extract_features("text")
    )
    table = featurized.toArrow().sort_by([("label", "ascending"), ("key", "ascending")])
    grades = table["label"].to_numpy()
    grade_starts, grade_ends = (
        np.searchsorted(grades, grades, side) for side in ("left", "right")
    )
    other_grade_counts = len(grades) - (grade_ends - grade_starts)
    anchor_idx = np.repeat(np.flatnonzero(other_grade_counts), pairs_per_doc)
    paired_idx = np.random.default_rng(0).integers(other_grade_counts[anchor_idx])
    paired_idx += np.where(
        paired_idx >= grade_starts[anchor_idx],
        (grade_ends - grade_starts)[anchor_idx],
        0,
    )
    preferred = np.maximum(anchor_idx, paired_idx)
    rejected = np.minimum(anchor_idx, paired_idx)
    poor_share = counts[min(counts)] / sum(counts.values()) if len(preferred) else 0.0
    return Ranker(
        *_fit_bradley_terry(
            _to_feature_matrix(table["text"]), preferred, rejected, l2_penalty
        ),
        poor_share,
    )


@dataclass(frozen=True)
class StrengthDistribution:
    """A histogram of the document strengths in a corpus, with a bin width of about 0.001."""

    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, strength: Column) -> "StrengthDistribution":
        """Build the histogram over all rows. Unlike a sketch, it is independent of task order."""
        histogram = docs.groupBy(
            F.floor(strength * _STEPS_PER_UNIT).alias("step")
        ).count()
        table = histogram.toArrow().sort_by("step")
        return cls(
            table["step"].to_numpy() / _STEPS_PER_UNIT, table["count"].to_numpy()
        )

    def quantile(self, fraction: float) -> float:
        """Return a cutoff with as many documents below it as possible, up to `fraction` of them.

        Tied documents stay on the same side. Among cutoffs that split the corpus identically, the
        one closest to zero is returned; for an empty corpus that is zero.
        """
        bins_below = np.searchsorted(
            np.cumsum(self.counts), fraction * self.counts.sum() + 1e-3, "right"
        )
        lower_bound = (
            self.strengths[bins_below - 1] + 1 / _STEPS_PER_UNIT
            if bins_below
            else -math.inf
        )
        upper_bound = (
            self.strengths[bins_below] if bins_below < len(self.counts) else math.inf
        )
        return float(np.clip(0, lower_bound, upper_bound))


def compute_quantile_cutoff(
    docs: DataFrame, strength: Column, fraction: float, strict: bool = False
) -> float:
    """Return the strength cutoff for the lowest-scoring `fraction` of `docs`.

    A fraction estimated from labels may not match the corpus. Unless `strict`, the cutoff is
    clamped to the borderline range, so a clean corpus does not lose clearly good documents just to
    meet the fraction.
    """
    cutoff = StrengthDistribution.of(docs, strength).quantile(fraction)
    return (
        cutoff
        if strict
        else min(max(cutoff, -BORDERLINE_STRENGTH), BORDERLINE_STRENGTH)
    )


def quality_score(
    strength: Column, cutoff: float, score_at_cutoff: float = 0.5
) -> Column:
    """Map a strength to a score from 0 to 1 that equals `score_at_cutoff` at `cutoff`."""
    odds_against = F.exp(cutoff - strength) * (1 - score_at_cutoff)
    return score_at_cutoff / (score_at_cutoff + odds_against)


def filter_by_quality(
    docs: DataFrame, ranker: Ranker, drop_share: float | None = None
) -> DataFrame:
    """Keep rows at or above the cutoff from `compute_quantile_cutoff`, preserving all columns.

    An explicit `drop_share` is applied strictly; the default is the ranker's `poor_share`. Texts
    are scored twice, once for the quantile and once to filter, and are never shuffled.
    """
    strict = drop_share is not None
    cutoff = compute_quantile_cutoff(
        docs, ranker.strength(), drop_share if strict else ranker.poor_share, strict
    )
    return docs.filter(ranker.strength() >= cutoff)


def _fit_bradley_terry(
    features: np.ndarray, preferred: np.ndarray, rejected: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return weights and bias, using Newton's method on L2-regularised pairwise logistic loss."""
    weights = np.zeros(FEATURE_COUNT)
    if not len(preferred):
        return weights, 0.0

    def compute_margins(candidate: np.ndarray) -> np.ndarray:
        strengths = features @ candidate
        return strengths[preferred] - strengths[rejected]

    def compute_loss(candidate: np.ndarray) -> float:
        return np.logaddexp(
            0, -compute_margins(candidate)
        ).mean() + l2_penalty / 2 * sum(candidate**2)

    for _ in range(_NEWTON_STEPS):
        residuals = np.exp(-np.logaddexp(0, compute_margins(weights)))
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(FEATURE_COUNT)
        for start in range(0, len(preferred), _PAIRS_PER_STEP):
            batch = slice(start, start + _PAIRS_PER_STEP)
            differences = features[preferred[batch]] - features[rejected[batch]]
            residual = residuals[batch]
            gradient -= residual @ differences / len(preferred)
            hessian += (
                (differences.T * (residual * (1 - residual)))
                @ differences
                / len(preferred)
            )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    strengths = features @ weights
    return weights, -_find_decision_boundary(
        strengths[np.unique(preferred)], strengths[np.unique(rejected)]
    )


def _find_decision_boundary(
    preferred_strengths: np.ndarray, rejected_strengths: np.ndarray
) -> float:
    """Bisect for the strength expected to be outranked by `len(preferred_strengths)` documents."""
    all_strengths = np.concatenate([preferred_strengths, rejected_strengths])
    low = all_strengths.min()
    high = all_strengths.max()
    while high - low > 1e-6:
        middle = (low + high) / 2
        expected_above = np.exp(-np.logaddexp(0, middle - all_strengths)).sum()
        low, high = (
            (middle, high)
            if expected_above > len(preferred_strengths)
            else (low, middle)
        )
    return float(low)


def _extract_features(text: str) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_surface_features(texts)), pa.list_(pa.float64()))

    return map_texts(text, featurize, "array<double>").alias(text)


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, FEATURE_COUNT)
