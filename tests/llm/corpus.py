"""Small datasets and helpers for the training-data tests. All texts and vectors are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "key",
    "id",
    "digest",
    "score",
    "label",
    "size",
    "target",
    "block",
    "draws",
    "start",
    "ids",
    "rank",
    "component_id",
    "count",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWORDS",
    "É İ ß\xa0no-break  space 　 🚧 中文. é ΟΔΟΣ, it's 'll\x00\x1c .",
    "a  b   c\n\n d \n.e,f... <|endoftext|>  <|startoftext|>x",
    "x" * 5000,
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_prose(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu re ta so vi"
) -> str:
    """Generate punctuated text with words built from random syllables."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a (doc_id, text, ...) DataFrame with three partitions and conflicting columns."""
    return with_conflicting_columns(
        frame(spark, rows, f"doc_id bigint, text string{extra_schema}")
    )


def embeddings_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (vec_id, embedding) DataFrame with three partitions and conflicting columns."""
    return with_conflicting_columns(
        frame(spark, rows, "vec_id bigint, embedding array<double>")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to three partitions and add a string column per name in `CONFLICTING_COLUMNS`."""
    return df.coalesce(3).select(
        "*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMNS)
    )


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its component's minimum index."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def min_component_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component."""
    labels = brute_force_components(adjacency)
    label_id_pairs = [
        (label, row_id) for label, row_id in zip(labels, ids) if row_id is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return [min_id_by_label.get(label) for label in labels]
