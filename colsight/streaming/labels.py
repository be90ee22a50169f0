"""Incrementally update predicted and hand labels as value counts and annotations arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colsight.operators.cells import BY_NAME
from colsight.operators.classify import count_semantic_types
from colsight.operators.evaluation import (
    clean_labels,
    compare_labels,
    with_agreement_status,
)
from colsight.operators.semantic import predict_labels
from colsight.sinks.keyed_table import DEFAULT_NUM_BUCKETS
from colsight.streaming.runner import ResultTableSpec, start
from colsight.workspace import Measured, checkpoint

_COLUMN_TYPE_KEYS = [*BY_NAME, "semantic_type"]
_SEMANTIC_LABELS_SPEC = ResultTableSpec(
    "dataset string, column_name string, semantic_type string, cells bigint, is_label boolean",
    _COLUMN_TYPE_KEYS,
    DEFAULT_NUM_BUCKETS,
)
_HAND_LABELS_SPEC = ResultTableSpec(
    "dataset string, column_name string, line_no bigint, labels array<string>, verdict string",
    BY_NAME,
)


def track_semantic_labels(
    value_counts: DataFrame,
    lexicon: Measured,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Classify a stream of value counts and relabel the columns affected by each micro-batch.

    The result table is the only state: values are discarded once they have been counted.
    """
    table = _SEMANTIC_LABELS_SPEC.table(value_counts.sparkSession, output_path)

    def upsert_labels(batch: DataFrame, tag: str) -> None:
        counts = count_semantic_types(batch, BY_NAME, lexicon).select(
            *_COLUMN_TYPE_KEYS, "cells"
        )
        if table.exists():
            counts = checkpoint(counts)
            existing_counts = table.matching(counts, BY_NAME).select(*counts.columns)
            combined = counts.unionByName(existing_counts)
            counts = combined.groupBy(*_COLUMN_TYPE_KEYS).agg(
                F.expr("sum(cells) AS cells")
            )
        table.upsert(predict_labels(counts, BY_NAME).drop("matched_cells"), tag)

    return start(value_counts, upsert_labels, table, output_path, every)


def read_current_semantic_labels(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current `cells` count and `is_label` flag for each column and semantic type."""
    return _SEMANTIC_LABELS_SPEC.read(spark, output_path).filter("cells != 0")


def track_hand_labels(
    label_rows: DataFrame,
    predictions: DataFrame,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate static `predictions` against a stream of label rows, which may be out of order."""
    table = _HAND_LABELS_SPEC.table(label_rows.sparkSession, output_path)
    predicted_labels = checkpoint(predictions.select(*BY_NAME, "predicted_labels"))

    def upsert_verdicts(updates: DataFrame, tag: str) -> None:
        evaluated = with_agreement_status(compare_labels(updates, predicted_labels))
        table.upsert(evaluated.select(*BY_NAME, "line_no", "labels", "verdict"), tag)

    return start(clean_labels(label_rows), upsert_verdicts, table, output_path, every)


def read_current_hand_labels(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each column's latest hand labels and the `verdict` on its prediction."""
    return _HAND_LABELS_SPEC.read(spark, output_path)
