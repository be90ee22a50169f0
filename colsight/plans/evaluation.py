"""Jobs that score the predicted labels of the extracted columns against the hand labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.operators import evaluation
from colsight.operators.cells import BY_NAME
from colsight.operators.classify import count_semantic_types, route_columns
from colsight.operators.joins import lookup_join
from colsight.operators.semantic import assemble_profiles
from colsight.plans import inputs
from colsight.sinks.documents import read_semantic_counts
from colsight.sinks.reports import write_evaluation
from colsight.workspace import checkpoint, materialize_with_stats, new_scratch_path


def save_evaluation(comparison: DataFrame, output: str) -> DataFrame:
    """Score a label comparison, write both as CSV under `output` and return the scores."""
    comparison = checkpoint(comparison)
    # There is only one row per semantic type, so write a single sorted file.
    scores = (
        evaluation.score_labels(comparison)
        .coalesce(1)
        .sortWithinPartitions("semantic_type")
    )
    write_evaluation(evaluation.flatten_labels(comparison), scores, output)
    return scores


def saved_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted labels from the latest profiles in a folder, merging case-variant keys."""
    counts = evaluation.uppercase_keys(read_semantic_counts(spark, folder))
    merged_counts = counts.groupBy(*BY_NAME, "semantic_type").agg(
        F.expr("sum(cells) AS cells")
    )
    priority = F.expr(
        "array_position(array_append(candidates, semantic_type), semantic_type)"
    )
    return assemble_profiles(
        route_columns(merged_counts).withColumn("priority", priority), BY_NAME
    )


def evaluate_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute precision and recall per semantic type, and save them with the comparison."""
    return save_evaluation(
        _build_label_comparison(spark, data_dir),
        output or new_scratch_path(spark, "evaluation"),
    )


def compare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and predicted labels of each hand-labelled column."""
    return evaluation.flatten_labels(_build_label_comparison(spark, data_dir))


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of semantic types, including columns with no prediction."""
    return evaluation.label_confusion(_build_label_comparison(spark, data_dir))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall precision and recall at each share threshold to tune the labelling rule."""
    return evaluation.sweep_thresholds(*_load_truth_and_counts(spark, data_dir))


def _load_truth_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the hand labels and the semantic type counts of the labelled columns only."""
    ground_truth = materialize_with_stats(inputs.hand_labels(spark, data_dir))
    values = evaluation.uppercase_keys(inputs.load_extracts(spark, data_dir))
    labelled = lookup_join(values, ground_truth, BY_NAME, "semi")
    return ground_truth.frame, count_semantic_types(
        labelled, BY_NAME, inputs.load_lexicon(spark, data_dir)
    )


def _build_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    ground_truth, counts = _load_truth_and_counts(spark, data_dir)
    return evaluation.compare_labels(ground_truth, assemble_profiles(counts, BY_NAME))
