"""Train semantic type classifiers for columns, column names and individual values.

`values` holds value counts and `ground_truth` holds cleaned manual labels, both with upper-cased
keys. Every fifth line of the label file is held out for testing. Each model is saved to
`model_path` and reloaded before making predictions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.learning.classifier import Classifier
from colsight.learning.features import (
    build_column_features,
    with_name_features,
    with_value_features,
)
from colsight.operators.cells import BY_NAME
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import with_preceding_sums
from colsight.workspace import Measured, checkpoint, materialize_with_stats

HOLDOUT_MODULUS = 5
NUM_SUGGESTED_TYPES = 3
NUM_FOLDS = 3


def predict_column_types(
    values: DataFrame, ground_truth: DataFrame, model_path: str
) -> DataFrame:
    """Predict each column's type from its values alone, along with the model's `confidence`."""
    columns = _with_splits(build_column_features(values, BY_NAME), ground_truth)
    ranked = _get_persisted_model(
        _filter_train_split(columns.frame), columns, model_path
    ).rank(columns.frame)
    return ranked.selectExpr(
        *BY_NAME,
        "split",
        "true_label",
        "get(ranking, 0).label AS predicted_label",
        "get(ranking, 0).probability AS confidence",
    )


def predict_candidates(
    values: DataFrame, ground_truth: DataFrame, model_path: str
) -> DataFrame:
    """Predict each column's most likely types (`candidates`) from its name alone."""
    columns = _with_splits(values.select(*BY_NAME).distinct(), ground_truth)
    features = with_name_features(columns.frame)
    ranked = _get_persisted_model(
        _filter_train_split(features), columns, model_path
    ).rank(features)
    candidates_expr = f"slice(ranking.label, 1, {NUM_SUGGESTED_TYPES}) AS candidates"
    return ranked.selectExpr(*BY_NAME, "split", "true_label", candidates_expr)


def predict_value_types(
    values: DataFrame, ground_truth: DataFrame, model_path: str
) -> DataFrame:
    """Predict the type of each value in the held-out columns from its text alone.

    Values inherit their column's label, so only single-label columns are used. Values from large
    columns are down-weighted so that one column cannot dominate its type.
    """
    single_label = ground_truth.filter("size(labels) = 1")
    non_empty = values.filter("cell_value != ''").select(*BY_NAME, "cell_value")
    weights = non_empty.groupBy(*BY_NAME).agg(F.expr("1 / sqrt(count(*)) AS weight"))
    columns = _with_splits(weights, single_label, "inner")
    examples = with_value_features(
        checkpoint(lookup_join(non_empty, columns, BY_NAME).distinct())
    )
    model = _get_persisted_model(_filter_train_split(examples), columns, model_path)
    predictions = model.predict(examples.filter("split = 'TEST'"))
    return predictions.select(*BY_NAME, "cell_value", "true_label", "predicted_label")


def find_suspect_labels(
    values: DataFrame, ground_truth: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Find manual labels that disagree with out-of-fold predictions, ranked most suspect first.

    `suspicion` is the probability of `suggested_label` minus that of the most likely manual label.
    """
    annotations = materialize_with_stats(ground_truth.filter("size(labels) > 0"))
    features = build_column_features(
        lookup_join(values, annotations, BY_NAME, "semi"), BY_NAME
    )
    labelled = features.withColumnRenamed("traits", "content").join(
        annotations.frame, list(BY_NAME)
    )
    examples = with_name_features(labelled).selectExpr(
        *BY_NAME,
        "line_no",
        "labels",
        "labels[0] AS true_label",
        "concat(content, traits) AS traits",
        f"pmod(xxhash64(line_no), {num_folds}) AS fold",
    )
    fold_labels = F.expr("collect_set(struct(fold, true_label))")
    columns = materialize_with_stats(examples, used=fold_labels)
    fold_predictions = []
    for fold in range(num_folds):
        train_labels = {
            label for label_fold, label in columns.figures["used"] if label_fold != fold
        }
        model = Classifier.train(
            columns.frame.filter(f"fold != {fold}"), list(train_labels)
        )
        fold_predictions.append(model.rank(columns.frame.filter(f"fold = {fold}")))
    label_probs_expr = (
        "filter(ranking, entry -> array_contains(labels, entry.label)).probability"
    )
    scored = reduce(DataFrame.unionByName, fold_predictions).selectExpr(
        *BY_NAME,
        "line_no",
        "labels",
        f"coalesce(array_max({label_probs_expr}), 0) AS label_probability",
        "explode(slice(ranking, 1, 1)) AS best",
    )
    suspects = scored.filter("NOT array_contains(labels, best.label)").selectExpr(
        "* EXCEPT (best)",
        "best.label AS suggested_label",
        "best.probability - label_probability AS suspicion",
    )
    order_by = [F.desc("suspicion"), "line_no"]
    indexed = with_preceding_sums(checkpoint(suspects), order_by, rank=F.lit(1))
    ranked = indexed.withColumn("rank", F.col("rank") + 1)
    return ranked.select("rank", *suspects.columns)


def _with_splits(
    columns: DataFrame, ground_truth: DataFrame, how: str = "left"
) -> Measured:
    """Add `true_label` and `split`, and collect the distinct labels in the training split."""
    split_expr = f"""
        CASE
            WHEN true_label IS NULL THEN 'UNLABELLED'
            WHEN line_no % {HOLDOUT_MODULUS} = 0 THEN 'TEST'
            ELSE 'TRAIN'
        END"""
    labelled = columns.join(ground_truth, list(BY_NAME), how).selectExpr(
        *columns.columns, "get(labels, 0) AS true_label", f"{split_expr} AS split"
    )
    return materialize_with_stats(
        labelled, labels=F.expr("collect_set(IF(split = 'TRAIN', true_label, NULL))")
    )


def _filter_train_split(examples: DataFrame) -> DataFrame:
    return examples.filter("split = 'TRAIN'")


def _get_persisted_model(
    examples: DataFrame, columns: Measured, path: str
) -> Classifier:
    spark = examples.sparkSession
    Classifier.train(examples, columns.figures["labels"]).save(spark, path)
    return Classifier.load(spark, path)
