"""Jobs that train models on the collection.

Supervised jobs train on hand labels and save `model` and a holdout `report` under `output`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.learning import supervised
from colsight.learning.clustering import cluster_profiles
from colsight.learning.proposals import propose_types
from colsight.operators.cells import BY_POSITION_AND_NAME
from colsight.operators.evaluation import uppercase_keys
from colsight.plans import inputs
from colsight.sinks.reports import write_csv
from colsight.workspace import (
    materialize_with_stats,
    new_scratch_path,
    repartition_small_scan,
)

logger = logging.getLogger(__name__)


def learn_column_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a column classifier on values alone, and predict a label for every column."""
    output = output or new_scratch_path(spark, "column-types")
    predictions = supervised.predict_column_types(
        *_load_labelled_data(spark, data_dir), f"{output}/model"
    )
    return _report_accuracy(
        predictions, "split = 'TEST'", "predicted_label = true_label", output
    )


def learn_header_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model to predict candidate types from column names, replacing rule-based routing."""
    output = output or new_scratch_path(spark, "header-routing")
    predictions = supervised.predict_candidates(
        *_load_labelled_data(spark, data_dir), f"{output}/model"
    )
    return _report_accuracy(
        predictions, "split = 'TEST'", "array_contains(candidates, true_label)", output
    )


def learn_value_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier for individual values, to cover those that rules and dictionaries miss."""
    output = output or new_scratch_path(spark, "value-types")
    predictions = supervised.predict_value_types(
        *_load_labelled_data(spark, data_dir), f"{output}/model"
    )
    return _report_accuracy(predictions, "true", "predicted_label = true_label", output)


def suspect_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hand labels that are most likely wrong, for manual review."""
    return supervised.find_suspect_labels(*_load_labelled_data(spark, data_dir))


def cluster_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the raw columns into eight clusters by generic profile, for a collection overview."""
    return cluster_profiles(
        inputs.load_collection_values(spark, data_dir), BY_POSITION_AND_NAME
    )


def propose_semantic_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discover types specific to this collection, each with typical values and a draft rule.

    The vocabularies referenced by the rules are saved as one (dict_name, term) table.
    """
    values = repartition_small_scan(inputs.load_extracts(spark, data_dir), "cell_value")
    output = output or new_scratch_path(spark, "proposed-terms")
    logger.info("The terms of the proposed vocabularies are saved in %s", output)
    return propose_types(
        values, inputs.load_lexicon(spark, data_dir), term_table=output
    )


def _load_labelled_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    values = uppercase_keys(
        repartition_small_scan(inputs.load_extracts(spark, data_dir))
    )
    return values, inputs.hand_labels(spark, data_dir)


def _report_accuracy(
    predictions: DataFrame, holdout_condition: str, correct_condition: str, output: str
) -> DataFrame:
    """Write per-label and overall holdout accuracy, log the latter and return the predictions."""
    score_expr = f"IF({correct_condition}, 1D, 0D)"
    materialized = materialize_with_stats(
        predictions, share=F.expr(f"avg(IF({holdout_condition}, {score_expr}, NULL))")
    )
    holdout = materialized.frame.filter(holdout_condition)
    by_label = holdout.selectExpr(
        "*", "explode(array(true_label, 'ALL')) AS label"
    ).groupBy("label")
    report = by_label.agg(
        F.expr("count(*) AS held_out"), F.expr(f"avg({score_expr}) AS share_correct")
    )
    write_csv(report, f"{output}/report")
    logger.info(
        "Held-out share correct: %s; see %s/report",
        materialized.figures["share"],
        output,
    )
    return materialized.frame
