"""Diagnose gaps in detectors, column routing and dictionaries, and analyze label co-occurrence."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.patterns import WHOLE_WORD_PATTERNS
from colsight.functions.routing import OTHER
from colsight.operators.cells import BY_NAME, merge_value_counts
from colsight.operators.classify import (
    match_all_types,
    resolve_type_matches,
    route_columns,
    aggregate_semantic_counts,
    evaluate_all_rules,
)
from colsight.operators.detectors import CATCH_ALL_RULES
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import top_k
from colsight.operators.semantic import (
    LABEL_PERCENT,
    exceeds_percent_sql,
    predict_labels,
)
from colsight.workspace import (
    Measured,
    checkpoint,
    materialize_with_stats,
    row_size_sql,
    num_tasks_for_size,
)

UNMATCHED_VALUES_PER_TYPE = 50
MIN_COMBINATION_SUPPORT = Fraction(2, 1000)


def find_unmatched_values(
    classified: DataFrame, keys: Sequence[str], k: int = UNMATCHED_VALUES_PER_TYPE
) -> DataFrame:
    """Return the top `k` OTHER values in each label's columns, ranked by column count."""
    classified = checkpoint(classified)
    labels = predict_labels(aggregate_semantic_counts(classified, keys), keys).filter(
        "is_label"
    )
    unmatched = classified.filter(f"semantic_type = '{OTHER}' AND cell_value != ''")
    labeled_unmatched = lookup_join(
        unmatched.drop("semantic_type"), labels.select(*keys, "semantic_type"), keys
    )
    unmatched_counts = labeled_unmatched.groupBy("semantic_type", "cell_value").agg(
        F.expr("count(*) AS column_count"), F.expr("sum(freq) AS cells")
    )
    sort_order = [F.desc("column_count"), F.desc("cells"), "cell_value"]
    ranked = top_k(unmatched_counts, ["semantic_type"], sort_order, k)
    return ranked.select("semantic_type", "rank", "cell_value", "column_count", "cells")


def find_misplaced_values(classified: DataFrame, lexicon: Measured) -> DataFrame:
    """Find unmatched values in labeled columns that match another column's label in the dataset.

    `likely_column` is the dataset's first column, by name, with that label. Matching another
    column requires stronger evidence, so catch-all rules, initials and partial-word keyword
    matches are ignored. Matching keeps one aggregation group per value, so large inputs are first
    repartitioned to limit the size of each task.
    """
    is_unmatched = F.col("semantic_type") == OTHER
    materialized = materialize_with_stats(
        classified,
        load=F.sum(F.when(is_unmatched, F.expr(row_size_sql(classified.schema)))),
    )
    predictions = predict_labels(
        aggregate_semantic_counts(materialized.frame, BY_NAME), BY_NAME
    )
    labels = materialize_with_stats(
        predictions.filter("is_label").select(*BY_NAME, "semantic_type")
    )
    unmatched = materialized.frame.filter(is_unmatched).drop(
        "priority", "semantic_type"
    )
    candidates = lookup_join(unmatched, labels, BY_NAME, "semi")
    if (
        num_partitions := num_tasks_for_size(
            classified.sparkSession, materialized.figures["load"] or 0
        )
    ) > 1:
        candidates = candidates.repartition(num_partitions, *BY_NAME, "cell_value")
    matches = match_all_types(candidates, lexicon)
    strong_matches = matches.filter(
        ~F.col("matched_by").isin("INITIALS", *CATCH_ALL_RULES)
    )
    for semantic_type, pattern in WHOLE_WORD_PATTERNS.items():
        is_keyword_match = F.expr(
            f"semantic_type = '{semantic_type}' AND matched_by != 'TERM'"
        )
        strong_matches = strong_matches.filter(
            ~is_keyword_match | F.upper("cell_value").rlike(pattern)
        )
    likely_columns = labels.frame.groupBy("dataset", "semantic_type").agg(
        F.expr("min(column_name) AS likely_column")
    )
    return lookup_join(
        strong_matches, likely_columns, ["dataset", "semantic_type"]
    ).selectExpr(
        *BY_NAME, "cell_value", "semantic_type", "likely_column", "freq AS cells"
    )


def compute_type_overlap(value_counts: DataFrame, lexicon: Measured) -> DataFrame:
    """For each pair of semantic types, count the distinct values and cells that match both.

    Values are first grouped by the combination of rules they match, so pairs are generated for a
    few hundred combinations rather than for every value.
    """
    rule_combinations = (
        evaluate_all_rules(merge_value_counts(value_counts, []), lexicon)
        .groupBy("holding")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(freq) AS freq"),
            F.expr("min(cell_value) AS example"),
        )
    )
    type_a_matches = resolve_type_matches(rule_combinations).withColumnRenamed(
        "semantic_type", "type_a"
    )
    type_pairs = resolve_type_matches(
        type_a_matches.drop("matched_by")
    ).withColumnRenamed("semantic_type", "type_b")
    canonical_pairs = type_pairs.filter("type_a <= type_b")
    return canonical_pairs.groupBy("type_a", "type_b").agg(
        F.expr("sum(n) AS shared_values"),
        F.expr("sum(freq) AS shared_cells"),
        F.expr("min(example) AS example"),
    )


def infer_labels_from_content(
    value_counts: DataFrame,
    keys: Sequence[str],
    lexicon: Measured,
    percent: int = LABEL_PERCENT,
    ignored_rules: Sequence[str] = (),
) -> DataFrame:
    """Find types matching over `percent` of a column's non-empty cells, regardless of its name.

    A value counts toward every type it matches. Evaluating all detectors is expensive, so it is
    done once per distinct value in the collection. `is_candidate` indicates whether the column
    name would have suggested the type.
    """
    matches = match_all_types(value_counts.select("cell_value").distinct(), lexicon)
    accepted_matches = matches.filter(
        ~F.col("matched_by").isin(list(ignored_rules))
    ).drop("matched_by")
    match_counts = (
        lookup_join(value_counts, accepted_matches, ["cell_value"])
        .groupBy(*keys, "semantic_type")
        .agg(F.expr("sum(freq) AS matched_cells"))
    )
    non_empty_counts = (
        value_counts.filter("cell_value != ''")
        .groupBy(*keys)
        .agg(F.expr("sum(freq) AS non_empty_cells"))
    )
    labels = match_counts.join(non_empty_counts, list(keys)).filter(
        exceeds_percent_sql("matched_cells", "non_empty_cells", percent)
    )
    is_candidate = F.expr("array_contains(candidates, semantic_type)")
    return (
        route_columns(labels)
        .withColumn("is_candidate", is_candidate)
        .drop("candidates")
    )


def find_frequent_label_sets(
    profiles: DataFrame,
    min_support: Fraction = MIN_COMBINATION_SUPPORT,
    min_datasets: int = 2,
) -> DataFrame:
    """Use FP-growth to find sets of two or more labels that frequently co-occur in a dataset."""
    labels = profiles.select(
        "dataset", F.explode_outer("predicted_labels").alias("label")
    )
    baskets = materialize_with_stats(
        labels.groupBy("dataset").agg(F.collect_set("label").alias("items"))
    )
    min_count = max(min_datasets, ceil(min_support * baskets.rows))
    # FP-growth uses ceil(minSupport * dataset count); subtracting 0.5 makes that exactly min_count.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets.rows, 1))
    itemsets = FPGrowth(minSupport=adjusted_support).fit(baskets.frame).freqItemsets
    return itemsets.filter(f"size(items) > 1 AND freq >= {min_count}").selectExpr(
        "array_join(sort_array(items), ',') AS semantic_types",
        "size(items) AS type_count",
        "freq AS dataset_count",
        f"try_divide(freq, {baskets.rows}L) AS support",
    )
