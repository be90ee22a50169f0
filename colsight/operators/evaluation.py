"""Evaluate predicted column labels against manually assigned ground truth labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.literals import sql_array
from colsight.functions.routing import OTHER, SEMANTIC_TYPES
from colsight.functions.text import trim
from colsight.operators.cells import BY_NAME
from colsight.operators.semantic import exceeds_percent_sql, predict_labels

NO_LABEL = "NONE"
SWEEP_PERCENTS = tuple(range(0, 100, 10))


def uppercase_keys(df: DataFrame) -> DataFrame:
    """Uppercase `dataset` and `column_name`, since label sheets do not preserve case."""
    return df.withColumns({key: F.upper(key) for key in BY_NAME})


def clean_labels(label_sheet: DataFrame) -> DataFrame:
    """Return the `labels` from each column's last line, with `line_no` and `times_labelled`.

    Labels are trimmed and deduplicated, and blanks are dropped. Supports streaming DataFrames.
    """
    labels = F.array_except(
        F.array(trim("label1"), trim("label2")), F.expr("array('', NULL)")
    )
    label_rows = uppercase_keys(label_sheet.dropna(subset=BY_NAME)).withColumn(
        "labels", labels
    )
    return label_rows.groupBy(*BY_NAME).agg(
        F.expr("max_by(labels, line_no) AS labels"),
        F.expr("max(line_no) AS line_no"),
        F.expr("count(*) AS times_labelled"),
    )


def compare_labels(ground_truth: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join `predicted_labels` onto the ground truth, defaulting to an empty array."""
    joined = ground_truth.join(
        profiles.select(*BY_NAME, "predicted_labels"), list(BY_NAME), "left"
    )
    return joined.withColumn(
        "predicted_labels", F.expr("coalesce(predicted_labels, array())")
    )


def flatten_labels(comparison: DataFrame) -> DataFrame:
    """Flatten the first two true and first two predicted labels into separate columns."""
    return comparison.selectExpr(
        *BY_NAME,
        "get(labels, 0) AS true1",
        "get(labels, 1) AS true2",
        "get(predicted_labels, 0) AS predicted1",
        "get(predicted_labels, 1) AS predicted2",
    )


def with_agreement_status(comparison: DataFrame) -> DataFrame:
    """Add a `verdict` of AGREE, OVERLAP or DISAGREE for the two label sets, ignoring OTHER."""
    true_labels_sql = f"array_remove(labels, '{OTHER}')"
    agreement_sql = f"""
        CASE
            WHEN sort_array({true_labels_sql}) = sort_array(predicted_labels) THEN 'AGREE'
            WHEN arrays_overlap({true_labels_sql}, predicted_labels) THEN 'OVERLAP'
            ELSE 'DISAGREE'
        END"""
    return comparison.withColumn("verdict", F.expr(agreement_sql))


def score_labels(comparison: DataFrame) -> DataFrame:
    """Compute precision and recall for each of the 23 types, using 0 when the denominator is 0."""
    exploded_labels = comparison.withColumn(
        "semantic_type", F.explode(F.array_union("labels", "predicted_labels"))
    )
    outcomes = exploded_labels.selectExpr(
        "semantic_type",
        "array_contains(labels, semantic_type) AS is_actual",
        "array_contains(predicted_labels, semantic_type) AS is_predicted",
    )
    return _score(
        outcomes.unionByName(
            _build_zero_count_rows(comparison), allowMissingColumns=True
        ),
        [],
    )


def label_confusion(comparison: DataFrame) -> DataFrame:
    """Count each (true label, predicted label) pair, using NONE for an empty label set."""

    def explode_labels_sql(column: str) -> str:
        return f"explode(IF(size({column}) = 0, array('{NO_LABEL}'), {column}))"

    pairs = comparison.selectExpr(
        "predicted_labels", f"{explode_labels_sql('labels')} AS true_label"
    )
    pairs = pairs.selectExpr(
        "*", f"{explode_labels_sql('predicted_labels')} AS predicted_label"
    )
    is_recalled = (
        "true_label = predicted_label OR array_contains(predicted_labels, true_label)"
    )
    return pairs.groupBy("true_label", "predicted_label").agg(
        F.expr("count(*) AS column_count"),
        F.expr(f"count_if(NOT ({is_recalled})) AS missed_count"),
    )


def sweep_thresholds(
    ground_truth: DataFrame,
    semantic_counts: DataFrame,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute micro- and macro-averaged precision and recall at each labeling threshold.

    `basis` identifies the denominator: the column's MATCHED cells or ALL of its cells. Values are
    classified once; only `semantic_counts` is re-evaluated for each basis and threshold.
    """
    totals = predict_labels(semantic_counts, BY_NAME).withColumn(
        "all_cells", F.sum("cells").over(Window.partitionBy(*BY_NAME))
    )
    counts_by_column = totals.groupBy(*BY_NAME, "matched_cells", "all_cells").agg(
        F.expr("map_from_entries(collect_list(struct(semantic_type, cells))) AS found")
    )
    label_union_sql = "array_union(labels, coalesce(map_keys(found), array()))"
    exploded_labels = ground_truth.join(
        counts_by_column, list(BY_NAME), "left"
    ).selectExpr("*", f"explode({label_union_sql}) AS semantic_type")
    sweep_grid = (
        exploded_labels.unionByName(
            _build_zero_count_rows(ground_truth), allowMissingColumns=True
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, percents))})) AS threshold_pct"
        )
        .selectExpr(
            "*",
            "stack(2, 'MATCHED', matched_cells, 'ALL', all_cells) AS (basis, total)",
        )
    )
    exceeds_threshold = exceeds_percent_sql(
        "try_element_at(found, semantic_type)", "total", "threshold_pct"
    )
    outcomes = sweep_grid.selectExpr(
        "basis",
        "threshold_pct",
        "semantic_type",
        "array_contains(labels, semantic_type) AS is_actual",
        f"{exceeds_threshold} AS is_predicted",
    )
    group_keys = ["basis", "threshold_pct"]
    return (
        _score(outcomes, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(correct) AS correct"),
            F.expr("sum(actual) AS actual"),
            F.expr("sum(predicted) AS predicted"),
            F.expr(
                f"{_safe_divide_sql('sum(correct)', 'sum(predicted)')} AS micro_precision"
            ),
            F.expr(
                f"{_safe_divide_sql('sum(correct)', 'sum(actual)')} AS micro_recall"
            ),
            F.expr("avg(precision) AS macro_precision"),
            F.expr("avg(recall) AS macro_recall"),
        )
    )


def _build_zero_count_rows(df: DataFrame) -> DataFrame:
    """Build a zero-count placeholder row per type, so types absent from the data are scored too."""
    return df.sparkSession.sql(
        f"SELECT explode({sql_array(SEMANTIC_TYPES)}) AS semantic_type"
    )


def _score(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    known_type_outcomes = outcomes.filter(
        f"array_contains({sql_array(SEMANTIC_TYPES)}, semantic_type)"
    )
    counts = known_type_outcomes.groupBy(*keys, "semantic_type").agg(
        F.expr("count_if(is_actual AND is_predicted) AS correct"),
        F.expr("count_if(is_actual) AS actual"),
        F.expr("count_if(is_predicted) AS predicted"),
    )
    return counts.selectExpr(
        "*",
        f"{_safe_divide_sql('correct', 'predicted')} AS precision",
        f"{_safe_divide_sql('correct', 'actual')} AS recall",
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
