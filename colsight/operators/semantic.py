"""Build semantic profiles: each column's cell counts by type and its predicted labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.routing import OTHER, ROUTES, Route, extract_header_labels
from colsight.operators.cells import BY_NAME
from colsight.operators.classify import count_semantic_types
from colsight.workspace import Measured, repartition_large_input

# A column is labelled with a type that accounts for more than this percentage of matched cells.
LABEL_PERCENT = 40


def exceeds_percent_sql(part: str, total: str, percent: int | str) -> str:
    """Return a SQL predicate for `part` exceeding `percent` of `total`, exact for 64-bit counts."""
    return f"({total} != 0 AND {part} * 100BD > {total} * decimal({percent}))"


def predict_labels(
    counts: DataFrame, keys: Sequence[str], threshold_percent: int = LABEL_PERCENT
) -> DataFrame:
    """Add each column's `matched_cells` and each type's `is_label` to semantic counts.

    The total excludes OTHER, so a few matches among many unmatched cells still produce a label.
    """
    matched_cells = F.expr(f"sum(IF(semantic_type = '{OTHER}', 0, cells))")
    totals = counts.withColumn(
        "matched_cells", matched_cells.over(Window.partitionBy(*keys))
    )
    exceeds_threshold = exceeds_percent_sql("cells", "matched_cells", threshold_percent)
    return totals.withColumn(
        "is_label", F.expr(f"semantic_type != '{OTHER}' AND {exceeds_threshold}")
    )


def assemble_profiles(
    counts: DataFrame, keys: Sequence[str], threshold_percent: int = LABEL_PERCENT
) -> DataFrame:
    """Collect semantic counts into one row per column, in candidate order with OTHER last."""
    entry = "IF(cells != 0, struct(priority, semantic_type, cells, is_label), NULL)"
    labelled = predict_labels(counts, keys, threshold_percent)
    profiles = labelled.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({entry})) AS types")
    )
    return profiles.selectExpr(
        *keys,
        "types.semantic_type AS semantic_types",
        "types.cells AS type_cells",
        "filter(types, entry -> entry.is_label).semantic_type AS predicted_labels",
    )


def build_semantic_profiles(
    value_counts: DataFrame,
    lexicon: Measured,
    keys: Sequence[str] = BY_NAME,
    routes: Sequence[Route] = ROUTES,
    threshold_percent: int = LABEL_PERCENT,
    ignore_case: bool = False,
) -> DataFrame:
    """Classify value counts and return each column's types, cell counts by type and labels.

    `keys` must include `column_name`. With `ignore_case`, values are upper-cased first.
    """
    if ignore_case:
        value_counts = value_counts.withColumn("cell_value", F.upper("cell_value"))
    profiles = assemble_profiles(
        count_semantic_types(value_counts, keys, lexicon, routes),
        keys,
        threshold_percent,
    )
    return profiles.withColumn("header_labels", extract_header_labels("column_name"))


def aggregate_values_by_type(classified: DataFrame) -> DataFrame:
    """Count the cells, columns and datasets for each type and value, excluding OTHER."""
    matched = classified.filter(F.col("semantic_type") != OTHER)
    repartitioned = repartition_large_input(
        matched, "semantic_type", "cell_value", "dataset"
    )
    return repartitioned.groupBy("semantic_type", "cell_value").agg(
        F.expr("sum(freq) AS cells"),
        F.expr("count(*) AS column_count"),
        F.expr("count(DISTINCT dataset) AS dataset_count"),
    )
