"""Data quality rules inferred from a column's history, and validation of new batches against them.

TYPE: a cell's type occurs in the history. FILLED: no cell is empty. KNOWN: a value occurs in the
history. UNIQUE: a value occurs neither in the history nor in an earlier row of the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.operators.cells import BY_POSITION
from colsight.operators.inference import infer_types
from colsight.operators.joins import lookup_join
from colsight.workspace import save

# Columns with fewer non-empty cells have too little history to infer reliable rules.
MIN_FILLED_CELLS = 20

_VALUE_KEYS = [*BY_POSITION, "cell_value"]
_NEEDS_VALUES = "arrays_overlap(rules, array('KNOWN', 'UNIQUE'))"


def derive_rules(values: DataFrame, min_filled: int = MIN_FILLED_CELLS) -> DataFrame:
    """Derive each column's `rules` and observed `types` from its value counts."""
    rules_expr = """array_compact(array(
        'TYPE',
        IF(count(cell_value) = count(*), 'FILLED', NULL),
        IF(min(nvl2(cell_value, freq, NULL)) > 1, 'KNOWN', NULL),
        IF(max(nvl2(cell_value, freq, NULL)) = 1, 'UNIQUE', NULL)))"""
    columns = (
        infer_types(values)
        .groupBy(*BY_POSITION)
        .agg(
            F.expr(f"{rules_expr} AS rules"),
            F.expr("sort_array(collect_set(value_type)) AS types"),
            F.expr("sum(nvl2(cell_value, freq, 0)) AS filled"),
        )
    )
    return columns.filter(F.col("filled") >= min_filled).drop("filled")


def build_reference_values(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the reference values for the KNOWN and UNIQUE rules."""
    non_null = values.filter("cell_value IS NOT NULL").select(*_VALUE_KEYS)
    return lookup_join(
        non_null, rules.filter(_NEEDS_VALUES).select(*BY_POSITION), BY_POSITION, "semi"
    )


def find_failures(
    records: DataFrame, rules: DataFrame, reference_values: DataFrame
) -> DataFrame:
    """Return one (dataset, ordinal, rule, row_id) row per rule violation in the batch."""
    cells = save(
        lookup_join(records, rules, ["dataset"]).selectExpr(
            *rules.columns,
            "row_id",
            "nullif(get(cells, ordinal - 1), '') AS cell_value",
        )
    )
    by_value = cells.filter(f"cell_value IS NOT NULL AND {_NEEDS_VALUES}").groupBy(
        *_VALUE_KEYS
    )
    first_occurrences = by_value.agg(F.expr("min(row_id) AS first_row")).join(
        reference_values.withColumn("is_old", F.lit(True)), _VALUE_KEYS, "left"
    )
    failure_condition = """CASE rule
        WHEN 'FILLED' THEN cell_value IS NULL
        WHEN 'TYPE' THEN NOT array_contains(types, value_type)
        WHEN 'KNOWN' THEN cell_value IS NOT NULL AND is_old IS NULL
        ELSE is_old OR first_row < row_id END"""
    typed_cells = infer_types(
        lookup_join(cells, first_occurrences, _VALUE_KEYS, "left")
    )
    failures = typed_cells.withColumn("rule", F.explode("rules")).filter(
        failure_condition
    )
    return failures.select(*BY_POSITION, "rule", "row_id")


def summarize_failures(
    records: DataFrame, rules: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return each rule with its dataset's batch row count, failure count and first failed row."""
    rule_keys = [*BY_POSITION, "rule"]
    row_counts = records.groupBy("dataset").agg(F.expr("count(*) AS delivered_rows"))
    failure_stats = failures.groupBy(*rule_keys).agg(
        F.expr("count(*) AS failed_rows"), F.expr("min(row_id) AS first_failed_row")
    )
    all_rules = rules.select(*BY_POSITION, F.explode("rules").alias("rule"))
    summary = all_rules.join(row_counts, "dataset", "left").join(
        failure_stats, rule_keys, "left"
    )
    return summary.fillna(0, ["delivered_rows", "failed_rows"])
