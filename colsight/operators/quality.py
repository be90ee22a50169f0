"""Data quality checks based on the generic column profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.functions.hashing import fingerprint
from colsight.functions.text import ALPHANUMERIC, fold, shape
from colsight.functions.value_types import DATE_FORMATS, INTEGER, REAL, to_date
from colsight.operators import moments
from colsight.operators.inference import (
    CELL_CLASSES,
    build_class_count_aggs,
    convert_values,
    filter_finite_numbers,
    infer_types,
)
from colsight.operators.joins import lookup_join
from colsight.workspace import checkpoint

# Placeholder strings that represent a missing value.
PLACEHOLDERS = ("N/A", "NA", "NAN", "NONE", "NULL", "TBD", "UNKNOWN", "UNSPECIFIED")
DOMINANT_PERCENT = 90
OUTLIER_Z_THRESHOLD = 3


def build_structure_report(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Count each dataset's duplicate, short and long rows, and its empty and constant columns.

    Records are pre-aggregated by row length and by column position before the join to headers.
    """
    row_hash = fingerprint(F.expr("transform(cells, cell -> coalesce(cell, ''))"))
    row_counts = records.groupBy(
        "dataset", F.size("cells").alias("length"), row_hash
    ).count()
    by_length = row_counts.groupBy("dataset", "length").agg(
        F.expr("sum(count) AS rows"), F.expr("sum(count - 1) AS repeats")
    )
    cells = records.selectExpr("dataset", "posexplode(cells) AS (position, cell)")
    by_position = (
        cells.filter("cell != ''")
        .groupBy("dataset", "position")
        .agg(F.expr("min(xxhash64(cell)) = max(xxhash64(cell)) AS is_constant"))
    )
    widths = headers.selectExpr("dataset", "size(column_names) AS width")
    stats = by_length.unionByName(by_position, allowMissingColumns=True)
    header_checks = {
        "short_rows": "sum(IF(length < width, rows, 0))",
        "long_rows": "sum(IF(length > width, rows, 0))",
        "empty_columns": "int(width - count_if(position < width))",
        "constant_columns": "int(count_if(position < width AND is_constant))",
    }
    report = (
        stats.join(widths, "dataset", "full")
        .groupBy("dataset", "width")
        .agg(
            F.expr("width IS NOT NULL AS has_header"),
            F.expr("coalesce(sum(rows), 0) AS row_count"),
            F.expr("coalesce(sum(repeats), 0) AS repeated_rows"),
            *(
                F.expr(f"nvl2(width, {sql}, NULL) AS {name}")
                for name, sql in header_checks.items()
            ),
        )
    )
    return report.drop("width")


def find_type_mismatches(
    values: DataFrame, keys: Sequence[str], min_percent: int = DOMINANT_PERCENT
) -> DataFrame:
    """Return values whose type differs from their column's dominant type, `main_kind`.

    A dominant type covers at least `min_percent` of non-null cells. Integers and reals count as NUMBER.
    """
    kind_sql = (
        f"IF(value_type IN ('{INTEGER}', '{REAL}'), 'NUMBER', value_type) AS value_kind"
    )
    typed = infer_types(values.filter("cell_value IS NOT NULL"))
    classified = checkpoint(
        typed.selectExpr(*keys, "cell_value", kind_sql, "freq AS cells")
    )
    counts = classified.groupBy(*keys, F.expr("value_kind AS main_kind")).agg(
        F.expr("sum(cells) AS n")
    )
    with_totals = counts.withColumn(
        "filled", F.sum("n").over(Window.partitionBy(*keys))
    )
    dominant_types = with_totals.filter(
        f"n < filled AND n * 100 >= filled * {min_percent}"
    ).select(*keys, "main_kind")
    mismatches = lookup_join(classified, dominant_types, keys).filter(
        "value_kind != main_kind"
    )
    return mismatches.select(*keys, "cell_value", "main_kind", "value_kind", "cells")


def find_numeric_outliers(
    values: DataFrame, keys: Sequence[str], z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return z-score outliers in each column, scoring integers and finite reals separately."""
    group_keys = [*keys, "value_type"]
    numbers = moments.with_offsets(
        checkpoint(filter_finite_numbers(convert_values(values))), keys
    )
    group_stats = numbers.groupBy(*group_keys).agg(
        F.expr(f"{moments.mean_offset_sql()} AS center"),
        F.expr(f"{moments.offset_stddev_sql()} AS spread"),
        F.expr("greatest(max(offset) - center, center - min(offset)) AS reach"),
    )
    groups_with_outliers = group_stats.filter(f"reach > {z_threshold} * spread")
    scored = lookup_join(numbers, groups_with_outliers, group_keys).selectExpr(
        *keys,
        "cell_value",
        "value_type",
        "try_divide(offset - center, spread) AS z_score",
        "freq AS cells",
    )
    return scored.filter(f"round(abs(z_score), 6) > {z_threshold}")


def is_placeholder(value: Column) -> Column:
    """Return whether a value is in `PLACEHOLDERS` or has no alphanumeric characters."""
    return ~value.rlike(f"[{ALPHANUMERIC}]") | fold(value).isin(*PLACEHOLDERS)


def count_placeholders(
    columns: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count placeholders in each column that has any. `columns` provides the total cell counts."""
    value = F.col("cell_value")
    placeholder = F.when(is_placeholder(value), value).alias("placeholder")
    most_frequent_sql = (
        "min(nvl2(placeholder, struct(-count, placeholder), NULL)).placeholder"
    )
    counts = (
        cells.groupBy(*keys, placeholder)
        .count()
        .groupBy(*keys)
        .agg(
            F.expr("sum(nvl2(placeholder, count, 0)) AS placeholder_cells"),
            F.expr("sum(nvl2(placeholder, 0, count)) AS usable_cells"),
            F.expr(f"{most_frequent_sql} AS top_placeholder"),
        )
    )
    affected_columns = columns.join(counts.filter("placeholder_cells > 0"), list(keys))
    empty_count = F.expr("cells - placeholder_cells - usable_cells")
    return affected_columns.withColumn("cells", empty_count).withColumnRenamed(
        "cells", "empty_cells"
    )


def count_value_formats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count cells and distinct values per column and format, with the most frequent `example`."""
    with_formats = values.filter("cell_value != ''").withColumn(
        "shape", shape("cell_value")
    )
    return with_formats.groupBy(*keys, "shape").agg(
        F.expr("sum(freq) AS cells"),
        F.expr("count(*) AS distinct_values"),
        F.expr("min(struct(-freq, cell_value)).cell_value AS example"),
    )


def count_date_formats(
    cells: DataFrame, keys: Sequence[str], date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the cell count, `share` of date cells and date range per column and date format."""
    value = F.col("cell_value")
    format_matches = [
        F.when(F.isnotnull(to_date(value, [fmt])), fmt) for fmt in date_formats
    ]
    parsed = cells.withColumn(
        "day", with_pushdown_barrier(to_date(value, date_formats))
    )
    dates = parsed.filter("day IS NOT NULL")
    counts = dates.groupBy(*keys, F.coalesce(*format_matches).alias("date_format")).agg(
        F.expr("count(*) AS cells"),
        F.expr("string(min(day)) AS first_date"),
        F.expr("string(max(day)) AS last_date"),
    )
    total_dates = F.sum("cells").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("cells") / total_dates)


def with_month(records: DataFrame) -> DataFrame:
    """Replace `published_at` with its `month_start`, dropping records where it is null."""
    dated = records.filter("published_at IS NOT NULL")
    month_start = F.expr("trunc(date(published_at), 'month')")
    return dated.withColumn("month_start", month_start).drop("published_at")


def compute_monthly_drift(
    columns: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each column's month-over-month cell class drift as total variation distance (0 to 1).

    `columns` has each column's cell count by `month_start`, and `cells` has the non-empty cells.
    """
    month_keys = [*keys, "month_start"]
    class_counts = (
        infer_types(cells)
        .groupBy(*month_keys)
        .agg(F.expr("count(*) AS filled"), *build_class_count_aggs())
    )
    monthly_counts = columns.join(class_counts, month_keys, "left").fillna(0)
    monthly_counts = monthly_counts.withColumn("empty_cells", F.expr("cells - filled"))
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month_start)"
    deltas = [
        f"abs({name} / cells - lag({name} / cells) {window_sql})"
        for name in CELL_CLASSES
    ]
    return monthly_counts.selectExpr(
        *keys,
        "month_start",
        "cells",
        f"lag(month_start) {window_sql} AS previous_month",
        f"({' + '.join(deltas)}) / 2 AS drift",
    )
