"""Type inference and conversion for DataFrames of cells or value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.functions.value_types import (
    DATE,
    DATE_FORMATS,
    INTEGER,
    REAL,
    TEXT,
    to_date,
    to_integer,
    to_real,
    value_type,
)

# Maps the count column name of each of the five cell classes to its `value_type` predicate.
CELL_CLASSES = {
    "empty_cells": "value_type IS NULL",
    "integer_cells": f"value_type = '{INTEGER}'",
    "real_cells": f"value_type = '{REAL}'",
    "date_cells": f"value_type = '{DATE}'",
    "text_cells": f"value_type = '{TEXT}'",
}


def infer_types(
    values: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add the inferred `value_type`, which is null for empty values."""
    inferred_type = value_type(F.col("cell_value"), date_formats)
    return values.withColumn("value_type", with_pushdown_barrier(inferred_type))


def convert_values(
    values: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add `value_type` and populate the matching `integer_value`, `real_value` or `date_value`."""
    cell_value = F.col("cell_value")
    inferred_type = F.col("value_type")
    return infer_types(values, date_formats).withColumns(
        {
            "integer_value": F.when(inferred_type == INTEGER, to_integer(cell_value)),
            "real_value": F.when(inferred_type == REAL, to_real(cell_value)),
            "date_value": F.when(
                inferred_type == DATE, to_date(cell_value, date_formats)
            ),
        }
    )


def filter_finite_numbers(typed_values: DataFrame) -> DataFrame:
    """Filter converted values to integers and finite reals."""
    return typed_values.filter(
        "integer_value IS NOT NULL OR abs(real_value) < double('Infinity')"
    )


def convert_to_doubles(values: DataFrame) -> DataFrame:
    """Filter to integers and finite reals, adding `value_type` and the double column `number`."""
    numeric_values = infer_types(values).filter(F.col("value_type").isin(INTEGER, REAL))
    converted = numeric_values.withColumn(
        "number", with_pushdown_barrier(to_real(F.col("cell_value")))
    )
    return converted.filter("abs(number) < double('Infinity')")


def build_class_count_aggs(weight: str = "1") -> list[Column]:
    """Build aggregates that count cells per class. Use `freq` as the weight for value counts."""
    return [
        F.expr(f"sum(IF({predicate}, {weight}, 0)) AS {name}")
        for name, predicate in CELL_CLASSES.items()
    ]
