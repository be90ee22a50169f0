"""Numerically stable weighted means and population standard deviations.

A naive sum of squares loses all precision on long identifiers and overflows on large reals.
Each number is therefore shifted to an `offset` from an `origin`, its group's mode, using exact
decimal subtraction for integers. Reals are also divided by `unit`, a power of two near the
group's largest magnitude. A group is one column's integers or one column's reals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.operators.joins import lookup_join


def with_offsets(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `origin`, `offset` and `unit` such that each number equals (origin + offset) * unit.

    They are null for non-numeric values, and a non-finite real makes its group's moments NaN.
    `typed` is read twice, so it should be materialized.
    """
    group_keys = [*keys, "value_type"]
    numbers = typed.filter("integer_value IS NOT NULL OR real_value IS NOT NULL")
    origins = numbers.groupBy(*group_keys).agg(
        F.expr("max_by(integer_value, freq) AS integer_origin"),
        F.expr("max_by(real_value, freq) AS real_origin"),
        F.expr(
            "coalesce(pow(2, rint(log2(max(abs(real_value)) + 1e-300)) - 1), 1) AS unit"
        ),
    )
    offset_sql = """coalesce(
        double(try_subtract(integer_value, integer_origin)),
        double(integer_value) - double(integer_origin),
        real_value / unit - real_origin / unit)"""
    return lookup_join(typed, origins, group_keys, "left").selectExpr(
        *typed.columns,
        "unit",
        "coalesce(double(integer_origin), real_origin / unit) AS origin",
        f"{offset_sql} AS offset",
    )


def mean_offset_sql(condition: str = "true", power: int = 1) -> str:
    """Return SQL for the weighted mean of `offset ** power` over rows matching `condition`."""
    term = " * ".join(["offset"] * power)
    return f"try_divide(sum(IF({condition}, freq * {term}, NULL)), sum(IF({condition}, freq, NULL)))"


def offset_stddev_sql(condition: str = "true") -> str:
    """Return SQL for the population standard deviation of `offset` over rows matching `condition`."""
    variance = (
        f"({mean_offset_sql(condition, 2)} - pow({mean_offset_sql(condition)}, 2))"
    )
    return f"sqrt(abs({variance}))"


def mean(condition: str) -> str:
    """Return SQL for the weighted mean. `condition` must select a single group."""
    origin = f"max(IF({condition}, origin, NULL))"
    return (
        f"({origin} + {mean_offset_sql(condition)}) * max(IF({condition}, unit, NULL))"
    )


def stddev_sql(condition: str) -> str:
    """Return SQL for the population standard deviation. `condition` must select a single group."""
    return f"{offset_stddev_sql(condition)} * max(IF({condition}, unit, NULL))"
