"""Generic column profiling: completeness, distinct and frequent values, and per-type statistics.

Each statistic can be computed separately. `profile_values` computes them all in a fixed number
of passes, regardless of the number of columns or datasets. Inputs named `values` are value
counts; those named `typed` are value counts processed by `convert_values`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.value_types import DATE, DATE_FORMATS, INTEGER, REAL, TEXT
from colsight.operators import moments
from colsight.operators.cells import (
    BY_POSITION,
    count_collection_values,
    explode_headers,
)
from colsight.operators.inference import convert_to_doubles, convert_values
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import top_k
from colsight.workspace import checkpoint, materialize_with_stats, save

TOP_VALUES = 5
HISTOGRAM_BINS = 10


def _build_numeric_stats(prefix: str, value_type: str) -> dict[str, str]:
    condition = f"value_type = '{value_type}'"
    return {
        f"{prefix}_count": f"sum(IF({condition}, freq, 0))",
        f"{prefix}_min": f"min({prefix}_value)",
        f"{prefix}_max": f"max({prefix}_value)",
        f"{prefix}_mean": moments.mean(condition),
        f"{prefix}_stddev": moments.stddev_sql(condition),
    }


_TEXT_LENGTH = f"IF(value_type = '{TEXT}', length(cell_value), NULL)"

# Profile statistics, defined as SQL aggregates over one column's value counts.
COMPLETENESS_STATS = {
    "non_empty_cells": "sum(IF(cell_value IS NULL, 0, freq))",
    "empty_cells": "sum(IF(cell_value IS NULL, freq, 0))",
    "distinct_values": "count(*)",
}
INTEGER_STATS = _build_numeric_stats("integer", INTEGER)
REAL_STATS = _build_numeric_stats("real", REAL)
DATE_STATS = {
    "date_count": f"sum(IF(value_type = '{DATE}', freq, 0))",
    "date_min": "string(min(date_value)) || ' 00:00:00'",
    "date_max": "string(max(date_value)) || ' 00:00:00'",
}
TEXT_STATS = {
    "text_count": f"count_if(value_type = '{TEXT}')",
    "average_length": f"avg({_TEXT_LENGTH})",
}
PROFILE_STATS = (
    COMPLETENESS_STATS | INTEGER_STATS | REAL_STATS | DATE_STATS | TEXT_STATS
)

# Ascending sort key for each top-k value list in the profile.
_VALUE_LIST_SORT_KEYS = {
    "frequent_values": "-freq",
    "shortest_values": "text_length",
    "longest_values": "-text_length",
}

PROFILE_COLUMNS = (
    *COMPLETENESS_STATS,
    "frequent_values",
    *INTEGER_STATS,
    *REAL_STATS,
    *DATE_STATS,
    "text_count",
    "shortest_values",
    "longest_values",
    "average_length",
)
_COUNT_COLUMNS = (
    *COMPLETENESS_STATS,
    "integer_count",
    "real_count",
    "date_count",
    "text_count",
)


def summarize(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, str]) -> DataFrame:
    """Group by `keys` and compute the given SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def fill_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count non-empty cells, empty cells and distinct values (including the empty value)."""
    return summarize(values, keys, COMPLETENESS_STATS)


def frequent_values(
    values: DataFrame, keys: Sequence[str], k: int = TOP_VALUES
) -> DataFrame:
    """Return the `k` most frequent values with their `rank`, breaking ties by value, nulls first."""
    return top_k(values, keys, [F.desc("freq"), "cell_value"], k)


def type_counts(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cell count, distinct count and share of non-empty cells per column and type."""
    aggs = {"cells": "sum(freq)", "distinct_values": "count(*)"}
    counts = summarize(
        typed.filter("value_type IS NOT NULL"), [*keys, "value_type"], aggs
    )
    non_empty_count = F.sum("cells").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("cells") / non_empty_count)


def integer_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, range, mean and population standard deviation of each column's integers."""
    integers = checkpoint(typed.filter(F.col("value_type") == INTEGER))
    return summarize(moments.with_offsets(integers, keys), keys, INTEGER_STATS)


def real_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same statistics as `integer_stats` for real cells only. NaN sorts highest."""
    reals = checkpoint(typed.filter(F.col("value_type") == REAL))
    return summarize(moments.with_offsets(reals, keys), keys, REAL_STATS)


def date_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and range of each column's date cells."""
    return summarize(typed.filter(F.col("value_type") == DATE), keys, DATE_STATS)


def text_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and mean length of each column's distinct text values."""
    return summarize(_filter_text_values(typed), keys, TEXT_STATS)


def shortest_values(
    typed: DataFrame, keys: Sequence[str], k: int = TOP_VALUES
) -> DataFrame:
    """Return the `k` shortest text values with their `rank`, breaking ties by value."""
    return top_k(
        _filter_text_values(typed), keys, [F.length("cell_value"), "cell_value"], k
    )


def longest_values(
    typed: DataFrame, keys: Sequence[str], k: int = TOP_VALUES
) -> DataFrame:
    """Return the `k` longest text values with their `rank`, breaking ties by value."""
    return top_k(
        _filter_text_values(typed),
        keys,
        [F.length("cell_value").desc(), "cell_value"],
        k,
    )


def compute_histograms(
    values: DataFrame, keys: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count the `cells` in `num_bins` equal-width bins between each column's min and max.

    Integers and finite reals are binned together. Bins are numbered from 1; empty bins are omitted.
    """
    numbers = checkpoint(convert_to_doubles(values).select(*keys, "number", "freq"))
    ranges = summarize(numbers, keys, {"low": "min(number)", "high": "max(number)"})
    # Halve before subtracting to avoid overflow.
    normalized = "coalesce(try_divide(number / 2 - low / 2, high / 2 - low / 2), 0)"
    binned = lookup_join(numbers, ranges, keys).withColumn(
        "bin", F.expr(f"least(int({normalized} * {num_bins}) + 1, {num_bins})")
    )
    aggs = {
        "cells": "sum(freq)",
        "min_value": "min(number)",
        "max_value": "max(number)",
    }
    return summarize(binned, [*keys, "bin"], aggs)


def profile_values(
    values: DataFrame,
    keys: Sequence[str],
    k: int = TOP_VALUES,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return one row per column with all of `PROFILE_COLUMNS`.

    If a column has no values of a type, that type's count is 0 and its other statistics are null.
    """
    typed = save(convert_values(values, date_formats))
    stats = summarize(moments.with_offsets(typed, keys), keys, PROFILE_STATS)
    return stats.join(_collect_top_value_lists(typed, keys, k), list(keys)).select(
        *keys, *PROFILE_COLUMNS
    )


def profile_records(
    headers: DataFrame,
    records: DataFrame,
    k: int = TOP_VALUES,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Profile every column in a collection, including the columns of empty datasets."""
    materialized_headers = materialize_with_stats(headers)
    values = count_collection_values(materialized_headers, records, BY_POSITION)
    profile = profile_values(values, BY_POSITION, k, date_formats)
    full_profile = explode_headers(materialized_headers.frame).join(
        profile, list(BY_POSITION), "left"
    )
    return full_profile.fillna(0, _COUNT_COLUMNS).withColumn(
        "frequent_values", F.expr("coalesce(frequent_values, array())")
    )


def _filter_text_values(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("value_type") == TEXT)


def _collect_top_value_lists(
    typed: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Build all three top-k lists in a single ranking by exploding each value once per list."""
    entries = typed.selectExpr(
        *keys, "cell_value", "freq", f"{_TEXT_LENGTH} AS text_length"
    )
    entries = entries.selectExpr(
        *keys,
        "cell_value",
        f"posexplode(array({', '.join(_VALUE_LIST_SORT_KEYS.values())})) AS (list, place)",
    )
    ranked = top_k(
        entries.filter("place IS NOT NULL"), [*keys, "list"], ["place", "cell_value"], k
    )
    list_template = "sort_array(collect_list(IF(list = {}, struct(rank, cell_value), NULL))).cell_value"
    aggs = {
        name: f"nullif({list_template.format(i)}, array())"
        for i, name in enumerate(_VALUE_LIST_SORT_KEYS)
    }
    return summarize(ranked, keys, aggs)
