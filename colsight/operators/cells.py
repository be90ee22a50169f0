"""Unpivot tables of any schema into long-format cells, and aggregate cells into value counts.

A *cell* row identifies its source column and holds `cell_value`, which is null for an empty cell.
*Value counts* have one row per column and distinct `cell_value`, with its `freq`. An operator's
`keys` argument lists the key columns that identify a profiled column.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from colsight.functions.literals import sql_array, sql_name
from colsight.operators.joins import fits_broadcast, lookup_join
from colsight.workspace import Measured, materialize_with_stats, save

# Raw dataset columns are keyed by position because names may be blank or duplicated.
BY_POSITION = ("dataset", "ordinal")
BY_POSITION_AND_NAME = ("dataset", "ordinal", "column_name")
# Columns extracted from their dataset have no position, so they are keyed by name.
BY_NAME = ("dataset", "column_name")


def table_to_records(df: DataFrame) -> DataFrame:
    """Convert each row to a `cells` string array, with timestamps as dates and nested types as JSON."""
    return df.selectExpr(f"array({', '.join(map(_to_string_sql, df.schema))}) AS cells")


def unpivot_table(df: DataFrame) -> DataFrame:
    """Unpivot a batch or streaming DataFrame into (ordinal, column_name, cell_value) rows."""
    return (
        table_to_records(df)
        .selectExpr("posexplode(cells) AS (position, cell)")
        .selectExpr(
            "position + 1 AS ordinal",
            f"{sql_array(df.columns)}[position] AS column_name",
            "nullif(cell, '') AS cell_value",
        )
    )


def union_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Union tables with different schemas into one collection and return its headers and records."""
    spark = next(iter(tables.values())).sparkSession
    header_structs = [
        F.struct(
            F.lit(name).alias("dataset"), F.expr(sql_array(df.columns)).alias("names")
        )
        for name, df in tables.items()
    ]
    headers_df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*header_structs))
    )
    record_dfs = [
        table_to_records(df).select(F.lit(name).alias("dataset"), "cells")
        for name, df in tables.items()
    ]
    return headers_df.toDF("dataset", "column_names"), reduce(
        DataFrame.unionByName, record_dfs
    )


def explode_headers(headers_df: DataFrame) -> DataFrame:
    """Explode headers into one (dataset, ordinal, column_name) row per column."""
    exploded_df = headers_df.selectExpr(
        "dataset", "posexplode(column_names) AS (position, column_name)"
    )
    return exploded_df.selectExpr("dataset", "position + 1 AS ordinal", "column_name")


def join_headers(records_df: DataFrame, headers: DataFrame | Measured) -> DataFrame:
    """Add `column_names` to each record, dropping records whose dataset has no header."""
    return lookup_join(records_df, headers, ["dataset"])


def explode_collection_cells(
    headers: DataFrame | Measured, records_df: DataFrame
) -> DataFrame:
    """Explode each record into one cell per header position, preserving its other columns.

    Records shorter than the header are padded with empty cells, and longer ones are truncated.
    """
    passthrough_cols = [name for name in records_df.columns if name != "cells"]
    exploded_df = join_headers(records_df, headers).selectExpr(
        *passthrough_cols,
        "cells",
        "posexplode(column_names) AS (position, column_name)",
    )
    return exploded_df.selectExpr(
        *passthrough_cols,
        "position + 1 AS ordinal",
        "column_name",
        "nullif(get(cells, position), '') AS cell_value",
    )


def explode_non_empty_cells(records_df: DataFrame) -> DataFrame:
    """Explode records into non-empty cells by `ordinal`, including cells with no header entry.

    Aggregating these cells before joining the headers avoids shuffling raw records.
    """
    passthrough_cols = [name for name in records_df.columns if name != "cells"]
    exploded_df = records_df.selectExpr(
        *passthrough_cols, "posexplode(cells) AS (position, cell_value)"
    )
    non_empty_df = exploded_df.filter("cell_value != ''")
    return non_empty_df.selectExpr(
        *passthrough_cols, "position + 1 AS ordinal", "cell_value"
    )


def count_column_cells(
    headers_df: DataFrame, records_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the `cells` in each header column for every `group_cols` group that has records."""
    row_counts_df = records_df.groupBy("dataset", *group_cols).agg(
        F.expr("count(*) AS cells")
    )
    exploded_df = headers_df.join(row_counts_df, "dataset").selectExpr(
        "dataset",
        *group_cols,
        "cells",
        "posexplode(column_names) AS (position, column_name)",
    )
    return exploded_df.selectExpr(
        "dataset", "position + 1 AS ordinal", "column_name", *group_cols, "cells"
    )


def count_collection_values(
    headers: DataFrame | Measured, records_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the value counts of `explode_collection_cells` without shuffling raw records.

    If the headers are too large to broadcast, they are joined after aggregation instead. A column's
    empty cell count is then its dataset's row count minus its non-empty cell count.
    """
    headers = (
        headers if isinstance(headers, Measured) else materialize_with_stats(headers)
    )
    if fits_broadcast(headers):
        return count_values(explode_collection_cells(headers, records_df), keys)
    counts_df = save(count_values(explode_non_empty_cells(records_df), BY_POSITION))
    column_stats = materialize_with_stats(
        count_column_cells(headers.frame, records_df), as_table=True
    )
    non_empty_totals_df = counts_df.groupBy(*BY_POSITION).agg(
        F.expr("sum(freq) AS used")
    )
    empty_counts_df = column_stats.frame.join(
        non_empty_totals_df, list(BY_POSITION), "left"
    ).selectExpr(
        *keys, "string(NULL) AS cell_value", "cells - coalesce(used, 0) AS freq"
    )
    non_empty_counts_df = lookup_join(counts_df, column_stats, BY_POSITION).select(
        *empty_counts_df.columns
    )
    return non_empty_counts_df.unionByName(empty_counts_df.filter("freq > 0"))


def count_values(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute value counts. The shuffle key includes the value, so large columns don't cause skew."""
    return cells_df.groupBy(*keys, "cell_value").agg(F.expr("count(*) AS freq"))


def merge_value_counts(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge value counts by summing `freq` across rows with the same keys and value."""
    return values_df.groupBy(*keys, "cell_value").agg(F.expr("sum(freq) AS freq"))


def _to_string_sql(field: StructField) -> str:
    name = sql_name(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({name})"
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return f"string(date({name}))"
    if isinstance(field.dataType, BinaryType):
        return f"concat('0x', hex({name}))"
    return f"string({name})"
