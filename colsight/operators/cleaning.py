"""Cast and standardize an all-string table using column profiles and dictionaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.functions.literals import sql_array, sql_name, sql_string
from colsight.functions.text import fold
from colsight.functions.value_types import (
    DATE,
    INTEGER,
    REAL,
    TEXT,
    to_date,
    to_integer,
    to_real,
    value_type,
)
from colsight.operators.cells import count_values, unpivot_table
from colsight.operators.inference import build_class_count_aggs, infer_types
from colsight.operators.joins import lookup_join
from colsight.operators.matching import match_fuzzy
from colsight.operators.quality import DOMINANT_PERCENT
from colsight.workspace import checkpoint, materialize_with_stats

# SQL for the number of valid cells per storage type, ordered from narrowest type to widest.
_VALID_CELL_COUNT_SQL = {
    INTEGER: "integer_cells",
    REAL: "integer_cells + real_cells",
    DATE: "date_cells",
    TEXT: "filled",
}


def choose_storage_types(
    df: DataFrame, min_percent: int = DOMINANT_PERCENT
) -> DataFrame:
    """Choose each column's narrowest `storage_type` that fits `min_percent` of its non-empty cells."""
    counts_df = (
        infer_types(unpivot_table(df))
        .groupBy("column_name")
        .agg(F.expr("count(cell_value) AS filled"), *build_class_count_aggs())
    )
    columns_df = df.sparkSession.sql(
        f"SELECT explode({sql_array(df.columns)}) AS column_name"
    )
    type_clauses = " ".join(
        f"WHEN filled > 0 AND ({count_sql}) * 100 >= filled * {min_percent} THEN '{storage_type}'"
        for storage_type, count_sql in _VALID_CELL_COUNT_SQL.items()
    )
    count_clauses = " ".join(
        f"WHEN '{storage_type}' THEN {count_sql}"
        for storage_type, count_sql in _VALID_CELL_COUNT_SQL.items()
    )
    return (
        columns_df.join(counts_df, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            f"CASE {type_clauses} ELSE '{TEXT}' END AS storage_type",
            f"CASE storage_type {count_clauses} END AS loaded_cells",
            "filled - loaded_cells AS rejected_cells",
            "empty_cells",
        )
    )


def apply_storage_types(df: DataFrame, storage_types: Mapping[str, str]) -> DataFrame:
    """Cast each column to its storage type, keeping all rows. Empty and invalid cells become null."""
    return df.select(
        *(
            _cast_to_storage_type(name, storage_types[name]).alias(name)
            for name in df.columns
        )
    )


def find_rejected_cells(
    df: DataFrame, storage_types: Mapping[str, str], row_key: str
) -> DataFrame:
    """Return `row_key`, `column_name` and `raw_value` for each non-empty cell that fails to cast."""
    rejected_structs = [
        F.when(
            F.isnull(_cast_to_storage_type(name, storage_type)),
            F.expr(
                f"struct({sql_string(name)} AS column_name, {sql_name(name)} AS raw_value)"
            ),
        )
        for name, storage_type in storage_types.items()
    ]
    rejected_df = df.select(
        sql_name(row_key), F.array(*rejected_structs).alias("_unloaded")
    )
    return rejected_df.select(sql_name(row_key), F.inline_outer("_unloaded")).filter(
        "raw_value != ''"
    )


def build_standard_value_mapping(
    df: DataFrame, dict_by_column: Mapping[str, str], terms_df: DataFrame
) -> DataFrame:
    """Map each distinct value in the columns listed in `dict_by_column` to a `standard_value`.

    The trimmed, uppercased value resolves to an exact dictionary match (`matched_by` TERM) or the
    best fuzzy match (FUZZY). Unmatched values map to the original value (NONE).
    """
    cells_df = unpivot_table(df.select(*map(sql_name, dict_by_column))).filter(
        "cell_value IS NOT NULL"
    )
    values_df = count_values(cells_df, ["ordinal", "column_name"]).select(
        "column_name",
        F.expr(f"{sql_array(list(dict_by_column.values()))}[ordinal - 1] AS dict_name"),
        F.expr("cell_value AS raw_value"),
        fold("cell_value").alias("cell_value"),
        "freq",
    )
    lookup_df = terms_df.selectExpr(
        "dict_name", "term AS cell_value", "term AS exact_term"
    )
    joined_df = checkpoint(
        lookup_join(values_df, lookup_df, ["dict_name", "cell_value"], "left")
    )
    fuzzy_matches_df = match_fuzzy(joined_df.filter("exact_term IS NULL"), terms_df)
    join_keys = ["column_name", "raw_value"]
    return joined_df.join(
        fuzzy_matches_df.select(*join_keys, "best_term"), join_keys, "left"
    ).selectExpr(
        "column_name",
        "raw_value AS cell_value",
        "coalesce(exact_term, best_term, raw_value) AS standard_value",
        "nvl2(exact_term, 'TERM', nvl2(best_term, 'FUZZY', 'NONE')) AS matched_by",
        "freq AS cells",
    )


def replace_values(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each value listed in `mapping_df` with its `standard_value`."""
    changed_df = mapping_df.filter("standard_value != cell_value").selectExpr(
        "column_name AS _column", "cell_value AS _raw", "standard_value AS _standard"
    )
    replacements = materialize_with_stats(changed_df, columns=F.collect_set("_column"))
    result_df = df
    for name in sorted(replacements.figures["columns"]):
        keyed_df = result_df.withColumns(
            {"_column": F.lit(name), "_raw": F.col(sql_name(name))}
        )
        joined_df = lookup_join(keyed_df, replacements, ["_column", "_raw"], "left")
        result_df = joined_df.withColumn(name, F.coalesce("_standard", "_raw")).drop(
            *changed_df.columns
        )
    return result_df


def _cast_to_storage_type(column_name: str, storage_type: str) -> Column:
    value = F.col(sql_name(column_name))
    if storage_type == INTEGER:
        return F.when(value_type(value) == INTEGER, to_integer(value))
    if storage_type == REAL:
        return F.when(value_type(value).isin(INTEGER, REAL), to_real(value))
    if storage_type == DATE:
        return to_date(value)
    return F.nullif(value, F.lit(""))
