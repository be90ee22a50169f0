"""Read and write JSON profiles: one file per dataset, or per column for semantic profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.operators.cells import BY_NAME
from colsight.sinks.keyed_table import KeyedTable
from colsight.storage import encode_name_part, read_files, write_files

# The `data_types` entries in document order, each mapping JSON fields to profile columns.
_DATA_TYPE_FIELDS = {
    "INTEGER (LONG)": {
        "count": "integer_count",
        "max_value": "integer_max",
        "min_value": "integer_min",
        "mean": "integer_mean",
        "stddev": "integer_stddev",
    },
    "REAL": {
        "count": "real_count",
        "max_value": "real_max",
        "min_value": "real_min",
        "mean": "real_mean",
        "stddev": "real_stddev",
    },
    "DATE/TIME": {
        "count": "date_count",
        "max_value": "date_max",
        "min_value": "date_min",
    },
    "TEXT": {
        "count": "text_count",
        "shortest_values": "shortest_values",
        "longest_values": "longest_values",
        "average_length": "average_length",
    },
}
_COLUMN_FIELDS = {
    "column_name": "column_name",
    "number_non_empty_cells": "non_empty_cells",
    "number_empty_cells": "empty_cells",
    "number_distinct_values": "distinct_values",
    "frequent_values": "frequent_values",
}

# Min and max values are numbers or dates depending on the entry's type, so read them as strings.
PROFILE_DOCUMENT_SCHEMA = """
    dataset_name string,
    columns array<struct<
        column_name string, number_non_empty_cells bigint, number_empty_cells bigint,
        number_distinct_values bigint, frequent_values array<string>,
        data_types array<struct<
            type string, count bigint, max_value string, min_value string, mean double,
            stddev double, shortest_values array<string>, longest_values array<string>,
            average_length double>>>>"""


def profile_file_name() -> Column:
    """Return the profile document's file name for the row's `dataset`."""
    return F.concat(encode_name_part("dataset"), F.lit(".json")).alias("file_name")


def build_profile_documents(profiles: DataFrame, datasets: DataFrame) -> DataFrame:
    """Build one (file_name, file_text) row per dataset, including datasets with no columns."""
    entries = profiles.selectExpr(
        "dataset", f"struct(ordinal, {_column_json_sql()} AS json) AS entry"
    )
    all_entries = entries.unionByName(
        datasets.select("dataset"), allowMissingColumns=True
    )
    columns_sql = "array_join(sort_array(collect_list(entry)).json, ',')"
    document_sql = _append_json_array_sql(
        _json_object_sql({"dataset_name": "dataset"}), "columns", columns_sql
    )
    documents = all_entries.groupBy("dataset").agg(
        F.expr(f"{document_sql} AS file_text")
    )
    return documents.select(profile_file_name(), "file_text")


def read_profile_documents(datasets: DataFrame, profile_dir: str) -> DataFrame:
    """Add `columns` from each dataset's document, or null if it is missing or partially written."""
    documents = read_files(datasets.select("*", profile_file_name()), profile_dir)
    schema = f"{PROFILE_DOCUMENT_SCHEMA}, damaged string"
    parsed = F.from_json("file_text", schema, {"columnNameOfCorruptRecord": "damaged"})
    is_valid_sql = "document.damaged IS NULL AND document.dataset_name = dataset"
    return documents.withColumn("document", with_pushdown_barrier(parsed)).selectExpr(
        *datasets.columns, f"IF({is_valid_sql}, document.columns, NULL) AS columns"
    )


def build_semantic_documents(profiles: DataFrame) -> DataFrame:
    """Build one (file_name, file_text) row per column, named `<dataset>.<column>.json`."""
    encoded_dataset = F.replace(encode_name_part("dataset"), F.lit("."), F.lit(","))
    type_count_sql = "(name, cells) -> struct(name AS semantic_type, cells AS count)"
    document_sql = _json_object_sql(
        {
            "column_name": "upper(column_name)",
            "actualTypes": "header_labels",
            "semantic_types": f"zip_with(semantic_types, type_cells, {type_count_sql})",
            "predictLabel": "predicted_labels",
        }
    )
    return profiles.select(
        F.concat_ws(
            ".", encoded_dataset, encode_name_part("column_name"), F.lit("json")
        ).alias("file_name"),
        F.expr(f"{document_sql} AS file_text"),
    )


def save_semantic_profiles(profiles: DataFrame, profile_dir: str) -> None:
    """Write or overwrite each column's document and store this run's counts in `_counts`."""
    write_files(build_semantic_documents(profiles), profile_dir, replace=True)
    counts = profiles.select(*BY_NAME, "semantic_types", "type_cells")
    _latest_counts_table(profiles.sparkSession, profile_dir).replace(counts)


def read_semantic_counts(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Read the cell counts per column and `semantic_type` from the latest run in `profile_dir`."""
    entries_sql = (
        "inline(arrays_zip(semantic_types, type_cells)) AS (semantic_type, cells)"
    )
    return (
        _latest_counts_table(spark, profile_dir)
        .read()
        .selectExpr(*BY_NAME, entries_sql)
    )


def _latest_counts_table(spark: SparkSession, profile_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{profile_dir}/_counts", BY_NAME, buckets=1)


def _column_json_sql() -> str:
    """Build SQL that serializes a column profile to JSON.

    The `data_types` entries have different schemas, so they are concatenated as strings instead
    of being put in an array.
    """
    entries = [
        f"IF({fields['count']} > 0, {_json_object_sql({'type': repr(type_name), **fields})}, NULL)"
        for type_name, fields in _DATA_TYPE_FIELDS.items()
    ]
    return _append_json_array_sql(
        _json_object_sql(_COLUMN_FIELDS),
        "data_types",
        f"concat_ws(',', {', '.join(entries)})",
    )


def _json_object_sql(fields: dict[str, str]) -> str:
    struct_args = ", ".join(
        f"'{name}', {value_sql}" for name, value_sql in fields.items()
    )
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"


def _append_json_array_sql(object_sql: str, name: str, items_sql: str) -> str:
    """Build SQL that appends an array field of already serialized items to a JSON object."""
    return f"""concat(regexp_replace({object_sql}, '[}}]$', ''), ',"{name}":[', {items_sql}, ']}}')"""
