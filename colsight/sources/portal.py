"""Read an open-data portal's tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dataset_headers": "dataset string, column_names array<string>",
    "dataset_rows": (
        "row_id bigint, dataset string, cells array<string>, published_at timestamp_ntz"
    ),
    "column_values": "dataset string, column_name string, cell_value string, freq bigint",
    "tsv_files": "file_name string, file_text string",
    "column_files": "file_name string, file_text string",
    "manifests": "manifest_name string, file_text string",
    "hand_labels": (
        "line_no bigint, dataset string, column_name string, label1 string, label2 string"
    ),
    "dictionary_terms": "dict_name string, term string, short_form string",
    "building_codes": "line_no bigint, code string, description string",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its schema from `SCHEMAS`, or infer the schema if it has no entry."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
