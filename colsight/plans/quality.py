"""Jobs that detect data quality issues and fix some of them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.operators import cleaning, quality, validation
from colsight.operators.cells import (
    BY_NAME,
    BY_POSITION,
    count_collection_values,
    count_column_cells,
)
from colsight.operators.dictionaries import normalize_terms
from colsight.operators.joins import lookup_join
from colsight.plans import inputs
from colsight.sources.portal import load_table
from colsight.workspace import (
    checkpoint,
    materialize_with_stats,
    new_scratch_path,
    save,
    repartition_small_scan,
)

# Maps service request columns to the dictionaries that define their valid terms.
REQUEST_DICTIONARIES = {
    "site_borough": "BOROUGH",
    "site_neighborhood": "NEIGHBORHOOD",
    "towed_make": "CAR_MAKE",
}


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing headers, ragged or duplicate rows and uninformative columns per dataset."""
    return quality.build_structure_report(*inputs.load_collection(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values whose type differs from their column's dominant type."""
    values = inputs.load_collection_values(spark, data_dir, BY_POSITION)
    return inputs.with_column_names(
        quality.find_type_mismatches(values, BY_POSITION), data_dir
    )


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbers more than three standard deviations from their column's mean."""
    values = inputs.load_collection_values(spark, data_dir, BY_POSITION)
    return inputs.with_column_names(
        quality.find_numeric_outliers(values, BY_POSITION), data_dir
    )


def disguised_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose completeness is inflated by placeholders such as N/A."""
    cell_counts = count_column_cells(*inputs.load_collection(spark, data_dir))
    return quality.count_placeholders(
        cell_counts, inputs.entries(spark, data_dir), BY_POSITION
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the value formats in each extracted column to expose inconsistencies."""
    return quality.count_value_formats(
        inputs.load_extract_values(spark, data_dir), BY_NAME
    )


def column_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in each raw column, exposing codes that happen to parse as dates."""
    formats = quality.count_date_formats(inputs.entries(spark, data_dir), BY_POSITION)
    return inputs.with_column_names(formats, data_dir)


def monthly_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's empty cells and type distribution by month to detect format changes."""
    headers, records = inputs.load_collection(spark, data_dir)
    cell_counts = count_column_cells(
        headers, quality.with_month(records), "month_start"
    )
    entries = quality.with_month(inputs.entries(spark, data_dir))
    return quality.compute_monthly_drift(cell_counts, entries, BY_POSITION)


def validate_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2024-10-01",
) -> DataFrame:
    """Validate rows published on or after `since` against rules derived from all other rows."""
    headers, records = inputs.load_collection(spark, data_dir)
    is_new = (F.col("published_at") >= F.lit(since).cast("timestamp_ntz")).eqNullSafe(
        True
    )
    output = output or new_scratch_path(spark, "validation")
    save_rules(headers, records.filter(~is_new), output)
    return check_delivery(records.filter(is_new), output, output)


def save_rules(headers: DataFrame, history: DataFrame, rules_dir: str) -> None:
    """Derive each column's `rules` and reference `values`, and save both under `rules_dir`."""
    values = checkpoint(count_collection_values(headers, history, BY_POSITION))
    rules = save(validation.derive_rules(values), f"{rules_dir}/rules")
    save(validation.build_reference_values(values, rules), f"{rules_dir}/values")


def check_delivery(records: DataFrame, rules_dir: str, output: str) -> DataFrame:
    """Split records into `output/accepted` and `output/quarantine`, and count failures per rule.

    Each quarantined record lists every column and rule that failed validation.
    """
    read_parquet = records.sparkSession.read.parquet
    rules = read_parquet(f"{rules_dir}/rules")
    reference_values = read_parquet(f"{rules_dir}/values")
    failures = checkpoint(validation.find_failures(records, rules, reference_values))
    failure_reasons = F.expr(
        "sort_array(collect_list(struct(ordinal, rule))) AS failures"
    )
    failed_rows = materialize_with_stats(
        failures.groupBy("row_id").agg(failure_reasons)
    )
    lookup_join(records, failed_rows, ["row_id"]).write.parquet(f"{output}/quarantine")
    lookup_join(records, failed_rows, ["row_id"], "anti").write.parquet(
        f"{output}/accepted"
    )
    return validation.summarize_failures(records, rules, failures)


def load_typed_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "service_requests",
    row_key: str = "request_no",
) -> DataFrame:
    """Cast an all-string table to inferred types and return the type chosen for each column.

    Writes every row to `output/table` and the cells that fail to cast to `output/quarantine`.
    """
    source = load_table(spark, data_dir, table)
    type_choices = cleaning.choose_storage_types(repartition_small_scan(source))
    # Collect to the driver (one row per column), since the result determines the output schema.
    type_choices_arrow = type_choices.toArrow()
    storage_types = {
        row["column_name"]: row["storage_type"]
        for row in type_choices_arrow.to_pylist()
    }
    output = output or new_scratch_path(spark, "typed-table")
    cleaning.apply_storage_types(source, storage_types).write.parquet(f"{output}/table")
    cleaning.find_rejected_cells(source, storage_types, row_key).write.parquet(
        f"{output}/quarantine"
    )
    return spark.createDataFrame(type_choices_arrow)


def standardize_request_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "service_requests",
    dictionaries: Mapping[str, str] = REQUEST_DICTIONARIES,
) -> DataFrame:
    """Write a table with its misspelled terms corrected and return the value mapping."""
    source = load_table(spark, data_dir, table)
    terms = normalize_terms(
        inputs.load_term_lists(spark, data_dir, list(dictionaries.values()))
    )
    value_mapping = checkpoint(
        cleaning.build_standard_value_mapping(source, dictionaries, terms)
    )
    standardized = cleaning.replace_values(source, value_mapping)
    standardized.write.parquet(output or new_scratch_path(spark, "standardized"))
    return value_mapping
