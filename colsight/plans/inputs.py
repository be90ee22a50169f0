"""Shared job inputs derived from the tables in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.functions.routing import SEMANTIC_TYPES
from colsight.operators import cells as raw
from colsight.operators.cells import (
    BY_NAME,
    BY_POSITION,
    BY_POSITION_AND_NAME,
    merge_value_counts,
)
from colsight.operators.detectors import DETECTORS
from colsight.operators.dictionaries import clean_codes, extract_term_entries
from colsight.operators.evaluation import clean_labels
from colsight.operators.joins import lookup_join
from colsight.operators.lexicon import build_lexicon
from colsight.sources.portal import load_table
from colsight.workspace import Measured, repartition_large_input, repartition_small_scan


def load_collection(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the headers and records of the raw datasets."""
    return tuple(
        load_table(spark, data_dir, name)
        for name in ("dataset_headers", "dataset_rows")
    )


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-empty raw cells; use `with_column_names` to drop those without a header."""
    return raw.explode_non_empty_cells(
        repartition_small_scan(load_table(spark, data_dir, "dataset_rows"), "row_id")
    )


def load_collection_values(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BY_POSITION_AND_NAME
) -> DataFrame:
    """Return the value counts of the raw datasets."""
    return raw.count_collection_values(*load_collection(spark, data_dir), keys)


def with_column_names(df: DataFrame, data_dir: str) -> DataFrame:
    """Add `column_name` after the position keys, dropping rows with no matching header."""
    column_names = raw.explode_headers(
        load_table(df.sparkSession, data_dir, "dataset_headers")
    )
    other_columns = [name for name in df.columns if name not in BY_POSITION]
    return lookup_join(df, column_names, BY_POSITION).select(
        *BY_POSITION_AND_NAME, *other_columns
    )


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracted columns as is; a column may contain duplicate values."""
    return load_table(spark, data_dir, "column_values")


def load_extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracted columns, aggregated to one row per column and value."""
    return merge_value_counts(
        repartition_large_input(load_extracts(spark, data_dir), *BY_NAME, "cell_value"),
        BY_NAME,
    )


def load_term_lists(
    spark: SparkSession, data_dir: str, dict_names: Sequence[str] | None = None
) -> DataFrame:
    """Load the raw term lists, optionally filtered to `dict_names`."""
    term_lists = load_table(spark, data_dir, "dictionary_terms")
    return (
        term_lists
        if dict_names is None
        else term_lists.filter(F.col("dict_name").isin(*dict_names))
    )


def load_lexicon(
    spark: SparkSession, data_dir: str, semantic_types: Sequence[str] = SEMANTIC_TYPES
) -> Measured | None:
    """Build a lexicon for only the given types, or return None if all are pattern-based."""
    detectors = [DETECTORS[name] for name in semantic_types]
    if all(detector.pattern for detector in detectors):
        return None
    dict_names = [name for detector in detectors for name in detector.dictionaries]
    codes = None
    if any(detector.uses_codes for detector in detectors):
        codes = clean_codes(load_table(spark, data_dir, "building_codes"))
    return build_lexicon(
        extract_term_entries(load_term_lists(spark, data_dir)), codes, only=dict_names
    )


def hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest hand labels for each column, with uppercased keys."""
    return clean_labels(load_table(spark, data_dir, "hand_labels"))
