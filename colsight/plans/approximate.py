"""Approximate jobs for cheap exploration, trading a bounded error for far less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from colsight.operators import sketches
from colsight.operators.cells import (
    BY_POSITION,
    BY_POSITION_AND_NAME,
    explode_collection_cells,
    explode_non_empty_cells,
    count_column_cells,
    unpivot_table,
)
from colsight.operators.quality import with_month
from colsight.operators.relatedness import find_similar_columns
from colsight.plans import inputs
from colsight.sources.portal import load_table
from colsight.workspace import save


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of every raw column."""
    headers, records = inputs.load_collection(spark, data_dir)
    columns = count_column_cells(headers, records)
    return sketches.estimate_distinct(
        columns, explode_non_empty_cells(records), BY_POSITION
    )


def approx_distinct_growth(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a compact sketch per column and month, and use them to estimate cardinality growth."""
    monthly_sketches = sketches.build_monthly_sketches(
        with_month(inputs.entries(spark, data_dir)), BY_POSITION
    )
    named_sketches = inputs.with_column_names(monthly_sketches, data_dir)
    return sketches.estimate_distinct_growth(save(named_sketches, output), BY_POSITION)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, table: str = "service_requests"
) -> DataFrame:
    """Find the heavy hitters (frequency of at least 1%) in each column of a large table."""
    return sketches.find_heavy_hitters(
        unpivot_table(load_table(spark, data_dir, table)), ["column_name"]
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each raw column's numeric values as an outlier-robust summary."""
    estimates = sketches.estimate_percentiles(
        inputs.entries(spark, data_dir), BY_POSITION
    )
    return inputs.with_column_names(estimates, data_dir).drop("column_name")


def sampled_semantic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's semantic type distribution from 1,000 sampled rows per dataset."""
    headers, records = inputs.load_collection(spark, data_dir)
    cells = explode_collection_cells(headers, sketches.sample_records(records))
    shares = sketches.compute_semantic_shares(
        cells, BY_POSITION_AND_NAME, inputs.load_lexicon(spark, data_dir)
    )
    return shares.drop("column_name")


def approx_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of extracted columns with largely the same values, such as republished ones."""
    return find_similar_columns(inputs.load_extracts(spark, data_dir))
