"""Jobs that compute generic column profiles and their individual statistics.

Jobs that write results take an `output` path, which defaults to a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.functions.text import empty_to_null
from colsight.operators import profile
from colsight.operators.cells import (
    BY_NAME,
    BY_POSITION,
    BY_POSITION_AND_NAME,
    merge_value_counts,
    union_tables,
)
from colsight.operators.inference import convert_values, infer_types
from colsight.plans import inputs
from colsight.sinks.documents import (
    build_profile_documents,
    profile_file_name,
    read_profile_documents,
)
from colsight.sources.portal import load_table
from colsight.storage import filter_existing_files, exists, write_files
from colsight.workspace import (
    checkpoint,
    materialize_with_stats,
    new_scratch_path,
    save,
    repartition_small_scan,
)

WAREHOUSE_TABLES = ("orders", "lineitem", "customer", "part", "documents")


def save_profiles(
    headers: DataFrame,
    records: DataFrame,
    output: str,
    datasets: DataFrame | None = None,
) -> DataFrame:
    """Profile a collection, write `<dataset>.json` for each dataset and return the profiles.

    `datasets` may include additional datasets that have no header. Raises `FileExistsError`
    before profiling starts if any output document already exists.
    """
    datasets = headers if datasets is None else datasets
    if exists(headers.sparkSession, output):
        if existing_file := filter_existing_files(
            datasets.select(profile_file_name()), output
        ).first():
            raise FileExistsError(f"{output}/{existing_file.file_name} exists already")
    profiles = checkpoint(profile.profile_records(headers, records))
    write_files(build_profile_documents(profiles, datasets), output)
    return profiles


def resume_profiles(headers: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Resume an interrupted `save_profiles` and return the datasets profiled by this run.

    Datasets with a complete document in `output` are skipped. A partially written document is
    treated as missing and overwritten.
    """
    saved = read_profile_documents(headers, output)
    pending = materialize_with_stats(saved.filter("columns IS NULL").drop("columns"))
    if pending.rows:
        profiles = profile.profile_records(pending.frame, records)
        write_files(
            build_profile_documents(profiles, pending.frame), output, replace=True
        )
    return pending.frame.select("dataset")


def profile_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "service_requests",
) -> DataFrame:
    """Profile every column of one large table and save the result as `<table>.json`."""
    headers, records = union_tables({table: load_table(spark, data_dir, table)})
    profiles = save_profiles(
        headers, records, output or new_scratch_path(spark, "profile")
    )
    return profiles.select("column_name", "ordinal", *profile.PROFILE_COLUMNS)


def profile_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile every column of every raw dataset in one plan and save a document per dataset."""
    headers, records = inputs.load_collection(spark, data_dir)
    return save_profiles(
        headers, records, output or new_scratch_path(spark, "profiles")
    )


def profile_column_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column extracts directly from their value counts, without expanding them to rows."""
    values = inputs.load_extracts(spark, data_dir).withColumn(
        "cell_value", empty_to_null("cell_value")
    )
    return profile.profile_values(merge_value_counts(values, BY_NAME), BY_NAME)


def profile_typed_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = WAREHOUSE_TABLES
) -> DataFrame:
    """Profile typed tables with different schemas together, casting their values to strings.

    Frequent values are omitted for floating-point columns, which have no canonical string form.
    """
    tables = {
        name: repartition_small_scan(load_table(spark, data_dir, name))
        for name in names
    }
    float_column_ids = [
        f"{name}/{ordinal}"
        for name, table in tables.items()
        for ordinal, (_, dtype) in enumerate(table.dtypes, 1)
        if dtype in ("float", "double")
    ]
    frequent_values = F.when(
        ~F.concat_ws("/", *BY_POSITION).isin(float_column_ids), F.col("frequent_values")
    )
    return profile.profile_records(*union_tables(tables)).withColumn(
        "frequent_values", frequent_values
    )


def collection_value_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute value counts for every raw column and save them for downstream jobs."""
    return save(inputs.load_collection_values(spark, data_dir), output)


def infer_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every distinct value in the raw datasets and convert it to that type."""
    values = load_table(spark, data_dir, "dataset_rows").selectExpr(
        "explode(cells) AS cell_value"
    )
    converted = convert_values(values.filter("cell_value != ''").distinct())
    return converted.withColumn("date_value", F.col("date_value").cast("string"))


def column_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells and distinct values by inferred type for each raw column."""
    typed_values = infer_types(inputs.load_collection_values(spark, data_dir))
    return profile.type_counts(typed_values, BY_POSITION_AND_NAME)


def column_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw column's five most frequent values with their share of the dataset's rows."""
    top_values = profile.frequent_values(
        inputs.load_collection_values(spark, data_dir), BY_POSITION
    )
    row_counts = load_table(spark, data_dir, "dataset_rows").groupBy("dataset").count()
    return top_values.join(row_counts, "dataset").selectExpr(
        *BY_POSITION_AND_NAME, "rank", "cell_value", "freq", "freq / count AS share"
    )


def column_text_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each raw column's shortest and longest strings to expose truncated or merged cells."""
    typed_values = infer_types(inputs.load_collection_values(spark, data_dir))
    shortest = profile.shortest_values(typed_values, BY_POSITION).withColumn(
        "extreme", F.lit("SHORTEST")
    )
    longest = profile.longest_values(typed_values, BY_POSITION).withColumn(
        "extreme", F.lit("LONGEST")
    )
    return shortest.unionByName(longest).selectExpr(
        *BY_POSITION_AND_NAME,
        "extreme",
        "rank",
        "cell_value",
        "length(cell_value) AS length",
        "freq AS cells",
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each raw column's numeric values."""
    return profile.compute_histograms(
        inputs.load_collection_values(spark, data_dir, BY_POSITION), BY_POSITION
    )
