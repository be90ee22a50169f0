"""Jobs that index a collection for search and discover relationships within and across datasets."""

from pyspark.sql import DataFrame, SparkSession

from colsight.operators import catalog, dependencies, editions, relatedness
from colsight.operators.cells import BY_NAME, BY_POSITION, explode_headers
from colsight.operators.spelling import group_spelling_variants
from colsight.plans import inputs
from colsight.sinks.keyed_table import KeyedTable
from colsight.sources.portal import load_table
from colsight.workspace import new_scratch_path, save


def build_column_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the catalog table with every raw column's generic and semantic summary."""
    columns = explode_headers(load_table(spark, data_dir, "dataset_headers"))
    values = inputs.load_collection_values(spark, data_dir)
    table = KeyedTable(
        spark, output or new_scratch_path(spark, "catalog"), BY_POSITION, buckets=1
    )
    table.replace(
        catalog.column_catalog(columns, values, inputs.load_lexicon(spark, data_dir))
    )
    return table.read()


def build_value_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save an inverted index from tokens to columns, and return usage statistics per token."""
    return catalog.summarize_tokens(_save_index(spark, data_dir, output))


def search_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Search for all dictionary terms in one batch, and save the ranked matching datasets.

    `index` is the path of a table saved by `build_value_index`. If omitted, it is built first.
    """
    postings = (
        spark.read.parquet(index) if index else _save_index(spark, data_dir, None)
    )
    queries = inputs.load_term_lists(spark, data_dir).selectExpr(
        "upper(term) AS search_text"
    )
    return save(catalog.batch_search_index(postings, queries), output)


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single columns and column pairs that uniquely identify a dataset's rows."""
    return dependencies.find_keys(*inputs.load_collection(spark, data_dir))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and approximate functional dependencies, and count their violations."""
    return dependencies.find_dependencies(*inputs.load_collection(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate an approximate dependency, each with a suggested correction."""
    headers, records = inputs.load_collection(spark, data_dir)
    return dependencies.find_violations(
        records, dependencies.find_dependencies(headers, records)
    )


def coordinate_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of each extracted column with coordinates, for spatial search."""
    return catalog.compute_bounding_boxes(
        inputs.load_extracts(spark, data_dir), BY_NAME
    )


def joinable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible join keys: columns almost fully contained in another dataset's column."""
    return relatedness.find_joinable_columns(inputs.load_extracts(spark, data_dir))


def unionable_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets with near-identical headers, such as yearly editions, that could be unioned."""
    return relatedness.find_similar_headers(
        load_table(spark, data_dir, "dataset_headers")
    )


def stack_dataset_editions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union each dataset's editions by column name, and flag previously published records.

    Writes `output/rows`, sorted to enable file skipping when filtering on `family`. Also writes
    the merged columns to `output/columns` and the skipped header entries to `output/skipped`.
    """
    headers, records = inputs.load_collection(spark, data_dir)
    output = output or new_scratch_path(spark, "editions")
    members = editions.find_family_members(headers)
    columns = save(editions.merge_family_columns(members), f"{output}/columns")
    save(editions.find_skipped_positions(members), f"{output}/skipped")
    aligned = editions.align_records(records, members, columns)
    return save(aligned.orderBy("family", "row_id"), f"{output}/rows")


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group columns into domains by transitive value overlap, regardless of column name."""
    return relatedness.find_domains(inputs.load_extracts(spark, data_dir))


def propagate_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate hand labels to unlabelled columns through transitive value overlap."""
    ground_truth = inputs.hand_labels(spark, data_dir)
    return relatedness.propagate_labels(
        inputs.load_extracts(spark, data_dir), ground_truth
    )


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants within each column and suggest each group's most frequent one."""
    return group_spelling_variants(inputs.load_extracts(spark, data_dir), BY_NAME)


def _save_index(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    postings = catalog.build_token_index(inputs.entries(spark, data_dir))
    index = inputs.with_column_names(postings, data_dir).select(*postings.columns)
    # Sort by token so searches can skip Parquet pages using min/max statistics.
    return save(index.sortWithinPartitions("token"), path)
