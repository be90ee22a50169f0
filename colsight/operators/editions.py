"""Union the editions of a dataset into one table, aligning their slightly different schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.hashing import fingerprint
from colsight.operators.joins import lookup_join
from colsight.operators.relatedness import find_header_families, plain_name
from colsight.workspace import checkpoint, save


def find_family_members(headers: DataFrame) -> DataFrame:
    """Return datasets that have other editions, with their `family` and normalized column `names`."""
    normalized_headers = headers.select(
        "*", F.transform("column_names", plain_name).alias("names")
    )
    return checkpoint(normalized_headers.join(find_header_families(headers), "dataset"))


def merge_family_columns(members: DataFrame) -> DataFrame:
    """Collect each family's distinct column names into `columns`, sorted by code point."""
    column_names = members.selectExpr("family", "explode(names) AS name").filter(
        "name != ''"
    )
    return column_names.groupBy("family").agg(
        F.expr("sort_array(collect_set(name)) AS columns")
    )


def find_skipped_positions(members: DataFrame) -> DataFrame:
    """Return the header entries skipped because their normalized name is EMPTY or REPEATED."""
    reason_sql = """CASE
        WHEN coalesce(name, '') = '' THEN 'EMPTY'
        WHEN array_position(names, name) <= position THEN 'REPEATED' END"""
    header_entries = members.selectExpr(
        "*", "posexplode(names) AS (position, name)"
    ).selectExpr(
        "family",
        "dataset",
        "position + 1 AS ordinal",
        "column_names[position] AS column_name",
        f"{reason_sql} AS reason",
    )
    return header_entries.filter("reason IS NOT NULL")


def align_records(
    records: DataFrame, members: DataFrame, family_columns: DataFrame
) -> DataFrame:
    """Align each member's records to the family schema as `aligned_cells`.

    `first_row_id` is the lowest row ID in the family with identical aligned cells.
    """
    source_indices_sql = (
        "transform(columns, name -> int(array_position(names, name)) - 1) AS sources"
    )
    column_mappings = lookup_join(members, family_columns, ["family"]).selectExpr(
        "family", "dataset", source_indices_sql
    )
    aligned_cells_sql = (
        "transform(sources, source -> nullif(get(cells, source), '')) AS aligned_cells"
    )
    aligned = lookup_join(records, column_mappings, ["dataset"]).selectExpr(
        "family", "dataset", "row_id", aligned_cells_sql
    )
    hashed_rows = save(
        aligned.withColumn("content", fingerprint("family", F.to_json("aligned_cells")))
    )
    hash_counts = hashed_rows.groupBy("content").agg(
        F.expr("min(row_id) AS first"), F.expr("count(*) AS n")
    )
    with_first_row = lookup_join(
        hashed_rows, hash_counts.filter("n > 1"), ["content"], "left"
    )
    return with_first_row.selectExpr(
        *aligned.columns, "coalesce(first, row_id) AS first_row_id"
    )
