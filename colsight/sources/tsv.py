"""Read multiple TSV datasets at once, each with its own header and all values as strings.

A field that starts with a double quote extends to its closing quote and may contain tabs and line
breaks; inside it a backslash escapes a quote or a backslash. Spark's CSV reader would align columns
across files by position, so each record is returned as an array of cells with its file name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.sources.quoting import TSV
from colsight.sources.records import read_all_records, read_first_records
from colsight.storage import Listing, list_files

_FIELD_PATTERN = r'(?s)\t((?:"(?:[^"\\]++|\\.?+)*+)?+[^\t]*+)'
_UNQUOTE_PATTERN = r'\A"|"\z|\\(["\\])'


def read_datasets(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the headers and records of a single file or a folder of files."""
    return parse_files(list_files(spark, path))


def parse_files(listing: Listing) -> tuple[DataFrame, DataFrame]:
    """Parse the listed files into headers (dataset, column_names) and records (dataset, cells).

    Empty lines are skipped. An empty column name becomes `_c` plus its zero-based position, and
    duplicate names (case-insensitive) get that position appended. A field with an unterminated
    quote ends at the end of its line.
    """
    headers = _split_fields(read_first_records(listing, TSV)).selectExpr(
        "*", "transform(cells, name -> lower(name)) AS lowered"
    )
    names_expr = """transform(cells, (name, position) -> CASE
        WHEN name = '' THEN '_c' || position
        WHEN size(array_remove(lowered, lower(name))) < size(lowered) - 1 THEN name || position
        ELSE name END)"""
    records = read_all_records(listing, TSV, skip_header=True)
    return headers.selectExpr(
        "dataset", f"{names_expr} AS column_names"
    ), _split_fields(records)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one file as a table with a string column per header field. Empty cells become null."""
    headers, records = read_datasets(spark, path)
    header_rows = headers.take(2)
    if len(header_rows) != 1:
        raise ValueError(f"Expected exactly one dataset with a header at {path}")
    column_names = header_rows[0].column_names
    cell_exprs = [
        f"nullif(get(cells, {position}), '')" for position in range(len(column_names))
    ]
    return records.selectExpr(*cell_exprs).toDF(*column_names)


def _split_fields(records: DataFrame) -> DataFrame:
    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(field, _UNQUOTE_PATTERN, "$1")
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), "record"), F.lit(_FIELD_PATTERN), 1
    )
    has_quotes = F.col("record").contains('"')
    cells = F.when(has_quotes, F.transform(fields, unquote)).otherwise(
        F.split("record", "\t")
    )
    return records.select(F.col("file_name").alias("dataset"), cells.alias("cells"))
