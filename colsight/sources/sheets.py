"""Read manually maintained CSV sheets: term lists, code lists and hand labels.

A sheet is a single CSV file, or a folder of files concatenated in name order.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.operators.dictionaries import CODE_LIST, clean_codes, clean_terms
from colsight.operators.ranking import with_preceding_sums
from colsight.sources.quoting import CSV
from colsight.sources.records import read_all_records
from colsight.storage import Listing, exists, list_files

TERM_FIELDS = ("term", "short_form")
CODE_FIELDS = ("code", "description")
LABEL_FIELDS = ("dataset", "column_name", "label1", "label2")
# Match any CSV file except uncommitted Spark output under `_temporary`.
_SHEET_PATH_PATTERN = r"(?s)(?!(.*/)?_temporary/).+\.csv"


def read_term_list(spark: SparkSession, path: str, dict_name: str) -> DataFrame:
    """Read raw (dict_name, term, short_form) rows from a sheet with a header and any file name."""
    terms = _read_terms(list_files(spark, path))
    return terms.select(F.lit(dict_name).alias("dict_name"), *TERM_FIELDS)


def read_term_lists(
    spark: SparkSession, folder: str, beside_codes: bool = False
) -> DataFrame:
    """Read raw term rows from all of a folder's `<dict_name>.csv` sheets in a single scan.

    If `beside_codes` is set, exclude the code list that `read_codes` loads.
    """
    terms = _read_terms(list_files(spark, folder, nested=_SHEET_PATH_PATTERN))
    sheet_name = F.regexp_extract("file_name", r"([^/]+)\.csv(?:/[^/]+)?\z", 1)
    # Spark names partition directories `dict_name=<name>` and escapes the partition value.
    partition_value = _url_decode(F.substring_index(sheet_name, "=", -1))
    dict_name = F.when(sheet_name.startswith("dict_name="), partition_value).otherwise(
        sheet_name
    )
    if beside_codes:
        terms = terms.filter(sheet_name != CODE_LIST)
    return terms.select(dict_name.alias("dict_name"), *TERM_FIELDS)


def read_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's plain, alias and squashed term lists into one cleaned dictionary table."""
    return clean_terms(read_term_lists(spark, folder))


def read_codes(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the folder's headerless code list, or return None if it does not exist."""
    path = f"{folder}/{CODE_LIST}.csv"
    return (
        clean_codes(read_sheet(spark, path, CODE_FIELDS))
        if exists(spark, path)
        else None
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless hand label sheet."""
    return read_sheet(spark, path, LABEL_FIELDS)


def read_sheet(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read a headerless sheet, adding each record's `line_no` for last-wins deduplication.

    Label sheets grow with the collection, so large sheets are read in splits.
    """
    records = read_all_records(list_files(spark, path), CSV, skip_header=False)
    numbered = with_preceding_sums(
        records, ["file_name", "split", "number"], earlier=F.lit(1)
    )
    return _parse_csv_fields(numbered, fields).selectExpr(
        *fields, "earlier + 1 AS line_no"
    )


def _read_terms(listing: Listing) -> DataFrame:
    return _parse_csv_fields(
        read_all_records(listing, CSV, skip_header=True), TERM_FIELDS
    )


def _parse_csv_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse CSV fields. A unique `nullValue` keeps quoted empty fields ''; bare ones are null."""
    schema = ", ".join(f"{name} string" for name in fields)
    row = F.from_csv("record", schema, {"escape": '"', "nullValue": uuid.uuid4().hex})
    return records.withColumn("row", row).select(*records.columns, "row.*")


def _url_decode(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
