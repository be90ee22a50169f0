"""Build the lookup tables for matching and detection from raw term and code lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.text import fold, squash, tokenize

# ALIAS_DICTIONARY also uses `short_form` as a term. SQUASHED_DICTIONARY ignores separators.
ALIAS_DICTIONARY = "COLOR"
SQUASHED_DICTIONARY = "NEIGHBORHOOD"
CODE_LIST = "BUILDING_CLASSIFICATION"


def extract_term_entries(raw_terms: DataFrame) -> DataFrame:
    """Explode raw (dict_name, term, short_form) rows into one (dict_name, term) per usable field.

    Terms are uppercased but not trimmed or deduplicated.
    """
    dict_name = F.col("dict_name")
    fields = F.array(
        F.when(dict_name == SQUASHED_DICTIONARY, squash("term")).otherwise(
            F.col("term")
        ),
        F.when(dict_name == ALIAS_DICTIONARY, F.col("short_form")),
    )
    entries = raw_terms.select("dict_name", F.explode(fields).alias("field")).filter(
        "field != ''"
    )
    return entries.selectExpr("dict_name", "upper(field) AS term")


def clean_terms(raw_terms: DataFrame) -> DataFrame:
    """Deduplicate each dictionary's terms, recording their occurrence counts in `entries`."""
    return (
        extract_term_entries(raw_terms)
        .groupBy("dict_name", "term")
        .agg(F.expr("count(*) AS entries"))
    )


def normalize_terms(raw_terms: DataFrame) -> DataFrame:
    """Trim, uppercase and deduplicate terms so they can be used directly as cell values."""
    return (
        raw_terms.select("dict_name", fold("term").alias("term"))
        .filter("term != ''")
        .distinct()
    )


def clean_codes(raw_codes: DataFrame) -> DataFrame:
    """Keep the last line for each code and tokenize its description into `words`."""
    latest_codes = (
        raw_codes.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            F.expr("coalesce(max_by(description, line_no), '') AS description"),
            F.expr("max(line_no) AS line_no"),
        )
    )
    return latest_codes.select(
        "code", tokenize("description").alias("words"), "line_no"
    )
