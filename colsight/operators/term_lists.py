"""Seed term lists from hand-labelled columns and check that the required lists exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.literals import to_sql_array
from colsight.functions.text import fold
from colsight.operators.cells import BY_NAME
from colsight.operators.classify import count_semantic_types, route_columns
from colsight.operators.detectors import DETECTORS
from colsight.operators.dictionaries import CODE_LIST, extract_term_entries
from colsight.operators.evaluation import uppercase_keys
from colsight.operators.joins import lookup_join
from colsight.operators.lexicon import build_lexicon
from colsight.operators.quality import is_placeholder
from colsight.operators.semantic import LABEL_PERCENT, exceeds_percent_sql
from colsight.workspace import checkpoint

# Maps each term list to the semantic type that uses it.
TYPE_BY_DICTIONARY = {
    name: semantic_type
    for semantic_type, detector in DETECTORS.items()
    for name in detector.dictionaries
}
MIN_DATASETS = 2


def extract_seed_terms(values: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Extract candidate terms from columns whose only ground-truth label maps to a term list.

    A term is `accepted` if it appears in at least MIN_DATASETS datasets for that list, and more
    than LABEL_PERCENT of the single-label columns that contain it map to that list.
    """
    has_first, has_last = (
        f"contains(column_name, '{word}')" for word in ("FIRST", "LAST")
    )
    lists_named_after_type = to_sql_array(
        f"'{name}'"
        for name, semantic_type in TYPE_BY_DICTIONARY.items()
        if name == semantic_type
    )
    dict_name_sql = f"""CASE
        WHEN array_contains({lists_named_after_type}, labels[0]) THEN labels[0]
        WHEN labels[0] = 'PERSON_NAME' AND {has_first} != {has_last}
            THEN IF({has_first}, 'FIRST_NAME', 'LAST_NAME') END"""
    labelled_columns = ground_truth.filter("size(labels) = 1").selectExpr(
        *BY_NAME, f"{dict_name_sql} AS dict_name"
    )
    labelled_values = lookup_join(uppercase_keys(values), labelled_columns, BY_NAME)
    terms = labelled_values.filter(~is_placeholder(F.col("cell_value"))).withColumn(
        "term", fold("cell_value")
    )
    counts_by_dataset = terms.groupBy("term", "dict_name", "dataset").agg(
        F.expr("size(collect_set(column_name)) AS n")
    )
    term_counts = counts_by_dataset.groupBy("dict_name", "term").agg(
        F.expr("sum(n) AS column_count"), F.expr("count(*) AS dataset_count")
    )
    exceeds_threshold = exceeds_percent_sql(
        "column_count", "labelled_columns", LABEL_PERCENT
    )
    columns_per_term = F.expr("sum(column_count) OVER (PARTITION BY term)")
    term_stats = term_counts.withColumn("labelled_columns", columns_per_term)
    is_accepted = F.expr(f"dataset_count >= {MIN_DATASETS} AND {exceeds_threshold}")
    return term_stats.filter("dict_name IS NOT NULL").withColumn(
        "accepted", is_accepted
    )


def get_list_status(
    term_lists: DataFrame, codes: DataFrame | None, values: DataFrame
) -> DataFrame:
    """Return usage counts and a `status` for each required or existing list.

    The status is UNKNOWN, UNUSED, MISSING or READY.
    """
    terms = checkpoint(extract_term_entries(term_lists).distinct())
    known_lists = [
        (name, False, semantic_type)
        for name, semantic_type in TYPE_BY_DICTIONARY.items()
    ]
    rows_sql = to_sql_array(
        f"struct{row!r}" for row in [*known_lists, (CODE_LIST, True, CODE_LIST)]
    )
    required_lists = values.sparkSession.range(1).selectExpr(
        f"inline({rows_sql}) AS (list_name, is_code_list, served)"
    )
    join_keys = ["list_name", "is_code_list"]
    entries = terms.selectExpr("dict_name", "false", "term").toDF(*join_keys, "entry")
    entries = entries.union(term_lists.selectExpr("dict_name", "false", "NULL"))
    if codes is not None:
        entries = entries.union(codes.select(F.lit(CODE_LIST), F.lit(True), "code"))
    entry_counts = entries.groupBy(*join_keys).agg(
        F.expr("count(entry) AS usable_entries")
    )

    type_counts = count_semantic_types(values, BY_NAME, build_lexicon(terms, codes))
    candidate_types = route_columns(type_counts).withColumn(
        "served", F.explode("candidates")
    )
    usage = candidate_types.groupBy("served").agg(
        F.expr("count(DISTINCT dataset, column_name) AS needing_columns"),
        F.expr("sum(IF(semantic_type = served, cells, 0)) AS matched_cells"),
    )
    status_sql = """CASE
        WHEN served IS NULL THEN 'UNKNOWN'
        WHEN needing_columns = 0 THEN 'UNUSED'
        WHEN usable_entries = 0 THEN 'MISSING'
        ELSE 'READY' END"""
    report = (
        required_lists.join(entry_counts, join_keys, "full")
        .join(usage, "served", "left")
        .fillna(0)
    )
    return report.withColumn("status", F.expr(status_sql)).drop("served")
