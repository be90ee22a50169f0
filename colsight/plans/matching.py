"""Jobs that measure dictionary coverage of the extracted columns and extend the dictionaries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.operators.cells import BY_NAME, merge_value_counts
from colsight.operators.dictionaries import clean_terms, normalize_terms
from colsight.operators.growth import discover_new_terms
from colsight.operators.lexicon import FUZZY_DICTIONARIES
from colsight.operators.matching import (
    match_exact,
    match_fragments,
    match_fuzzy,
    match_tokens,
)
from colsight.operators.term_lists import TYPE_BY_DICTIONARY, extract_seed_terms
from colsight.plans import inputs
from colsight.sinks.reports import write_term_lists
from colsight.workspace import materialize_with_stats, new_scratch_path

logger = logging.getLogger(__name__)


def match_exact_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each dictionary's coverage per column, ignoring case and surrounding whitespace."""
    terms = clean_terms(inputs.load_term_lists(spark, data_dir))
    matches = match_exact(inputs.load_extract_values(spark, data_dir), terms)
    coverage = matches.groupBy(*BY_NAME, "dict_name").agg(
        F.expr("count(*) AS matched_values"), F.expr("sum(freq) AS matched_cells")
    )
    totals = (
        inputs.load_extracts(spark, data_dir)
        .groupBy(*BY_NAME)
        .agg(F.expr("sum(freq) AS total"))
    )
    return coverage.join(totals, list(BY_NAME)).selectExpr(
        *coverage.columns, "total - matched_cells AS unmatched_cells"
    )


def match_term_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells where any token matches and where all tokens match, per column and dictionary."""
    terms = clean_terms(inputs.load_term_lists(spark, data_dir))
    matches = match_tokens(inputs.load_extract_values(spark, data_dir), terms)
    return matches.groupBy(*BY_NAME, "dict_name").agg(
        F.expr("sum(freq) AS any_cells"),
        F.expr("sum(IF(all_known, freq, 0)) AS all_cells"),
    )


def match_fuzzy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each distinct value to its most similar borough, neighborhood and car make."""
    terms = clean_terms(inputs.load_term_lists(spark, data_dir, FUZZY_DICTIONARIES))
    matches = match_fuzzy(
        merge_value_counts(inputs.load_extracts(spark, data_dir), []), terms
    )
    return matches.selectExpr(
        "dict_name", "cell_value", "best_term", "score", "freq AS cells"
    )


def match_truncated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are term fragments but not exact terms, with the shortest matching term."""
    terms = clean_terms(inputs.load_term_lists(spark, data_dir))
    matches = match_fragments(
        merge_value_counts(inputs.load_extracts(spark, data_dir), []), terms
    )
    return matches.filter("shortest_term != cell_value").selectExpr(
        "dict_name", "cell_value", "term_count", "shortest_term", "freq AS cells"
    )


def build_starter_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract seed term lists from hand-labelled columns, and write them as a dictionary folder."""
    seed_terms = extract_seed_terms(
        inputs.load_extracts(spark, data_dir), inputs.hand_labels(spark, data_dir)
    )
    terms = materialize_with_stats(
        seed_terms, filled=F.expr("collect_set(IF(accepted, dict_name, NULL))")
    )
    accepted = terms.frame.filter("accepted").select("dict_name", "term")
    output = output or new_scratch_path(spark, "dictionaries")
    write_term_lists(accepted.hint("rebalance", "dict_name"), output)
    if empty_lists := sorted(TYPE_BY_DICTIONARY.keys() - terms.figures["filled"]):
        logger.warning(
            "These lists in %s got no term: %s", output, ", ".join(empty_lists)
        )
    return terms.frame


def grow_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new terms from values that recur in columns covered by a dictionary."""
    terms = normalize_terms(inputs.load_term_lists(spark, data_dir))
    return discover_new_terms(inputs.load_extracts(spark, data_dir), terms)
