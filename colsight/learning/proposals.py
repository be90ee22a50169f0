"""Propose new semantic types for columns that match no known type.

Columns of codes or amounts are grouped by their dominant format, excluding plain numbers and
dates. Categorical text columns are grouped by vocabulary, identified by the value that appears in
the most columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.literals import sql_string
from colsight.functions.text import fold, shape
from colsight.functions.value_types import TEXT
from colsight.operators.cells import BY_NAME, merge_value_counts
from colsight.operators.detectors import CATCH_ALL_RULES
from colsight.operators.diagnostics import infer_labels_from_content
from colsight.operators.inference import infer_types
from colsight.operators.joins import lookup_join
from colsight.operators.quality import is_placeholder
from colsight.operators.ranking import top_k
from colsight.operators.semantic import LABEL_PERCENT, exceeds_percent_sql
from colsight.workspace import Measured, checkpoint, materialize_with_stats, save

# Two datasets with the same values are usually just versions of the same dataset.
MIN_DATASETS = 3
MIN_COVERAGE = 0.6
# Minimum average value frequency for a column to count as categorical rather than free text.
MIN_REPEATS = 5
NUM_TYPICAL_VALUES = 5

_PROPOSAL_KEYS = ["kind", "signature"]
_FORMAT_PATTERNS = {"A": r"\p{L}+", "9": "[0-9]+", " ": r"[\s\p{Z}]+"}
_LAST_WORD = r"(\p{Lu}?\p{Ll}+|\p{Lu}+)\P{L}*\z"


def propose_types(
    values_df: DataFrame,
    lexicon: Measured,
    min_datasets: int = MIN_DATASETS,
    min_coverage: float = MIN_COVERAGE,
    term_table: str | None = None,
) -> DataFrame:
    """Return one row per proposed type, with `typical_values` and a unique name from its columns.

    `draft_rule` applies to trimmed, upper-cased values. For a format it is a regular expression.
    For a vocabulary it is `TERM OF <proposed_name>`: values shared by at least two of the columns
    are saved under that `dict_name` in the new table `term_table`. `coverage` is the fraction of
    the columns' cells, excluding placeholders, that match the rule.
    """
    unlabelled_df = checkpoint(_get_unlabelled_values(values_df, lexicon))
    signatures = materialize_with_stats(_compute_signatures(unlabelled_df))
    candidate_values_df = lookup_join(unlabelled_df, signatures, BY_NAME)
    value_counts_df = checkpoint(
        candidate_values_df.groupBy(*_PROPOSAL_KEYS, "cell_value", "format").agg(
            F.expr("count(*) AS columns"), F.expr("sum(freq) AS cells")
        )
    )
    totals_df = value_counts_df.groupBy(*_PROPOSAL_KEYS).agg(
        F.expr("sum(cells) AS all_cells"),
        F.expr("sum(IF(format = signature, cells, 0)) AS format_cells"),
        F.expr("sum(IF(columns > 1, cells, 0)) AS term_cells"),
    )
    sort_order = [
        F.expr("format != signature"),
        F.desc("columns"),
        F.desc("cells"),
        "cell_value",
    ]
    top_values_df = (
        top_k(value_counts_df, _PROPOSAL_KEYS, sort_order, NUM_TYPICAL_VALUES)
        .groupBy(*_PROPOSAL_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, cell_value))).cell_value AS typical_values"
            )
        )
    )
    coverage = F.expr("IF(kind = 'FORMAT', format_cells, term_cells) / all_cells")
    scored_df = (
        _summarise_proposals(signatures.frame)
        .join(totals_df, _PROPOSAL_KEYS)
        .withColumn("coverage", coverage)
    )
    accepted_df = scored_df.filter(
        f"dataset_count >= {min_datasets} AND coverage >= {min_coverage}"
    )
    proposals = materialize_with_stats(
        _with_unique_names(accepted_df).join(top_values_df, _PROPOSAL_KEYS)
    )

    shared_values_df = value_counts_df.filter("kind = 'VOCABULARY' AND columns > 1")
    terms_df = lookup_join(
        shared_values_df,
        proposals.view(*_PROPOSAL_KEYS, "proposed_name"),
        _PROPOSAL_KEYS,
    )
    save(
        terms_df.selectExpr("proposed_name AS dict_name", "cell_value AS term"),
        term_table,
    )

    format_rule = _escape_regex_sql("signature")
    for symbol, pattern in _FORMAT_PATTERNS.items():
        format_rule = f"replace({format_rule}, '{symbol}', {sql_string(pattern)})"
    rule_branches = f"'^(?:' || {format_rule} || ')$', 'TERM OF ' || proposed_name"
    return proposals.frame.selectExpr(
        "proposed_name",
        *_PROPOSAL_KEYS,
        "column_count",
        "dataset_count",
        "typical_values",
        f"IF(kind = 'FORMAT', {rule_branches}) AS draft_rule",
        "coverage",
    )


def _get_unlabelled_values(values_df: DataFrame, lexicon: Measured) -> DataFrame:
    """Return the normalised values of columns that are not labelled by name or by content."""
    valid_df = values_df.filter(~is_placeholder(F.col("cell_value")))
    matches_df = infer_labels_from_content(
        valid_df, BY_NAME, lexicon, percent=0, ignored_rules=CATCH_ALL_RULES
    )
    exceeds_threshold = exceeds_percent_sql(
        "matched_cells", "non_empty_cells", LABEL_PERCENT
    )
    labelled_df = matches_df.filter(f"is_candidate OR {exceeds_threshold}")
    unlabelled_df = lookup_join(valid_df, labelled_df.select(*BY_NAME), BY_NAME, "anti")
    normalised_df = merge_value_counts(
        unlabelled_df.withColumn("cell_value", fold("cell_value")), BY_NAME
    )
    return normalised_df.withColumn(
        "format", F.regexp_replace(shape("cell_value"), "9+", "9")
    )


def _compute_signatures(values_df: DataFrame) -> DataFrame:
    """Return each column's dominant format if it has digits, else its most widely shared value."""
    shared_values_df = (
        values_df.groupBy("cell_value")
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    typed_df = infer_types(
        lookup_join(values_df, shared_values_df, ["cell_value"], "left")
    )
    format_stats_df = typed_df.groupBy(*BY_NAME, "format").agg(
        F.expr("sum(freq) AS cells"),
        F.expr(f"sum(IF(value_type = '{TEXT}', freq, 0)) AS text_cells"),
        F.expr("count(*) AS variety"),
        F.expr("min(nvl2(holders, struct(-holders, cell_value), NULL)) AS anchor"),
    )
    dominant_formats_df = format_stats_df.groupBy(*BY_NAME).agg(
        F.expr("max(struct(cells, format, anchor, variety, text_cells)) AS main")
    )
    has_digits = "contains(main.format, '9')"
    is_categorical = f"main.cells >= {MIN_REPEATS} * main.variety"
    text_columns_df = dominant_formats_df.filter("2 * main.text_cells > main.cells")
    signatures_df = text_columns_df.filter(
        f"{has_digits} OR {is_categorical}"
    ).selectExpr(
        *BY_NAME,
        f"IF({has_digits}, 'FORMAT', 'VOCABULARY') AS kind",
        f"IF({has_digits}, main.format, main.anchor.cell_value) AS signature",
    )
    return signatures_df.filter("signature IS NOT NULL")


def _summarise_proposals(signatures_df: DataFrame) -> DataFrame:
    """Count each proposal's columns and datasets, and name it by its headers' most common last word."""
    last_word = F.upper(F.regexp_extract("column_name", _LAST_WORD, 1)).alias("word")
    names_df = (
        signatures_df.groupBy(*_PROPOSAL_KEYS, last_word)
        .count()
        .groupBy(*_PROPOSAL_KEYS)
        .agg(F.expr("min(struct(word = '', -count, word)).word AS proposed_name"))
    )
    counts_df = signatures_df.groupBy(*_PROPOSAL_KEYS).agg(
        F.expr("count(*) AS column_count"),
        F.expr("count(DISTINCT dataset) AS dataset_count"),
    )
    return names_df.join(counts_df, _PROPOSAL_KEYS)


def _with_unique_names(proposals_df: DataFrame) -> DataFrame:
    """Add a numeric suffix to duplicate names, except for the proposal with the most columns.

    Base names contain no digits, so a suffixed name cannot collide with one.
    """
    named_df = proposals_df.withColumn(
        "proposed_name", F.expr("nvl(nullif(proposed_name, ''), 'TYPE')")
    )
    name_window = Window.partitionBy("proposed_name").orderBy(
        F.desc("column_count"), *_PROPOSAL_KEYS
    )
    suffix = F.nullif(F.row_number().over(name_window), F.lit(1))
    return named_df.withColumn(
        "proposed_name", F.concat_ws("_", "proposed_name", suffix)
    )


def _escape_regex_sql(expr: str) -> str:
    """Return SQL that escapes regex metacharacters in a string expression."""
    metachar_pattern = sql_string(r"[\\.^$|?*+()\[\]{}]")
    replacement = sql_string(r"\\$0")
    return f"regexp_replace({expr}, {metachar_pattern}, {replacement})"
