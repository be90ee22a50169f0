"""Expand incomplete dictionaries with values from columns they already mostly cover."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.functions.text import fold
from colsight.operators.cells import BY_NAME
from colsight.operators.joins import lookup_join
from colsight.workspace import Measured, checkpoint, materialize_with_stats

MIN_COLUMN_VALUES = 10
MIN_DATASETS = 3

_TERM_KEYS = ["dict_name", "term"]


def discover_new_terms(
    values: DataFrame,
    terms: DataFrame,
    min_values: int = MIN_COLUMN_VALUES,
    min_datasets: int = MIN_DATASETS,
) -> DataFrame:
    """Return new terms for each dictionary, with the iteration that found them as `added_in`.

    A column supports a dictionary when at least half of its distinct values are terms. A value
    becomes a term when it appears in supporting columns of at least `min_datasets` datasets. New
    terms can add supporting columns, so this repeats until an iteration adds no terms.

    Coverage and votes are updated incrementally, so each term, supporting column and vote is
    looked up, and possibly broadcast, only once regardless of the number of iterations.
    """
    new_terms = materialize_with_stats(
        terms.selectExpr(*_TERM_KEYS, "0 AS added_in", "0L AS dataset_count")
    )
    known_terms = new_terms.frame
    coverage = None
    votes = None
    candidates = _filter_term_candidates(values, known_terms, min_values, min_datasets)
    for iteration in count(1):
        coverage = _update_coverage(
            coverage, lookup_join(candidates, new_terms.view(*_TERM_KEYS), ["term"])
        )
        new_supporting_columns = coverage.filter(
            "2 * before < size AND 2 * covered >= size"
        )
        proposed_terms = lookup_join(
            candidates, new_supporting_columns.select(*BY_NAME, "dict_name"), BY_NAME
        )
        new_votes = proposed_terms.select(*_TERM_KEYS, "dataset").join(
            known_terms.hint("merge"), _TERM_KEYS, "anti"
        )
        votes, affected_votes = _update_votes(
            votes, materialize_with_stats(new_votes.distinct())
        )
        term_support = affected_votes.groupBy(*_TERM_KEYS).agg(
            F.expr(f"{iteration} AS added_in"), F.expr("count(*) AS dataset_count")
        )
        new_terms = materialize_with_stats(
            term_support.filter(f"dataset_count >= {min_datasets}")
        )
        if not new_terms.rows:
            return known_terms.filter("added_in > 0")
        known_terms = checkpoint(
            known_terms.unionByName(new_terms.frame).repartition(*_TERM_KEYS)
        )


def _update_coverage(
    previous_coverage: DataFrame | None, new_matches: DataFrame
) -> DataFrame:
    """Update the `covered` count per column and dictionary, keeping the prior count in `before`."""
    group_keys = [*BY_NAME, "size", "dict_name"]
    counts = new_matches.selectExpr(*group_keys, "0L AS before", "1L AS covered")
    if previous_coverage is not None:
        counts = counts.unionByName(
            previous_coverage.withColumn("before", F.col("covered"))
        )
    sum_aggs = [F.sum(name).alias(name) for name in ("before", "covered")]
    return checkpoint(counts.groupBy(*group_keys).agg(*sum_aggs))


def _update_votes(
    previous_votes: DataFrame | None, new_votes: Measured
) -> tuple[DataFrame, DataFrame]:
    """Return all accumulated votes, and the distinct votes for only the terms in `new_votes`."""
    if previous_votes is None:
        return new_votes.frame, new_votes.frame
    affected_votes = lookup_join(
        previous_votes, new_votes.view(*_TERM_KEYS), _TERM_KEYS, "semi"
    )
    return (
        previous_votes.unionByName(new_votes.frame),
        affected_votes.unionByName(new_votes.frame).distinct(),
    )


def _filter_term_candidates(
    values: DataFrame, terms: DataFrame, min_values: int, min_datasets: int
) -> DataFrame:
    """Return each column's distinct values that are or could become terms.

    `size` is the column's distinct count before filtering. Every iteration reads the result, so
    the many rare values are dropped once, up front.
    """
    normalized = values.select(
        *BY_NAME, with_pushdown_barrier(fold("cell_value")).alias("term")
    )
    distinct_values = checkpoint(normalized.filter("term != ''").distinct())
    cardinalities = distinct_values.groupBy(*BY_NAME).agg(F.expr("count(*) AS size"))
    known_term_votes = terms.selectExpr("term", f"{min_datasets}", "false")
    votes = distinct_values.selectExpr("term", "1 AS n", "true AS held").union(
        known_term_votes
    )
    vote_counts = votes.groupBy("term").agg(
        F.expr("sum(n) AS n"), F.expr("any(held) AS held")
    )
    eligible_terms = vote_counts.filter(f"held AND n >= {min_datasets}").select("term")
    candidates = lookup_join(distinct_values, eligible_terms, ["term"], "semi")
    return checkpoint(
        lookup_join(candidates, cardinalities.filter(f"size >= {min_values}"), BY_NAME)
    )
