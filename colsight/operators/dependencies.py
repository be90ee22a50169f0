"""Discover candidate keys and functional dependencies in each dataset of a collection.

Validating a column pair shuffles its rows, so candidates are pruned first. Bounds derived from
per-column statistics eliminate most pairs and never reject a valid one. Shuffles are keyed on
cell values, never on the dataset alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.hashing import fingerprint, deterministic_uniform
from colsight.operators.cells import BY_POSITION, count_collection_values
from colsight.operators.joins import lookup_join
from colsight.workspace import checkpoint

MIN_ROWS = 20
MAX_VIOLATING_PERCENT = 1
MAX_MODE_PERCENT = 90
# For datasets with at least this many rows, candidate pairs are first checked on a sample.
PRUNING_SAMPLE_ROWS = 1000
PRUNING_SAMPLE_FRACTION = 0.05

_PAIR_KEYS = ["dataset", "first", "second"]


def find_keys(
    headers: DataFrame, records: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Find single columns and minimal column pairs whose values are unique and never empty."""
    record_counts = records.groupBy("dataset", fingerprint(F.to_json("cells"))).count()
    datasets_with_duplicates = (
        record_counts.filter("count > 1").select("dataset").distinct()
    )
    column_stats = _compute_column_stats(
        headers.join(datasets_with_duplicates, "dataset", "anti"), records
    )
    complete_columns = checkpoint(
        column_stats.filter(f"rows >= {min_rows} AND filled = rows")
    )
    single_column_keys = complete_columns.filter("variety = rows").selectExpr(
        "dataset",
        "string(ordinal) AS key_ordinals",
        "1 AS key_size",
        "rows AS row_count",
    )
    # Rows that share a value in one column must have distinct values in the other.
    cardinality_bound = "a.commonest <= b.variety AND b.commonest <= a.variety"
    pairs = _generate_column_pairs(
        complete_columns.filter("variety < rows"),
        f"a.ordinal < b.ordinal AND {cardinality_bound}",
    )
    candidates = _prune_key_candidates(records, pairs)
    pair_stats = (
        _count_value_pairs(records, candidates)
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("max(count) = 1 AS is_unique"), F.expr("sum(count) AS row_count"))
    )
    composite_keys = pair_stats.filter("is_unique").selectExpr(
        "dataset",
        "concat_ws(',', first, second) AS key_ordinals",
        "2 AS key_size",
        "row_count",
    )
    return single_column_keys.unionByName(composite_keys)


def find_dependencies(
    headers: DataFrame, records: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Find functional dependencies between column pairs, allowing up to 1% violating rows.

    Only rows where both cells are non-empty are compared. To exclude trivial dependencies,
    determinant values must occur at least twice on average, and the dependent column must not be
    nearly constant.
    """
    min_compared_rows = f"greatest({min_rows}, a.filled + b.filled - a.rows)"
    max_violations = f"(least(a.filled, b.filled) * {MAX_VIOLATING_PERCENT} DIV 100)"
    candidate_condition = f"""
        2 * (a.filled - a.variety) >= {min_compared_rows}
        AND 100 * (b.filled - b.commonest) >= {100 - MAX_MODE_PERCENT} * {min_compared_rows}
        AND b.variety - (a.rows - a.filled) <= a.variety + {max_violations}
        AND a.commonest - (b.rows - b.filled) <= b.commonest + {max_violations}"""
    column_stats = _compute_column_stats(headers, records).filter(
        f"filled >= {min_rows} AND variety > 1"
    )
    candidates = _prune_dependency_candidates(
        records, checkpoint(_generate_column_pairs(column_stats, candidate_condition))
    )
    dependency_condition = f"""
        compared_rows >= {min_rows}
        AND 2 * from_values <= compared_rows
        AND 100 * violating_rows <= {MAX_VIOLATING_PERCENT} * compared_rows
        AND 100 * commonest_to <= {MAX_MODE_PERCENT} * compared_rows"""
    return (
        _score_dependencies(_count_value_pairs(records, candidates))
        .filter(dependency_condition)
        .drop("commonest_to")
    )


def find_violations(records: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the records that violate an approximate dependency, with their `expected_value`.

    The expected value is the most frequent `to_value` for the same `from_value`. Ties are broken
    by code-point order.
    """
    dependency_keys = ["dataset", "from_ordinal", "to_ordinal"]
    violated_dependencies = dependencies.filter("violating_rows > 0").select(
        *dependency_keys
    )
    cell_pairs = lookup_join(records, violated_dependencies, ["dataset"]).selectExpr(
        *dependency_keys,
        "row_id",
        "get(cells, from_ordinal - 1) AS from_value",
        "get(cells, to_ordinal - 1) AS to_value",
    )
    non_empty_pairs = cell_pairs.filter("from_value != '' AND to_value != ''")
    group_keys = [*dependency_keys, "from_value"]
    expected_values = (
        non_empty_pairs.groupBy(*group_keys, "to_value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr("min(struct(-count, to_value)).to_value AS expected_value"),
            F.expr("max(count) AS agreeing_rows"),
            F.expr("count(*) > 1 AS is_disputed"),
        )
    )
    conflicting_pairs = lookup_join(
        non_empty_pairs, expected_values.filter("is_disputed"), group_keys
    )
    return conflicting_pairs.filter("to_value != expected_value").select(
        *cell_pairs.columns, "expected_value", "agreeing_rows"
    )


def _prune_dependency_candidates(
    records: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Drop candidates whose sampled violations, a lower bound on the total, exceed the limit."""
    sample = records.filter(deterministic_uniform("row_id") < PRUNING_SAMPLE_FRACTION)
    sample_scores = _score_dependencies(
        _count_value_pairs(sample, candidates.filter(f"rows >= {PRUNING_SAMPLE_ROWS}"))
    )
    join_keys = ["dataset", "from_ordinal", "to_ordinal"]
    scored_candidates = candidates.join(
        sample_scores.select(*join_keys, "violating_rows"), join_keys, "left"
    )
    return scored_candidates.filter(
        f"100 * nvl(violating_rows, 0) <= {MAX_VIOLATING_PERCENT} * most_compared"
    )


def _prune_key_candidates(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop candidate keys that have duplicates in a sample of the rows."""
    sample = records.filter(deterministic_uniform("cells") < PRUNING_SAMPLE_FRACTION)
    sample_counts = _count_value_pairs(
        sample, candidates.filter(f"rows >= {PRUNING_SAMPLE_ROWS}")
    )
    join_keys = ["dataset", "from_ordinal", "to_ordinal"]
    non_unique_pairs = (
        sample_counts.filter("count > 1")
        .select(*_PAIR_KEYS)
        .distinct()
        .toDF(*join_keys)
    )
    return candidates.join(non_unique_pairs, join_keys, "anti")


def _compute_column_stats(headers: DataFrame, records: DataFrame) -> DataFrame:
    value_counts = count_collection_values(headers, records, BY_POSITION)
    return value_counts.groupBy(*BY_POSITION).agg(
        F.expr("sum(freq) AS rows"),
        F.expr("sum(nvl2(cell_value, freq, 0)) AS filled"),
        F.expr("count(cell_value) AS variety"),
        F.expr("max(nvl2(cell_value, freq, 0)) AS commonest"),
    )


def _generate_column_pairs(column_stats: DataFrame, condition: str) -> DataFrame:
    """Return the column pairs (`a`, `b`) in each dataset whose statistics satisfy `condition`."""
    stats_struct = F.struct(
        *(name for name in column_stats.columns if name != "dataset")
    )
    headers = column_stats.groupBy("dataset").agg(
        F.collect_list(stats_struct).alias("header")
    )
    matching_columns_sql = (
        f"filter(header, b -> b.ordinal != a.ordinal AND {condition})"
    )
    pairs = headers.selectExpr("*", "explode(header) AS a").selectExpr(
        "dataset", "a", f"explode({matching_columns_sql}) AS b"
    )
    return pairs.selectExpr(
        "dataset",
        "a.ordinal AS from_ordinal",
        "b.ordinal AS to_ordinal",
        "a.rows",
        "least(a.filled, b.filled) AS most_compared",
    )


def _count_value_pairs(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the non-empty value combinations for each unordered pair of candidate columns."""
    pair_sql = "least(from_ordinal, to_ordinal) AS first, greatest(from_ordinal, to_ordinal) AS second"
    pairs_by_dataset = candidates.groupBy("dataset").agg(
        F.expr(f"collect_set(struct({pair_sql})) AS pairs")
    )
    exploded = lookup_join(records, pairs_by_dataset, ["dataset"]).selectExpr(
        "dataset", "cells", "inline(pairs)"
    )
    value_pairs = exploded.selectExpr(
        *_PAIR_KEYS, "get(cells, first - 1) AS x", "get(cells, second - 1) AS y"
    )
    return (
        value_pairs.filter("x != '' AND y != ''").groupBy(*_PAIR_KEYS, "x", "y").count()
    )


def _score_dependencies(pair_counts: DataFrame) -> DataFrame:
    """Compute functional dependency metrics for each column pair, one row per direction."""
    unpivoted = pair_counts.selectExpr(
        *_PAIR_KEYS, "count", "posexplode(array(x, y)) AS (side, value)"
    )
    value_stats = unpivoted.groupBy(*_PAIR_KEYS, "side", "value").agg(
        F.expr("sum(count) AS rows"), F.expr("max(count) AS agreeing")
    )
    directions_sql = ", ".join(
        f"""struct(
            {determinant} AS from_ordinal,
            {dependent} AS to_ordinal,
            sum(rows) DIV 2 AS compared_rows,
            count_if(side = {side}) AS from_values,
            count_if(side != {side}) AS to_values,
            sum(IF(side = {side}, rows - agreeing, 0)) AS violating_rows,
            max(IF(side != {side}, rows, 0)) AS commonest_to)"""
        for side, (determinant, dependent) in enumerate(
            [("first", "second"), ("second", "first")]
        )
    )
    pair_scores = value_stats.groupBy(*_PAIR_KEYS).agg(
        F.expr(f"array({directions_sql}) AS directions")
    )
    return pair_scores.select("dataset", F.inline("directions"))
