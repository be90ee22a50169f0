"""Classify values by semantic type: one based on the column name, a given subset, or all matches.

Value counts that come directly from an aggregation are already partitioned by value, so classifying
them against a broadcast lexicon adds no shuffle.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.functions.literals import sql_array, to_sql_array
from colsight.functions.routing import (
    OTHER,
    ROUTES,
    SEMANTIC_TYPES,
    Route,
    get_route_candidates,
    route_index_sql,
)
from colsight.operators import rules
from colsight.operators.cells import merge_value_counts
from colsight.operators.detectors import DETECTORS
from colsight.operators.joins import fits_broadcast, lookup_join
from colsight.workspace import (
    Measured,
    materialize_with_stats,
    row_size_sql,
    target_task_bytes,
    num_tasks_for_frame,
    num_tasks_for_size,
)

# Splits of large columns are hash-partitioned, so each task needs many to balance the load.
SPLITS_PER_TASK = 32


def route_columns(df: DataFrame, routes: Sequence[Route] = ROUTES) -> DataFrame:
    """Add `candidates`, the ordered candidate semantic types for each row's `column_name`."""
    candidates_sql = to_sql_array(map(sql_array, get_route_candidates(routes)))
    return _with_route(df, routes).selectExpr(
        *df.columns, f"{candidates_sql}[route] AS candidates"
    )


def classify_values(
    values_df: DataFrame, lexicon: Measured, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Classify each distinct row of `values_df` as its column's first matching candidate type.

    Adds `semantic_type` (OTHER if nothing matches) and `priority`, the type's position in the
    candidate list, where OTHER comes last.
    """
    return _classify_routed(_with_route(values_df, routes), lexicon, routes)


def classify_candidates(
    values_df: DataFrame,
    keys: Sequence[str],
    lexicon: Measured,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Merge and classify value counts, collapsing each column without candidates to one null value.

    Such columns are always OTHER, so they can be aggregated before the shuffle. This avoids
    shuffling free text and identifiers, which make up the bulk of most collections. The remaining
    values have few duplicates, so large inputs are repartitioned to a fixed task size before merging.
    """
    if num_tasks_for_frame(values_df) > 1:
        merged_df = merge_value_counts(
            _route_and_repartition(values_df, keys, routes), [*keys, "route", "_piece"]
        )
        return _classify_routed(merged_df, lexicon, routes).drop("_piece")
    routed_df = _route_values(values_df, routes)
    return _classify_routed(
        merge_value_counts(routed_df, [*keys, "route"]), lexicon, routes
    )


def aggregate_semantic_counts(
    classified_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `cells` per column and `semantic_type`, keeping the type's `priority`."""
    return classified_df.groupBy(*keys, "priority", "semantic_type").agg(
        F.expr("sum(freq) AS cells")
    )


def count_semantic_types(
    values_df: DataFrame,
    keys: Sequence[str],
    lexicon: Measured,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Classify value counts, which may contain duplicates, and apply `aggregate_semantic_counts`.

    Merging duplicates first does not change the totals. If the lexicon can be broadcast, large
    inputs are therefore classified during the scan, and only per-column totals are shuffled.
    """
    if num_tasks_for_frame(values_df) > 1 and fits_broadcast(lexicon):
        return aggregate_semantic_counts(
            _classify_without_shuffle(values_df, keys, lexicon, routes), keys
        )
    return aggregate_semantic_counts(
        classify_candidates(values_df, keys, lexicon, routes), keys
    )


def detect_types(
    values_df: DataFrame, semantic_types: Sequence[str], lexicon: Measured | None = None
) -> DataFrame:
    """Detect the given semantic types in value counts, shuffling only candidate matches.

    Returns each matching row once per `semantic_type`, with the rule name in `matched_by`.
    Duplicate input values are merged by summing `freq`.
    """
    if unknown_types := set(semantic_types) - set(SEMANTIC_TYPES):
        raise ValueError(f"Unknown semantic types: {sorted(unknown_types)}")
    keys = [name for name in values_df.columns if name not in ("cell_value", "freq")]
    if all(DETECTORS[name].pattern for name in semantic_types):
        return _detect_patterns(values_df, keys, semantic_types)
    if lexicon is None:
        raise ValueError("These semantic types need a lexicon; see build_lexicon.")
    matches_df = rules.find_matched_keys(
        values_df.filter("cell_value != ''"), semantic_types, lexicon
    )
    merged_df = merge_value_counts(matches_df, [*keys, "rule", "key_count", "i"])
    return resolve_type_matches(
        rules.aggregate_matched_rules(merged_df, semantic_types), semantic_types
    ).drop("holding")


def match_all_types(values_df: DataFrame, lexicon: Measured) -> DataFrame:
    """Return each distinct input row once per matching `semantic_type`, with `matched_by`."""
    return resolve_type_matches(evaluate_all_rules(values_df, lexicon)).drop("holding")


def evaluate_all_rules(values_df: DataFrame, lexicon: Measured) -> DataFrame:
    """Return the distinct rows that may match a type, with a bitmask of matched rules in `holding`."""
    return rules.aggregate_matched_rules(
        rules.find_matched_keys(values_df, SEMANTIC_TYPES, lexicon), SEMANTIC_TYPES
    )


def resolve_type_matches(
    evaluated_df: DataFrame, semantic_types: Sequence[str] = SEMANTIC_TYPES
) -> DataFrame:
    """Expand the `holding` bitmask into one row per matching `semantic_type`.

    `matched_by` names the first matched rule for that type.
    """
    type_masks_sql = to_sql_array(
        f"struct('{name}', {rules.type_mask(name)})" for name in semantic_types
    )
    exploded_df = evaluated_df.selectExpr(
        "*", f"inline({type_masks_sql}) AS (semantic_type, mask)"
    )
    return exploded_df.filter("holding & mask != 0").selectExpr(
        *evaluated_df.columns,
        "semantic_type",
        f"{rules.first_rule_name_sql('holding & mask')} AS matched_by",
    )


def _with_route(df: DataFrame, routes: Sequence[Route]) -> DataFrame:
    normalized_df = df.withColumn(
        "upper_name", with_pushdown_barrier(F.expr("nvl(upper(column_name), '')"))
    )
    return normalized_df.selectExpr(
        *df.columns, f"{route_index_sql('upper_name', routes)} AS route"
    )


def _route_values(values_df: DataFrame, routes: Sequence[Route]) -> DataFrame:
    routed_value = F.when(F.col("route") < len(routes), F.col("cell_value"))
    return _with_route(values_df, routes).withColumn("cell_value", routed_value)


def _route_and_repartition(
    values_df: DataFrame, keys: Sequence[str], routes: Sequence[Route]
) -> DataFrame:
    """Route value counts and repartition them by the measured size of the columns with candidates.

    Each column stays in one partition so that a single task aggregates its types. Large columns are
    instead salted by value hash, with the salt in `_piece`. Columns without candidates are
    collapsed to one row each.
    """
    spark = values_df.sparkSession
    values_df = values_df.select(*keys, "cell_value", "freq")
    has_candidates = F.col("route") < len(routes)
    column_hash = F.xxhash64(*keys).alias("_column")
    totals_df = values_df.groupBy(*keys).agg(
        F.expr("sum(freq) AS freq"),
        F.expr(f"sum({row_size_sql(values_df.schema)}) AS _size"),
    )
    column_stats = materialize_with_stats(
        _with_route(totals_df, routes),
        load=F.sum(F.when(has_candidates, F.col("_size"))),
    )
    num_splits = F.ceil(F.col("_size") * SPLITS_PER_TASK / target_task_bytes(spark))
    large_columns_df = column_stats.frame.filter(has_candidates & (num_splits > 1))
    split_counts_df = large_columns_df.groupBy(column_hash).agg(
        F.max(num_splits).alias("_pieces")
    )

    routed_df = (
        _with_route(values_df, routes).filter(has_candidates).select("*", column_hash)
    )
    salted_df = lookup_join(routed_df, split_counts_df, ["_column"], "left").selectExpr(
        *values_df.columns,
        "route",
        "pmod(xxhash64(cell_value), coalesce(_pieces, 1)) AS _piece",
    )
    unrouted_df = column_stats.frame.filter(~has_candidates).drop("_size")
    total_bytes = column_stats.size + (column_stats.figures["load"] or 0)
    num_partitions = max(
        num_tasks_for_size(spark, total_bytes), spark.sparkContext.defaultParallelism
    )
    return salted_df.unionByName(unrouted_df, allowMissingColumns=True).repartition(
        num_partitions, *keys, "_piece"
    )


def _classify_routed(
    routed_df: DataFrame, lexicon: Measured, routes: Sequence[Route]
) -> DataFrame:
    types_by_route, semantic_types, candidates_sql = _build_route_candidates(routes)
    matches_df = rules.find_matched_keys(
        routed_df, semantic_types, lexicon, candidates_sql
    )
    return _select_first_match(
        rules.aggregate_matched_rules(matches_df, semantic_types), types_by_route
    )


def _classify_without_shuffle(
    values_df: DataFrame,
    keys: Sequence[str],
    lexicon: Measured,
    routes: Sequence[Route],
) -> DataFrame:
    """Classify every row without deduplicating, keeping `freq` and dropping `cell_value`."""
    types_by_route, semantic_types, candidates_sql = _build_route_candidates(routes)
    routed_df = _route_values(values_df.select(*keys, "cell_value", "freq"), routes)
    numbered_df = routed_df.withColumn("_number", F.monotonically_increasing_id())
    matches_df = rules.find_matched_keys(
        numbered_df, semantic_types, lexicon, candidates_sql
    ).drop("cell_value")
    return _select_first_match(
        rules.aggregate_matched_rules_in_partitions(matches_df, "_number"),
        types_by_route,
    )


def _build_route_candidates(
    routes: Sequence[Route],
) -> tuple[list[list[str]], list[str], str]:
    """Return the types per route (OTHER last), all distinct types, and SQL for a row's candidates."""
    types_by_route = [
        [*candidates, OTHER] for candidates in get_route_candidates(routes)
    ]
    semantic_types = sorted({name for names in types_by_route for name in names})
    return (
        types_by_route,
        semantic_types,
        f"{to_sql_array(map(rules.type_numbers, types_by_route))}[route]",
    )


def _select_first_match(
    evaluated_df: DataFrame, types_by_route: Sequence[Sequence[str]]
) -> DataFrame:
    masks_sql = to_sql_array(
        to_sql_array(map(rules.type_mask, names)) for names in types_by_route
    )
    priorities = range(max(map(len, types_by_route)))
    when_clauses = " ".join(
        f"WHEN holding & get(masks, {n}) != 0 THEN {n}" for n in priorities
    )
    return evaluated_df.selectExpr("*", f"{masks_sql}[route] AS masks").selectExpr(
        "* EXCEPT (route, holding, masks)",
        f"CASE {when_clauses} END AS priority",
        f"{to_sql_array(map(sql_array, types_by_route))}[route][priority] AS semantic_type",
    )


def _detect_patterns(
    values_df: DataFrame, keys: Sequence[str], semantic_types: Sequence[str]
) -> DataFrame:
    detectors = {name: DETECTORS[name] for name in semantic_types}
    predicates = {
        name: detector.clean("cell_value").rlike(detector.pattern)
        for name, detector in detectors.items()
    }
    matches_df = merge_value_counts(
        values_df.filter(reduce(operator.or_, predicates.values())), keys
    )
    matched_types = F.array(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    exploded_df = matches_df.withColumn("semantic_type", F.explode(matched_types))
    return exploded_df.filter("semantic_type IS NOT NULL").withColumn(
        "matched_by", F.lit("PATTERN")
    )
