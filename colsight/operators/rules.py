"""Evaluate detector rules against each value, in a single pass for any number of types.

1. Explode each value by candidate type and apply that type's cleaning function.
2. Generate the probe keys for each rule whose condition is true.
3. Join with the lexicon once to keep only the matching keys.
4. Aggregate once, setting a bit in the `holding` bitmask for each rule that matched enough keys.

Query plans identify types and rules by integer ID. A rule's ID is also its bit position.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colsight.functions.literals import sql_array, to_sql_array
from colsight.functions.text import tokenize
from colsight.operators.detectors import DETECTORS, Rule
from colsight.operators.lexicon import filter_matching_probes, get_probe_input_columns
from colsight.tasks import Batches
from colsight.workspace import Measured

_TYPES = list(DETECTORS)
_RULES = [
    (name, rule) for name, detector in DETECTORS.items() for rule in detector.rules
]
# Deduplicate the interior tokens of long texts, since no rule depends on duplicates there.
_WORDS = """IF(size(tokens) < 20, tokens, concat(slice(tokens, 1, 1),
    array_distinct(slice(tokens, 2, size(tokens) - 2)), slice(tokens, -1, 1)))"""


def type_numbers(types: Sequence[str]) -> str:
    """Return SQL for an array of type IDs, the candidate format `find_matched_keys` expects."""
    return to_sql_array(map(_TYPES.index, types))


def type_mask(semantic_type: str) -> str:
    """Return SQL for the bitmask that selects a type's rules in `holding`."""
    return _bitmask_sql(_get_rules_for_types([semantic_type]))


def first_rule_name_sql(mask_sql: str) -> str:
    """Return SQL for the name of the first rule set in a `holding` bitmask."""
    lowest_bit = f"bit_count(({mask_sql}) ^ (({mask_sql}) - 1)) - 1"
    return f"{sql_array([rule.matched_by for _, rule in _RULES])}[{lowest_bit}]"


def find_matched_keys(
    values: DataFrame,
    types: Sequence[str],
    lexicon: Measured,
    candidates_sql: str | None = None,
) -> DataFrame:
    """Return one row per value, `rule` and matched key index `i`, with the rule's `key_count`.

    `candidates_sql` selects which of `types` to evaluate for each row. It defaults to all of them.
    """
    rules = _get_rules_for_types(types)
    rule_ids_sql = f"{to_sql_array(to_sql_array(_get_rules_for_types([name])) for name in _TYPES)}[type]"
    key_count = _case_by_rule_sql(
        rules, lambda rule: f"IF({rule.when}, {rule.probe.count}, 0)"
    )
    section = _case_by_rule_sql(rules, lambda rule: rule.probe.section)
    key = _case_by_rule_sql(rules, lambda rule: rule.probe.key)
    needs_tokens = _is_type_in(name for name in types if DETECTORS[name].uses_words)
    probes = (
        values.selectExpr(
            "*", f"explode({candidates_sql or type_numbers(types)}) AS type"
        )
        .withColumn("text", _clean_text(types))
        .withColumn("tokens", F.when(needs_tokens, tokenize("text")))
        .selectExpr("*", f"{_WORDS} AS words", *get_probe_input_columns(lexicon))
        .selectExpr("*", f"explode({rule_ids_sql}) AS rule")
        .selectExpr("*", f"{key_count} AS key_count")
        .selectExpr(
            "*", "explode(IF(key_count > 0, sequence(0, key_count - 1), NULL)) AS i"
        )
        .selectExpr("*", f"{section} AS section", f"{key} AS key")
    )
    return filter_matching_probes(probes, lexicon).select(
        *values.columns, "rule", "key_count", "i"
    )


def aggregate_matched_rules(matched_keys: DataFrame, types: Sequence[str]) -> DataFrame:
    """Aggregate `find_matched_keys` output to one row per value, with a `holding` bitmask.

    The values passed to `find_matched_keys` must be distinct.
    """
    match_all_rule_ids = [
        rule_id
        for rule_id, rule in _get_rules_for_types(types).items()
        if rule.probe.needs_all
    ]
    failed_rule_masks = [
        f"IF(count_if(rule = {rule_id}) < max(IF(rule = {rule_id}, key_count, 0)), {_bitmask_sql([rule_id])}, 0L)"
        for rule_id in match_all_rule_ids
    ]
    matched_mask = (
        f"bit_or(shiftleft(1L, rule)) & ~({' | '.join(['0L', *failed_rule_masks])})"
    )
    value_cols = [
        name for name in matched_keys.columns if name not in ("rule", "key_count", "i")
    ]
    return matched_keys.groupBy(*value_cols).agg(F.expr(f"{matched_mask} AS holding"))


def aggregate_matched_rules_in_partitions(
    matched_keys: DataFrame, id_col: str
) -> DataFrame:
    """Aggregate like `aggregate_matched_rules`, but without a shuffle.

    Keeps one batch in memory instead of a group per value. Each partition of `matched_keys` must
    be in key generation order, which a broadcast join with the lexicon preserves. `id_col` names
    a monotonically increasing value ID column, which is dropped from the output.
    """
    match_cols = [id_col, "rule", "key_count"]
    value_cols = [
        name for name in matched_keys.columns if name not in (*match_cols, "i")
    ]
    needs_all = np.array([rule.probe.needs_all for _, rule in _RULES])

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        value_ids, rule_ids, key_counts = (
            batch[name].to_numpy() for name in match_cols
        )
        is_value_start = np.r_[True, np.diff(value_ids) != 0]
        run_starts = np.flatnonzero(
            is_value_start | np.r_[True, np.diff(rule_ids) != 0]
        )
        min_matches = np.where(
            needs_all[rule_ids[run_starts]], key_counts[run_starts], 1
        )
        rule_bits = (np.diff(run_starts, append=len(batch)) >= min_matches).astype(
            np.int64
        ) << rule_ids[run_starts]
        matched_masks = np.bitwise_or.reduceat(
            rule_bits, np.flatnonzero(is_value_start[run_starts])
        )
        return (
            batch.select(value_cols)
            .filter(is_value_start)
            .append_column("holding", pa.array(matched_masks))
        )

    def aggregate_partition(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            value_ids = rows[id_col].to_numpy()
            if (np.diff(value_ids) < 0).any():
                raise ValueError("The found keys were reordered; use holding_rules.")
            if last_value_start := np.searchsorted(value_ids, value_ids[-1]):
                yield aggregate_batch(rows.slice(0, last_value_start))
            pending = [rows.slice(last_value_start)]
        yield from map(aggregate_batch, pending)

    schema = StructType([matched_keys.schema[name] for name in value_cols]).add(
        "holding", "long"
    )
    return matched_keys.select(*value_cols, *match_cols).mapInArrow(
        aggregate_partition, schema
    )


def _get_rules_for_types(types: Sequence[str]) -> dict[int, Rule]:
    return {
        rule_id: rule for rule_id, (name, rule) in enumerate(_RULES) if name in types
    }


def _clean_text(types: Sequence[str]) -> Column:
    types_by_cleaner = defaultdict(list)
    for name in types:
        types_by_cleaner[DETECTORS[name].clean].append(name)
    branches = [
        F.when(_is_type_in(names), clean("cell_value"))
        for clean, names in types_by_cleaner.items()
    ]
    return F.coalesce(*branches, F.lit(""))


def _case_by_rule_sql(
    rules: dict[int, Rule], rule_to_sql: Callable[[Rule], str]
) -> str:
    """Build a SQL CASE expression on the `rule` column.

    Rules with identical SQL share a branch, because the JVM does not compile very long methods.
    """
    rule_ids_by_sql = defaultdict(list)
    for rule_id, rule in rules.items():
        rule_ids_by_sql[rule_to_sql(rule)].append(rule_id)
    *branch_exprs, default_expr = sorted(
        rule_ids_by_sql, key=lambda sql: len(rule_ids_by_sql[sql])
    )
    branches = " ".join(
        f"WHEN {_in_bitmask_sql('rule', rule_ids_by_sql[sql])} THEN {sql}"
        for sql in branch_exprs
    )
    return f"CASE {branches} ELSE {default_expr} END" if branch_exprs else default_expr


def _is_type_in(type_names: Iterable[str]) -> Column:
    return F.expr(_in_bitmask_sql("type", map(_TYPES.index, type_names)))


def _in_bitmask_sql(column: str, bit_positions: Iterable[int]) -> str:
    return f"shiftleft(1L, {column}) & {_bitmask_sql(bit_positions)} > 0"


def _bitmask_sql(bit_positions: Iterable[int]) -> str:
    return f"{sum(1 << position for position in bit_positions)}L"
