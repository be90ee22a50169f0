"""Test that types in large inputs are counted map-side, without buffering or shuffling values."""

from collections.abc import Callable

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from colsight.operators import rules
from colsight.operators.cells import BY_NAME
from colsight.operators.classify import (
    classify_candidates,
    count_semantic_types,
    aggregate_semantic_counts,
)
from colsight.operators.term_lists import get_list_status
from colsight.plans import inputs
from colsight.workspace import TASK_BYTES_SETTING
from tests.costs import costs_of
from tests.portal import build_portal
from tests.support import NO_BROADCASTS, assert_rows, frame, collect_rows, settings

NUM_VALUES = 200_000
LARGE_INPUT = {TASK_BYTES_SETTING: "15000"}
TINY_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


@pytest.fixture(scope="module")
def large_portal(tmp_path_factory) -> str:
    """Build a data directory with NUM_VALUES additional postal code values."""
    rows = [
        (f"d{n % 41}", "zip", str(10_000 + n % 89_999), 1) for n in range(NUM_VALUES)
    ]
    return build_portal(tmp_path_factory.mktemp("large"), {"column_values": rows})


def collect_with_cost_limits(spark, job: Callable[[], DataFrame]) -> list[tuple]:
    """Collect a job's rows, asserting that task memory and shuffle stay below the input size."""
    with settings(spark, LARGE_INPUT), costs_of(spark) as costs:
        rows = collect_rows(job())
    assert costs.most_task_memory < 10_000_000
    assert costs.shuffled_rows < NUM_VALUES / 2
    return rows


@pytest.mark.parametrize(
    "further", [TINY_BATCHES, NO_BROADCASTS], ids=["batches", "shuffled"]
)
def test_per_value_type_counts_match_classify_candidates(
    spark, portal, lexicon, further
):
    values = inputs.load_extracts(spark, portal).selectExpr(
        "*", "cell_value AS original"
    )
    keys = [*BY_NAME, "original"]
    expected = collect_rows(
        aggregate_semantic_counts(classify_candidates(values, keys, lexicon), keys)
    )
    with settings(spark, {**LARGE_INPUT, **further}):
        assert_rows(count_semantic_types(values, keys, lexicon), expected)


def test_rule_aggregation_rejects_out_of_order_keys(spark):
    matches = frame(
        spark, [(1, 0, 1, 0), (0, 0, 1, 0)], "n long, rule int, key_count int, i int"
    )
    with pytest.raises(PythonException, match="reordered"):
        rules.aggregate_matched_rules_in_partitions(matches.coalesce(1), "n").collect()


def test_term_list_status_does_not_buffer_values(spark, large_portal):
    term_lists = inputs.load_term_lists(spark, large_portal)
    values = inputs.load_extracts(spark, large_portal)
    rows = collect_with_cost_limits(
        spark, lambda: get_list_status(term_lists, None, values)
    )
    assert_rows(get_list_status(term_lists, None, values), rows)
