"""Test that task count scales with input size so that per-task memory stays bounded."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from colsight.learning.features import build_column_features
from colsight.operators.cells import BY_NAME
from colsight.operators.classify import classify_candidates
from colsight.operators.evaluation import uppercase_keys
from colsight.operators.semantic import build_semantic_profiles
from colsight.operators.term_lists import get_list_status
from colsight.plans import incremental, inputs
from colsight.plans.registry import JOBS
from colsight.sinks.keyed_table import KeyedTable
from colsight.workspace import new_scratch_path
from tests.costs import costs_of
from tests.portal import build_portal
from tests.support import collect_rows, settings

TASK_BYTES = "spark.colsight.fileBytesPerTask"


@pytest.fixture(scope="module")
def large_portal(tmp_path_factory) -> str:
    """Build a data directory with 200,000 additional postal code values."""
    rows = [(f"d{n % 41}", "zip", str(10_000 + n % 89_999), 1) for n in range(200_000)]
    return build_portal(tmp_path_factory.mktemp("large"), {"column_values": rows})


@pytest.fixture(scope="module")
def packed_portal(tmp_path_factory) -> str:
    """Build a data directory with 300 extra, highly compressible columns of the same 500 values."""
    cities = [
        (f"d{n // 500}", "city", str(10_000 + n % 500), 1) for n in range(150_000)
    ]
    notes = [("d0", "notes", str(n**3), 1) for n in range(15_000)]
    return build_portal(
        tmp_path_factory.mktemp("packed"), {"column_values": cities + notes}
    )


def assert_small_tasks(spark, job: Callable[[], DataFrame]) -> None:
    """Check peak task memory, using one shuffle partition to simulate an undersized config."""
    with settings(spark, {"spark.sql.shuffle.partitions": "1", TASK_BYTES: "100000"}):
        with costs_of(spark) as costs:
            job().write.format("noop").mode("append").save()
    assert costs.most_task_memory < 20_000_000


def test_profiling_with_uppercase_keys_uses_bounded_memory(
    spark, large_portal, lexicon
):
    values = uppercase_keys(inputs.load_extracts(spark, large_portal))
    assert_small_tasks(spark, lambda: build_semantic_profiles(values, lexicon))


def test_feature_extraction_uses_bounded_memory(spark, large_portal):
    values = inputs.load_extracts(spark, large_portal).selectExpr(
        *BY_NAME,
        "translate(cell_value, '0123456789', 'ABCDEFGHIJ') AS cell_value",
        "freq",
    )
    assert_small_tasks(spark, lambda: build_column_features(values, BY_NAME))


def test_features_are_unchanged_when_columns_are_chunked(spark, portal, monkeypatch):
    def collect_features() -> dict:
        rows = collect_rows(
            build_column_features(inputs.load_extracts(spark, portal), BY_NAME)
        )
        return {(dataset, name): sorted(features) for dataset, name, features in rows}

    expected = collect_features()
    monkeypatch.setattr("colsight.learning.features.VALUES_PER_PIECE", 10)
    with settings(spark, {TASK_BYTES: "10000"}):
        assert collect_features() == expected


@pytest.mark.parametrize(
    "classifying",
    [
        "values_by_semantic_type",
        "classify_values",
        "dictionary_gaps",
        "misplaced_values",
        "label_combinations",
        "semantic_profile_collection",
    ],
)
def test_classification_jobs_use_bounded_memory(spark, large_portal, classifying):
    assert_small_tasks(spark, lambda: JOBS[classifying](spark, large_portal))


def test_term_list_status_uses_bounded_memory(spark, large_portal):
    term_lists = inputs.load_term_lists(spark, large_portal)
    values = inputs.load_extracts(spark, large_portal)
    assert_small_tasks(spark, lambda: get_list_status(term_lists, None, values))


def test_profile_store_and_refresh_use_bounded_memory(spark, large_portal, lexicon):
    def store_and_refresh() -> DataFrame:
        values = inputs.load_extracts(spark, large_portal)
        table = KeyedTable(spark, new_scratch_path(spark, "profiles"), BY_NAME)
        incremental.store_semantic_profiles(table, values, lexicon, "first")
        incremental.refresh_semantic_profiles(
            table, values, lexicon, "second", ["CITY"]
        )
        return table.read()

    assert_small_tasks(spark, store_and_refresh)


def test_dictionary_gaps_use_bounded_memory_on_compressed_input(spark, packed_portal):
    assert_small_tasks(spark, lambda: JOBS["dictionary_gaps"](spark, packed_portal))


def test_matching_many_misplaced_values_uses_bounded_memory(spark, tmp_path):
    valid_rows = [("d", "zip", "10001", 1), ("d", "boro", "K", 1)]
    misplaced_rows = [
        ("d", "boro", f"{10_000 + n // 2}-000{n % 2}", 1) for n in range(150_000)
    ]
    data_dir = build_portal(tmp_path, {"column_values": valid_rows + misplaced_rows})
    assert_small_tasks(spark, lambda: JOBS["misplaced_values"](spark, data_dir))


def test_term_list_status_uses_bounded_memory_on_compressed_input(spark, packed_portal):
    term_lists = inputs.load_term_lists(spark, packed_portal)
    values = inputs.load_extracts(spark, packed_portal)
    assert_small_tasks(spark, lambda: get_list_status(term_lists, None, values))


def test_label_combinations_use_bounded_memory_on_compressed_input(
    spark, packed_portal
):
    assert_small_tasks(spark, lambda: JOBS["label_combinations"](spark, packed_portal))


def test_profile_refresh_uses_bounded_memory_on_compressed_input(
    spark, packed_portal, lexicon
):
    def store_and_refresh() -> DataFrame:
        values = inputs.load_extracts(spark, packed_portal)
        table = KeyedTable(spark, new_scratch_path(spark, "profiles"), BY_NAME)
        incremental.store_semantic_profiles(table, values, lexicon, "first")
        incremental.refresh_semantic_profiles(
            table, values, lexicon, "second", ["CITY"]
        )
        return table.read()

    assert_small_tasks(spark, store_and_refresh)


def test_small_subset_of_large_input_uses_default_parallelism(
    spark, packed_portal, lexicon
):
    values = inputs.load_extracts(spark, packed_portal).filter(
        "dataset IN ('d1', 'd2')"
    )
    with settings(spark, {TASK_BYTES: "100000"}):
        num_partitions = classify_candidates(
            values, BY_NAME, lexicon
        ).rdd.getNumPartitions()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_profiling_uses_bounded_memory_on_compressed_input(spark, packed_portal):
    assert_small_tasks(
        spark, lambda: JOBS["semantic_profile_collection"](spark, packed_portal)
    )
