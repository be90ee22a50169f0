"""Test scalability and skew handling: key salting, top-k ranking and physical query plans."""

import random
import re
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from colsight.operators import set_joins
from colsight.operators.joins import many_to_many_join, lookup_join
from colsight.operators.ranking import top_k, with_preceding_sums
from colsight.plans.registry import JOBS
from colsight.workspace import (
    checkpoint,
    materialize_with_stats,
    get_shared_folder,
    repartition_small_scan,
)
from tests.support import NO_BROADCASTS, assert_rows, frame, collect_rows, settings


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(4000, numPartitions=4).selectExpr("id", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, capsys):
    lookup = frame(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key bigint, name string"
    )
    with settings(spark, NO_BROADCASTS):
        joined_df = lookup_join(skewed, lookup, ["key"], how)
        assert "SortMergeJoin" in capture_plan(joined_df, capsys)
        assert_rows(joined_df, collect_rows(skewed.join(lookup, "key", how)))


def test_salted_join_splits_hot_keys_across_partitions(spark, skewed):
    lookup = frame(spark, [(0, "a")], "key bigint, name string")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, NO_BROADCASTS | shuffle_conf):
        partitions_df = lookup_join(skewed, lookup, ["key"], "left").select(
            F.spark_partition_id()
        )
        partition_ids = collect_rows(partitions_df)
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 6


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_below_and_above_window_group_limit_threshold(skewed, k):
    result_df = top_k(skewed.filter("key = 0"), ["key"], [F.desc("id")], k)
    assert_rows(result_df, [(4000 - 2 * rank, 0, rank) for rank in range(1, k + 1)])


def test_rows_are_numbered_across_partitions(skewed):
    df = skewed.filter("id % 10 = 0 AND id < 3000").select("id")
    assert_rows(
        with_preceding_sums(df, ["id"], n=F.lit(1)), [(10 * n, n) for n in range(300)]
    )


def test_materialized_size_includes_variable_length_data(spark):
    stats = materialize_with_stats(
        spark.range(100).selectExpr("repeat('x', 1000) AS a", "array(a) AS b")
    )
    assert stats.rows == 100 and stats.size >= 200_000
    assert materialize_with_stats(spark.range(5).filter("false"))[1:3] == (0, 0)


def test_only_small_scans_are_repartitioned(spark):
    large_df = spark.range(10, numPartitions=64)
    assert repartition_small_scan(large_df) is large_df
    assert (
        repartition_small_scan(spark.range(10, numPartitions=1)).rdd.getNumPartitions()
        > 1
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_classification_uses_one_scan_one_shuffle_and_one_join(spark, portal, capsys):
    plan = capture_plan(JOBS["classify_values"](spark, portal), capsys)
    nodes = [
        "FileScan",
        "Exchange hashpartitioning",
        "Join",
        "Python",
        "Cartesian",
        "NestedLoop",
    ]
    assert [plan.count(node) for node in nodes] == [1, 1, 1, 0, 0, 0]


def test_classification_codegen_stays_below_jit_method_size_limit(
    spark, portal, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS["classify_values"](spark, portal).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, sizes)) < 8000


def test_regex_filter_is_applied_at_scan(spark, portal, capsys):
    plan = capture_plan(JOBS["detect_zip_codes"](spark, portal), capsys)
    assert (
        re.search(r"DataFilters: \[[^\]]*RLIKE", plan) and plan.count("Exchange") == 1
    )


def test_frequent_values_use_partial_aggregation_and_group_limit(spark, portal, capsys):
    plan = capture_plan(JOBS["column_frequent_values"](spark, portal), capsys)
    assert "row_number(), 5, Partial" in plan and "partial_count" in plan


def test_scans_prune_unused_columns(spark, portal, capsys):
    plan = capture_plan(JOBS["route_columns"](spark, portal), capsys)
    assert "ReadSchema: struct<dataset:string,column_name:string>" in plan


def test_running_totals_span_range_partitions_of_skewed_group(spark):
    df = spark.range(600).selectExpr("id", "int(id >= 590) AS part")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_preceding_sums(
            df, ["id"], ["part"], place=F.lit(1), total=F.col("id")
        )
        starts = [(n, 590 * (n >= 590)) for n in range(600)]
        assert_rows(
            result_df,
            [
                (n, int(start > 0), n - start, sum(range(start, n)))
                for n, start in starts
            ],
        )


def test_high_fanout_join_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("colsight.operators.joins.TILE_ROWS", 10)
    left = spark.range(5000).selectExpr("IF(id < 100, -1, id) AS key", "id")
    right = materialize_with_stats(left.withColumnRenamed("id", "other"))
    joined_df = many_to_many_join(left, right, "key")
    assert_rows(joined_df, collect_rows(left.join(right.frame, "key")))
    partitions_df = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).filter("key = -1")
    assert (
        max(count for _, count in collect_rows(partitions_df.groupBy("task").count()))
        < 100 * 100 / 3
    )


@pytest.mark.parametrize(
    ("join", "threshold"),
    [
        (set_joins.contained_sets, Fraction(9, 10)),
        (set_joins.similar_sets, Fraction(1, 2)),
    ],
)
def test_set_joins_prune_random_overlaps_before_verification(
    spark, monkeypatch, join, threshold
):
    rng = random.Random(0)
    sets = [rng.sample(range(30_000), 3000) for _ in range(200)]
    sets[1][:2700] = sets[0][:2700]
    members = frame(spark, enumerate(sets), "name int, members array<int>")
    family = set_joins.build_set_family(
        members.selectExpr("*", "explode(members) member"), ["name"], 1
    )
    monkeypatch.setattr(
        set_joins, "_verify", lambda family, candidates, overlap: candidates
    )
    assert 1 <= join(family, threshold).count() <= 2


@pytest.mark.parametrize(
    "counting",
    ["profile_collection", "collection_value_counts", "approx_distinct_counts"],
)
def test_header_join_does_not_shuffle_records(spark, portal, monkeypatch, counting):
    shuffle_schemas = []

    def collect_shuffle_schemas(plan) -> None:
        if plan.nodeName() == "Exchange":
            shuffle_schemas.append(plan.schema().catalogString())
        for child_index in range(plan.children().size()):
            collect_shuffle_schemas(plan.children().apply(child_index))

    def spy_on(target_class: type, method_name: str) -> None:
        original = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if target_class is DataFrameWriter else self
            collect_shuffle_schemas(df._jdf.queryExecution().executedPlan())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    spy_on(type(spark.range(1)), "checkpoint")
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        checkpoint(JOBS[counting](spark, portal))
    assert shuffle_schemas and not any(
        "cells:array" in schema for schema in shuffle_schemas
    )
