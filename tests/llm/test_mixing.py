"""Tests for source mixing against reference targets and expected sampling distributions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from colsight.llm.mixing import plan_mix
from colsight.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
)
from tests.support import assert_rows, frame, collect_rows, settings

WEIGHT = "source_rank % 3 + 1"
SOURCES = ["", "B", "a", "hot", "wordless", "é", None]


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: dict) -> dict:
    weights = {source: rank % 3 + 1 for rank, source in enumerate(SOURCES)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"": 60, "B": 70, "a": 4, "hot": 400, "é": 45, None: 90}
    texts = [
        (generate_prose(rng, rng.randint(1, 30)), name)
        for name in counts
        for _ in range(counts[name])
    ]
    texts += [(text, "B") for text in EDGE_CASE_TEXTS] + [
        (generate_prose(rng, 3000), "hot"),
        ("", "wordless"),
    ]
    return [(n, *row) for n, row in enumerate(texts)] + [
        (None, "no id, twice", "a")
    ] * 2


def plan_small_block_mix(docs):
    return plan_mix(docs, F.expr(WEIGHT), block_words=200, shard_blocks=12)


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_small_block_mix(documents(spark, rows, ", source string"))


def test_sampled_word_counts_approximate_capped_targets(rows, mix):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes)
    assert targets["a"] == 3 * sizes["a"] and targets["hot"] < sizes["hot"]

    assignments = mix.assignments()
    assert_rows(
        assignments.select("doc_id", "size"),
        [(row[0], count_words(row[1])) for row in rows],
    )
    sampled_words = Counter()
    repeat_counts = defaultdict(set)
    for doc_id, size, source_size, target, draws in collect_rows(assignments):
        source = source_by_id[doc_id]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            len({draw["epoch"] for draw in draws}) == len(draws) <= (3 if size else 0)
        )
        sampled_words[source] += size * len(draws)
        if size:
            repeat_counts[source].add(len(draws))
    assert all(abs(sampled_words[source] - targets[source]) <= 15 for source in SOURCES)
    assert all(max(counts) - min(counts) <= 1 for counts in repeat_counts.values())


def test_shards_match_assignments_and_are_shuffled(mix, capsys):
    mixed_docs = mix.documents()
    assert mixed_docs.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    doc_shards = collect_rows(mixed_docs.select("doc_id", F.spark_partition_id()))
    assert_rows(
        mix.assignments().selectExpr("doc_id", "explode(draws.shard)"), doc_shards
    )
    first_shard = [doc_id or 0 for doc_id, shard in doc_shards if shard == 0]
    assert mix.shards > 3 and first_shard != sorted(first_shard)
    mixed_docs.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, mix):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reordered_mix = plan_small_block_mix(
            documents(spark, rows[::-1], ", source string").repartition(5)
        )
        assert collect_rows(reordered_mix.documents()) == collect_rows(mix.documents())


def test_duplicate_rows_are_sampled_individually_and_spread_across_shards(spark):
    docs = documents(
        spark, [(7, "five words in each copy", "only")] * 900, ", source string"
    )
    mixed_docs = plan_mix(
        docs, F.lit(1), share=0.5, block_words=50, shard_blocks=9
    ).documents()
    shard_counts = Counter(collect_rows(mixed_docs.select(F.spark_partition_id())))
    assert shard_counts.total() == 450 and max(shard_counts.values()) < 150


def test_null_weight_source_is_not_sampled_and_others_are_capped(spark):
    docs = documents(
        spark, [(1, "a b", "wanted"), (2, "c d e", "other")], ", source string"
    )
    weight = F.when(F.col("source") == "wanted", 1)
    assignments = plan_mix(docs, weight, share=9, max_epochs=2).assignments()
    assert_rows(
        assignments.selectExpr("doc_id", "target", "size(draws)"),
        [(1, 4.0, 2), (2, 0.0, 0)],
    )


@pytest.mark.parametrize(
    ("pool", "marked", "draws"), [(20, 7, 16), (9, 9, 4), (4000, 900, 2000)]
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, draws):
    sizes = (F.lit(size).cast("bigint") for size in (pool, marked, draws))
    samples = spark.range(3000).select(sample_hypergeometric(*sizes, F.col("id")))
    observed = np.bincount(np.ravel(collect_rows(samples)), minlength=draws + 1) / 3000
    combinations = [
        math.comb(marked, k) * math.comb(pool - marked, draws - k)
        for k in range(draws + 1)
    ]
    expected = np.array([count / math.comb(pool, draws) for count in combinations])
    assert (
        np.abs(np.cumsum(observed - expected)).max() < 0.03
        and not observed[expected == 0].any()
    )


def test_split_quotas_assigns_each_draw_once_with_full_shuffle_variance(spark):
    quotas, num_shards = {0: 3000, 1: 1, 2: 1505}, 150
    quotas_df = frame(spark, quotas.items(), "source_rank int, count bigint")
    allocations = collect_rows(
        split_quotas(quotas_df, sum(quotas.values()), num_shards, seed=0)
    )
    draws = [
        (source, start + n)
        for _, source, start, count in allocations
        for n in range(count)
    ]
    assert sorted(draws) == [
        (source, n) for source in quotas for n in range(quotas[source])
    ]
    counts = np.zeros((num_shards, len(quotas)))
    for shard, source, _, count in allocations:
        counts[shard, source] = count
    assert set(counts.sum(axis=1)) == {30, 31}
    assert counts[:, 0].var() == pytest.approx(30 * 2 / 9, rel=0.3)
