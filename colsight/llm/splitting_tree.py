"""Distribute exact block quotas across shards as a uniform random shuffle would, in pure Spark SQL.

The root of a binary tree holds every source's quota, and its leaves are the shards. Each node
samples its left child's blocks from its own without replacement, which is a multivariate
hypergeometric draw. Nodes hold counts, not blocks, and all nodes of a level are split in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.workspace import save

_LEVELS_PER_JOB = 6
# Beyond this many standard deviations from the mean, probabilities are below double precision.
_MAX_STD_DEVIATIONS = 9


def split_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split (`source_rank`, `count`) quotas that sum to `total_blocks` across equal-sized shards.

    Each output row assigns a `shard` the `count` consecutive draws of a source starting at `first`.
    A source's ranges are disjoint and cover its quota, and shard sizes differ by at most one.
    """
    quota = F.struct("source_rank", F.lit(0).cast("bigint").alias("first"), "count")
    root = quotas.agg(F.sort_array(F.collect_list(quota)).alias("quotas"))
    nodes = root.selectExpr("0L AS low", f"{num_shards}L AS high", "quotas")
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            nodes = save(nodes.repartition("low"))
        nodes = _split_nodes(nodes, total_blocks, num_shards, seed)
    return nodes.selectExpr("low AS shard", "inline(quotas)")


def sample_hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column] = lambda x: x,
) -> Column:
    """Sample from Hypergeometric(`population`, `successes`, `draws`) and apply `finish`.

    Uses the Gumbel-max trick for exact sampling: a single pass over the outcomes accumulates
    log-probabilities from the ratios of consecutive probabilities, adds Gumbel noise hashed from
    `seed`, and takes the argmax.
    """
    mean = draws * (successes / population)
    margin = _MAX_STD_DEVIATIONS * (F.sqrt(mean) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(log_mass: Column, best: Column) -> Column:
        return F.struct(log_mass.alias("log_mass"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        score = acc["log_mass"] - F.log(-F.log(uniform))
        outcome = F.struct(score.alias("score"), k.alias("drawn"))
        remaining_failures = population - successes - (draws - k)
        ratio = (successes - k) / (k + 1) * (draws - k) / (remaining_failures + 1)
        return make_state(
            acc["log_mass"] + F.log(ratio), F.greatest(acc["best"], outcome)
        )

    initial_state = make_state(
        F.lit(0.0), F.lit(None).cast("struct<score: double, drawn: bigint>")
    )
    outcomes = F.sequence(lower_bound, upper_bound)
    return F.aggregate(
        outcomes, initial_state, update_state, lambda acc: finish(acc["best"]["drawn"])
    )


def _split_nodes(
    nodes: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Replace each node, which covers the shard range [`low`, `high`), with its children."""
    low = F.col("low")
    high = F.col("high")
    middle = F.expr("(low + high + 1) div 2")

    def count_blocks_before(shard: Column) -> Column:
        return shard * (total_blocks // num_shards) + F.least(
            shard, F.lit(total_blocks % num_shards)
        )

    def make_state(population: Column, draws: Column, left_counts: Column) -> Column:
        return F.struct(
            population.alias("pool"), draws.alias("wanted"), left_counts.alias("taken")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(num_drawn: Column) -> Column:
            left_counts = F.concat(acc["taken"], F.array(num_drawn))
            return make_state(
                acc["pool"] - quota["count"], acc["wanted"] - num_drawn, left_counts
            )

        node_seed = F.xxhash64(F.lit(seed), low, high, quota["source_rank"])
        return sample_hypergeometric(
            acc["pool"], quota["count"], acc["wanted"], node_seed, update_state
        )

    population, draws = (
        count_blocks_before(end) - count_blocks_before(low) for end in (high, middle)
    )
    initial_state = make_state(population, draws, F.array().cast("array<bigint>"))
    left_counts = F.aggregate("quotas", initial_state, sample_source)["taken"]
    sampled_nodes = nodes.select(
        "*", middle.alias("middle"), left_counts.alias("taken")
    )

    def build_child_sql(first_sql: str, count_sql: str) -> str:
        quota_sql = f"struct(q.source_rank AS source_rank, {first_sql} AS first, {count_sql} AS count)"
        return (
            f"filter(zip_with(quotas, taken, (q, n) -> {quota_sql}), q -> q.count > 0)"
        )

    left = build_child_sql("q.first", "n")
    right = build_child_sql("q.first + n", "q.count - n")
    children_sql = (
        f"stack(2, low, middle, {left}, middle, high, {right}) AS (low, high, quotas)"
    )
    return sampled_nodes.selectExpr(children_sql).filter("low < high")
