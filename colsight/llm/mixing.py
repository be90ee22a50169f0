"""Mix data sources to target weights using only DataFrame functions.

Each source is hash-partitioned into blocks of roughly equal size, so a large source just has more
blocks. The blocks are reshuffled every epoch, and a source's quota is the prefix of that order that
reaches its target. A splitting tree distributes the quotas across shards, and each shard is
shuffled independently. All planning is done on blocks; text is only moved to reach its shard.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsight.llm.splitting_tree import split_quotas
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import sum_preceding_rows, with_preceding_sums
from colsight.workspace import Measured, materialize_with_stats, save

# The root of the splitting tree holds a count for every source.
MAX_SOURCES = 10_000
_BLOCK_KEYS = ["source_rank", "block"]
_ROW_KEYS = ["source_key", "key"]
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """An assignment of the documents in `docs` to shards, created by `plan_mix`."""

    docs: DataFrame
    sizes: DataFrame
    repeated: Measured
    sources: Measured
    placements: Measured
    shards: int
    seed: int

    def assignments(self) -> DataFrame:
        """Return the `doc_id`, `size`, `source_size`, `target` and `draws` of each row.

        `draws` has one (epoch, shard) entry for each time the document is sampled.
        """
        assigned = self._placed(self.sizes, F.col("size") > 0)
        return assigned.select("doc_id", "size", "source_size", "target", "draws")

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns, one partition per shard, in shuffled order."""
        has_words = F.col("text").rlike(_WORD).alias("has_words")
        keyed = self.docs.select(
            F.struct("*").alias("row"), *_build_sampling_keys(self.seed), has_words
        )
        assigned = self._placed(
            _salt_duplicate_keys(keyed, self.repeated), F.col("has_words")
        )
        sampled = assigned.selectExpr("row", "key", "inline(draws)")
        sharded = sampled.repartitionById(self.shards, F.col("shard").cast("int"))
        return sharded.sortWithinPartitions(F.xxhash64("key", "epoch")).select("row.*")

    def _placed(self, df: DataFrame, has_words: Column) -> DataFrame:
        assigned = lookup_join(
            _assign_blocks(df, self.sources), self.placements, _BLOCK_KEYS, "left"
        )
        included = F.filter(
            "draws", lambda d: has_words & ~F.array_contains(d.left_out, F.col("key"))
        )
        draws = F.transform(included, lambda draw: draw.dropFields("left_out"))
        return assigned.withColumn("draws", F.coalesce(draws, F.array()))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 50_000,
    shard_blocks: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `docs`, split across sources by `weight`.

    `weight` is an expression over `source` and `source_rank`, the zero-based rank in code point
    order; null is a separate source and ranks last. Null or negative weights count as zero. Each
    source is capped at `max_epochs` epochs, and any shortfall is redistributed by weight.

    Documents are never split, and their sample counts within a source differ by at most one. A
    source misses its target by at most half the smallest document excluded from its last blocks.
    Null and empty texts have size 0 and are never sampled. Duplicate rows and rows with a null id
    are treated as ordinary documents. Ties are broken by hash, so the same rows and `seed` give the
    same mix under any partitioning. Other columns are preserved; empty input gives empty output.
    """
    sizes = save(
        docs.select(
            "doc_id",
            "source",
            *_build_sampling_keys(seed),
            word_count("text").alias("size"),
        )
    )
    duplicate_keys = materialize_with_stats(
        sizes.groupBy(*_ROW_KEYS).count().filter("count > 1").select(*_ROW_KEYS)
    )
    sizes = _salt_duplicate_keys(sizes, duplicate_keys)
    totals = sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    totals = materialize_with_stats(totals, words=F.sum("source_size"))
    if totals.rows > MAX_SOURCES:
        raise ValueError(
            f"{totals.rows} sources are more than {MAX_SOURCES}; group them first."
        )
    targets = _allocate_source_targets(
        totals.frame, weight, share * (totals.figures["words"] or 0), max_epochs
    )
    block_count = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    sources = materialize_with_stats(targets.withColumn("blocks", block_count))

    block_docs = _assign_blocks(sizes.filter("size > 0"), sources)
    sampled_blocks = materialize_with_stats(
        _sample_blocks(block_docs, seed), as_table=True
    )
    num_shards = max(1, math.ceil(sampled_blocks.rows / shard_blocks))
    ranges = split_quotas(
        sampled_blocks.frame.groupBy("source_rank").count(),
        sampled_blocks.rows,
        num_shards,
        seed,
    )
    shard_lookup = ranges.selectExpr(
        "shard", "source_rank", "explode(sequence(first, first + count - 1)) AS turn"
    )
    assigned = sampled_blocks.frame.join(shard_lookup, ["source_rank", "turn"])
    excluded_keys = _find_excluded_keys(block_docs, sampled_blocks.frame, block_words)
    with_exclusions = assigned.join(excluded_keys, ["source_rank", "turn"], "left")
    draw = F.struct(
        "epoch", "shard", F.coalesce("left_out", F.array()).alias("left_out")
    )
    placements = with_exclusions.groupBy(*_BLOCK_KEYS).agg(
        F.sort_array(F.collect_list(draw)).alias("draws")
    )
    return MixPlan(
        docs,
        sizes,
        duplicate_keys,
        sources,
        materialize_with_stats(placements, as_table=True),
        num_shards,
        seed,
    )


def _build_sampling_keys(seed: int) -> list[Column]:
    """Build a non-null `source_key` and the hash `key` used to sample each row."""
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return [
        source_key.alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    ]


def _salt_duplicate_keys(df: DataFrame, duplicate_keys: Measured) -> DataFrame:
    """Salt the keys of duplicate rows so the copies get distinct keys and spread across blocks."""
    if not duplicate_keys.rows:
        return df
    duplicates = lookup_join(df, duplicate_keys, _ROW_KEYS, "semi")
    materialized = save(
        duplicates.withColumn("arrival", F.monotonically_increasing_id())
    )
    numbered = with_preceding_sums(materialized, ["arrival"], _ROW_KEYS, copy=F.lit(1))
    salted = numbered.withColumn("key", F.xxhash64("key", "copy")).select(*df.columns)
    return lookup_join(df, duplicate_keys, _ROW_KEYS, "anti").unionByName(salted)


def _assign_blocks(df: DataFrame, sources: Measured) -> DataFrame:
    return lookup_join(df, sources, ["source_key"]).withColumn(
        "block", F.pmod("key", "blocks")
    )


def _allocate_source_targets(
    totals: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate `budget` by weight, subject to each source's cap, using non-iterative water-filling.

    Sources reach their caps in order of cap / weight. Assuming that all preceding sources are
    capped gives a candidate level in words per unit of weight; the true level is the maximum.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("source_rank", rank).select(
        "*",
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * max_epochs).alias("cap"),
    )
    sort_keys = [F.try_divide("cap", "weight"), F.col("source_rank")]
    remaining_weight = F.sum("weight").over(
        Window.orderBy(*(key.desc_nulls_first() for key in sort_keys))
    )
    preceding_caps = sum_preceding_rows(
        "cap", [key.asc_nulls_last() for key in sort_keys]
    )
    level = F.try_divide(budget - preceding_caps, remaining_weight)
    max_level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    target = F.least("cap", max_level * F.col("weight")).alias("target")
    with_level = weighted.withColumn("level", level)
    return with_level.select("source_key", "source_rank", "source_size", target)


def _sample_blocks(block_docs: DataFrame, seed: int) -> DataFrame:
    """Sample each source's blocks in `turn` order until its target is met.

    The block that crosses the target is marked with the remaining `gap`. It may consist of one
    very long document, so enough additional blocks to fill the gap without it are also marked.
    """
    blocks = block_docs.groupBy(*_BLOCK_KEYS, "source_size", "target").agg(
        F.sum("size").alias("words")
    )
    epochs = F.expr("sequence(0, greatest(ceil(target / source_size), 1) - 1)")
    epoch_blocks = blocks.withColumn("epoch", F.explode(epochs))
    permuted = epoch_blocks.withColumn(
        "place", F.xxhash64(F.lit(seed), *_BLOCK_KEYS, "epoch")
    )
    ordered = with_preceding_sums(
        permuted,
        ["epoch", "place", "block"],
        ["source_rank"],
        turn=F.lit(1),
        used=F.col("words"),
    )
    with_budget = save(
        ordered.selectExpr(
            *_BLOCK_KEYS, "epoch", "turn", "words", "target - used AS room"
        )
    )
    boundary_blocks = with_budget.filter("room > 0 AND room < words").selectExpr(
        "source_rank", "room AS gap", "words AS reach"
    )
    selected = lookup_join(
        with_budget, boundary_blocks, ["source_rank"], "left"
    ).filter("room > -nvl(reach, 0)")
    return selected.selectExpr(
        *_BLOCK_KEYS, "epoch", "turn", "IF(room < words, gap, NULL) AS gap"
    )


def _find_excluded_keys(
    block_docs: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Find the keys to exclude from each source's last blocks so its total is close to the target.

    Documents that fit the gap are selected greedily: long ones first, then the rest in sampling
    order. The smallest skipped document is also selected if it overshoots by less than the shortfall.
    """
    last_blocks = sampled_blocks.filter("gap IS NOT NULL").select(
        *_BLOCK_KEYS, "turn", "gap"
    )
    source_cols = ["source_rank", "source_size", "gap"]
    grouped_docs = lookup_join(block_docs, last_blocks, _BLOCK_KEYS).groupBy(
        *source_cols, "turn", "key"
    )
    doc_expr = f"struct(10 * size < least(source_size, {block_words}) AS is_short, turn, key, size)"
    candidates = grouped_docs.agg(F.sum("size").alias("size")).groupBy(*source_cols)
    candidates = candidates.agg(
        F.expr(f"sort_array(collect_list({doc_expr})) AS units")
    )
    # The accumulator records only the few positions where it switches between taking and skipping.
    skipped_expr = """aggregate(
        units,
        struct(gap, 0 AS place, CAST(array() AS array<int>) AS flips),
        (s, u) -> struct(
            IF(u.size <= s.gap, s.gap - u.size, s.gap),
            s.place + 1,
            IF(int(u.size > s.gap) = size(s.flips) % 2, s.flips, array_append(s.flips, s.place))),
        s -> struct(
            s.gap AS shortfall,
            filter(units, (u, place) -> size(filter(s.flips, f -> f <= place)) % 2 = 1) AS rest))"""
    by_size_expr = "sort_array(transform(end.rest, u -> struct(u.size, u.key, u.turn)))"
    excluded_expr = f"filter({by_size_expr}, (u, place) -> place > 0 OR u.size >= 2 * end.shortfall)"
    skipped = candidates.selectExpr("source_rank", f"{skipped_expr} AS end")
    keys = skipped.selectExpr("source_rank", f"inline({excluded_expr})").groupBy(
        "source_rank", "turn"
    )
    return keys.agg(F.sort_array(F.collect_list("key")).alias("left_out"))
