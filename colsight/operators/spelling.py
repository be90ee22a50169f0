"""Cluster a column's spellings by chains of single-character edits, without a dictionary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.functions.hashing import fingerprint
from colsight.functions.text import fold
from colsight.operators.graph import connected_components
from colsight.operators.joins import lookup_join
from colsight.workspace import checkpoint

MIN_SPELLING_LENGTH = 5


def group_spelling_variants(
    value_counts: DataFrame, keys: Sequence[str], min_length: int = MIN_SPELLING_LENGTH
) -> DataFrame:
    """Return each spelling that has variants, with its group size and `suggested` spelling.

    The suggestion is the group's most frequent spelling. Spellings are trimmed and upper-cased.
    Short spellings and those with digits are excluded, since a single edit to them usually
    indicates a different value rather than a typo.
    """
    normalized = value_counts.select(
        *keys, with_pushdown_barrier(fold("cell_value")).alias("spelling"), "freq"
    )
    eligible = normalized.filter(
        f"length(spelling) >= {min_length} AND NOT spelling RLIKE '[0-9]'"
    )
    spelling_counts = eligible.groupBy(*keys, "spelling").agg(
        F.expr("sum(freq) AS cells")
    )
    spellings = checkpoint(
        spelling_counts.withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        _build_single_edit_edges(_find_differing_substrings(spellings, keys))
    )
    variants = checkpoint(spellings.join(components, "node"))
    group_stats = variants.groupBy("component").agg(
        F.expr("min(struct(-cells, spelling)).spelling AS suggested"),
        F.expr("count(*) AS group_size"),
    )
    with_suggestions = lookup_join(variants, group_stats, ["component"])
    return with_suggestions.select(
        *keys, "spelling", "cells", "suggested", "group_size"
    )


def _find_differing_substrings(spellings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find short substrings (`stretch`) whose surrounding text (`context`) another spelling shares.

    Two spellings are one edit apart if and only if they share a context and their substrings are
    one edit apart. Most spellings have no such substring, and even long text has only short ones.
    """
    explode_lengths_sql = (
        "explode(array(length(spelling), length(spelling) - 1)) AS shorter"
    )
    segments = (
        spellings.selectExpr("*", explode_lengths_sql)
        .selectExpr("*", "int(sqrt(shorter)) + 1 AS width")
        .selectExpr(
            "*", "explode(sequence(0, greatest(shorter - 1, 0), width)) AS head"
        )
        .selectExpr("*", "greatest(shorter - head - width, 0) AS tail")
    )
    prefix_and_suffix = [
        F.expr("left(spelling, head)"),
        F.expr("right(spelling, tail)"),
    ]
    substrings = segments.select(
        "node",
        fingerprint(*keys, "shorter", *prefix_and_suffix).alias("context"),
        F.expr(
            "substring(spelling, head + 1, length(spelling) - head - tail) AS stretch"
        ),
    )
    with_join_key = substrings.selectExpr("*", "context.high")
    shared_contexts = (
        with_join_key.groupBy("high").count().filter("count > 1").select("high")
    )
    return lookup_join(with_join_key, shared_contexts, ["high"], "semi")


def _build_single_edit_edges(substrings: DataFrame) -> DataFrame:
    """Link spellings that share a pattern with one wildcard matching zero or one character.

    All spellings that match a pattern are one edit apart, so linking each to the lowest node ID
    connects them without generating all pairs. The alphabet size bounds the spellings per pattern.
    """
    wildcard_positions = substrings.selectExpr(
        "*", "explode(sequence(0, 2 * length(stretch))) AS place"
    )
    prefix = F.expr("left(stretch, place DIV 2)")
    suffix = F.expr("substring(stretch, (place + 1) DIV 2 + 1)")
    patterns = wildcard_positions.select(
        "node", fingerprint("context", prefix, suffix).alias("pattern")
    )
    pattern_window = Window.partitionBy("pattern.high", "pattern.low")
    edges = patterns.select(
        "node", F.min("node").over(pattern_window).alias("neighbor")
    )
    return edges.filter("node != neighbor").distinct()
