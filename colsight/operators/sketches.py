"""Approximate profiling with sketches and samples, which shuffles summaries instead of values."""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.functions.hashing import deterministic_uniform
from colsight.functions.routing import OTHER
from colsight.operators.classify import (
    classify_candidates,
    route_columns,
    aggregate_semantic_counts,
)
from colsight.operators.inference import convert_to_doubles
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import top_k
from colsight.workspace import Measured

# 2^14 registers give a standard error of 0.8% using at most 16 KB per sketch.
HLL_PRECISION = 14
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_THRESHOLD = 0.01
SAMPLE_ROWS = 1000

_HLL_SKETCH_SQL = f"hll_sketch_agg(cell_value, {HLL_PRECISION})"


def estimate_distinct(
    column_stats: DataFrame, non_empty_cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a HyperLogLog `distinct_estimate` to `column_stats`, which must have a `cells` count.

    Any cells missing from `non_empty_cells` together count as one additional distinct value.
    """
    hll_counts = non_empty_cells.groupBy(*keys).agg(
        F.expr("count(*) AS filled"),
        F.expr(f"hll_sketch_estimate({_HLL_SKETCH_SQL}) AS variety"),
    )
    estimate = "coalesce(least(variety, filled), 0) + int(coalesce(filled, 0) < cells)"
    joined = column_stats.join(hll_counts, list(keys), "left")
    return joined.selectExpr(*column_stats.columns, f"{estimate} AS distinct_estimate")


def build_monthly_sketches(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a mergeable HLL `sketch` of the non-empty values per column and `month_start`."""
    non_empty_cells = cells.filter("cell_value IS NOT NULL")
    return non_empty_cells.groupBy(*keys, "month_start").agg(
        F.expr(f"{_HLL_SKETCH_SQL} AS sketch")
    )


def estimate_distinct_growth(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate monthly and cumulative distinct counts using only the sketches."""
    cumulative_window = Window.partitionBy(*keys).orderBy("month_start")
    return sketches.select(
        *keys,
        "month_start",
        F.hll_sketch_estimate("sketch").alias("month_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "running_estimate"
        ),
    )


def find_heavy_hitters(
    cells: DataFrame, keys: Sequence[str], threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return all values that make up at least `threshold` of a column, and none below half of it.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the cell count. With
    20 / threshold counters that is under a quarter of the threshold, so a cutoff at three quarters
    satisfies both guarantees.
    """
    top_k_sql = f"approx_top_k(coalesce(cell_value, ''), {ceil(2 / threshold)}, {ceil(20 / threshold)})"
    column_stats = cells.groupBy(*keys).agg(
        F.expr("count(*) AS cells"), F.expr(f"{top_k_sql} AS items")
    )
    items = column_stats.selectExpr(*keys, "cells", "inline(items)")
    return items.filter(F.col("count") >= 0.75 * threshold * F.col("cells")).selectExpr(
        *keys, "nullif(item, '') AS cell_value", "count AS freq_estimate"
    )


def estimate_percentiles(
    cells: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each percentile `pct` per column, separately for integers and finite reals."""
    quantiles = ", ".join(f"{pct / 100}D" for pct in percentiles)
    type_stats = (
        convert_to_doubles(cells)
        .groupBy(*keys, "value_type")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(
                f"percentile_approx(number, array({quantiles}), {QUANTILE_ACCURACY}) AS estimates"
            ),
        )
    )
    explode_percentiles_sql = (
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (position, pct)"
    )
    return type_stats.selectExpr("*", explode_percentiles_sql).selectExpr(
        *keys, "value_type", "pct", "cells", "estimates[position] AS estimate"
    )


def sample_records(
    records: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` records per dataset, uniformly and without replacement.

    Keeps the records with the lowest random draws. Draws more than ten standard deviations above
    the expected cutoff are dropped during the scan, so a large dataset is never ranked in full
    (Meng, "Scalable simple random sampling and stratified sampling", ICML 2013).
    """
    oversample_size = sample_size + 10 * sqrt(sample_size) + 100
    large_datasets = (
        records.groupBy("dataset").count().filter(F.col("count") > oversample_size)
    )
    cutoffs = large_datasets.select(
        "dataset", (oversample_size / F.col("count")).alias("cut")
    )
    with_draws = lookup_join(records, cutoffs, ["dataset"], "left").withColumn(
        "draw", deterministic_uniform("row_id", seed)
    )
    sampled = top_k(
        with_draws.filter("draw < coalesce(cut, 1)"),
        ["dataset"],
        ["draw", "row_id"],
        sample_size,
    )
    return sampled.select(*records.columns)


def compute_semantic_shares(
    cells: DataFrame, keys: Sequence[str], lexicon: Measured
) -> DataFrame:
    """Compute the fraction of each column's upper-cased cells in each candidate type and OTHER."""
    values = cells.selectExpr(*keys, "upper(cell_value) AS cell_value", "1 AS freq")
    # Raw cells have far more duplicates than value counts, so deduplicate them before matching.
    column_stats = (
        aggregate_semantic_counts(classify_candidates(values, keys, lexicon), keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(cells) AS sampled_rows"),
            F.expr(
                "map_from_entries(collect_list(struct(semantic_type, cells))) AS found"
            ),
        )
    )
    explode_types_sql = f"explode(array_append(candidates, '{OTHER}')) AS semantic_type"
    share_sql = "coalesce(try_element_at(found, semantic_type), 0) / sampled_rows AS share_estimate"
    candidate_types = route_columns(column_stats).selectExpr("*", explode_types_sql)
    return candidate_types.selectExpr(*keys, "semantic_type", "sampled_rows", share_sql)
