"""Top-k rankings and prefix sums that avoid shuffling a whole group or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsight.operators.joins import lookup_join
from colsight.workspace import save

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their 1-based `rank`.

    Each input partition is limited to `k` rows per group before the final shuffle. Spark does
    this automatically (WindowGroupLimit) up to a threshold; for larger `k` it is done explicitly.
    """

    def limit_per_group(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(f"rank <= {k}")

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_part", F.spark_partition_id())
        df = limit_per_group(with_partition_id, [*keys, "_part"]).drop("_part", "rank")
    return limit_per_group(df, keys)


def with_preceding_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_keys: Sequence[str] = (),
    **weights: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each of `weights`, ordered by `order_by`.

    Sums restart for each value of `group_keys`, which must not be null. Rows are range-partitioned;
    each partition is summed independently and then offset by the totals of earlier partitions.
    """
    partitioned = df.withColumns(weights).repartitionByRange(*group_keys, *order_by)
    # Every job resamples the range bounds, so the partition assignment must be materialized.
    materialized = save(partitioned.withColumn("_range", F.spark_partition_id()))
    keys = ["_range", *group_keys]
    subtotals = materialized.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = [
        sum_preceding_rows(name, ["_range"], group_keys).alias(f"_{name}")
        for name in weights
    ]
    local_sums = materialized.withColumns(
        {name: sum_preceding_rows(name, order_by, keys) for name in weights}
    )
    totals = [(F.col(name) + F.col(f"_{name}")).alias(name) for name in weights]
    return lookup_join(local_sums, subtotals.select(*keys, *offsets), keys).select(
        *df.columns, *totals
    )


def sum_preceding_rows(
    column: str, order_by: Sequence[str | Column], group_keys: Sequence[str] = ()
) -> Column:
    """Return a window expression for the exclusive prefix sum of `column`. Use only on small groups."""
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - F.col(column)
