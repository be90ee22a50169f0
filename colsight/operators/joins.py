"""Skew-resistant equi-joins for keys that account for a large share of the input or output rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.workspace import Measured, materialize_with_stats

BROADCAST_SETTING = "spark.colsight.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_SAMPLE_FRACTION = 0.02
# A stream's hot keys are not known in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 32
# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1000
TILES_PER_TASK = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup` on the columns named in `on`.

    The lookup side is materialized first to get its size; pass a `Measured` to reuse it. It is
    broadcast if it is within `spark.colsight.maxBroadcastBytes`. Otherwise both sides are shuffled,
    with each hot key salted in proportion to its row count. Detecting hot keys recomputes `df`,
    unless `keys_like` provides a cheaper DataFrame with a similar key distribution.

    `how` is inner, left, semi or anti. Semi and anti joins accept an additional `condition`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if condition is not None and how not in ("semi", "anti"):
        raise ValueError(
            "Only semi and anti joins take a condition; filter the result instead."
        )
    if not isinstance(lookup, Measured):
        lookup = materialize_with_stats(lookup)

    if fits_broadcast(lookup):
        return _join(df, F.broadcast(lookup.frame), on, how, condition)
    salted, salted_lookup = _salt_join_keys(
        df, lookup.frame, on, df if keys_like is None else keys_like
    )
    return _join(
        salted, salted_lookup.hint("merge"), [*on, "_salt"], how, condition
    ).drop("_salt")


def fits_broadcast(lookup: Measured) -> bool:
    """Return whether a materialized DataFrame is within `spark.colsight.maxBroadcastBytes`."""
    max_bytes = lookup.frame.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return lookup.size <= int(max_bytes)


def many_to_many_join(left: DataFrame, right: Measured, key: str) -> DataFrame:
    """Inner join on a key that may have many rows on both sides.

    A key's cost is the product of its two row counts, however small its share of the input. When
    that exceeds one tile, both sides are hashed into buckets and each bucket pair forms one tile.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.frame.selectExpr(key, "false")
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.expr("greatest(count_if(is_left), 1) AS lefts"),
        F.expr("greatest(count_if(NOT is_left), 1) AS rights"),
    )
    grid_sizes = key_counts.filter(f"lefts > {TILE_ROWS**2} / rights").selectExpr(
        key,
        f"ceil(lefts / {TILE_ROWS}) AS _rows",
        f"ceil(rights / {TILE_ROWS}) AS _columns",
    )
    hot_keys = materialize_with_stats(grid_sizes, tiles=F.expr("sum(_rows * _columns)"))
    if not hot_keys.rows:
        return lookup_join(left, right, [key])
    min_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, hot_keys.figures["tiles"] // TILES_PER_TASK)
    tile_cols = ["_row", "_column"]

    def partition_by_tile(
        side: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(*side.columns), F.expr(f"coalesce({bucket_col}s, 1)")
        ).alias(bucket_col)
        replica = F.expr(
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}"
        )
        tiled = lookup_join(side, hot_keys, [key], "left").select(
            *side.columns, bucket, replica
        )
        return tiled.repartition(num_partitions, key, *tile_cols)

    tiled_right = partition_by_tile(right.frame, *reversed(tile_cols)).hint("merge")
    return (
        partition_by_tile(left, *tile_cols)
        .join(tiled_right, [key, *tile_cols])
        .drop(*tile_cols)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(on), how)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )


def _salt_join_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], keys_like: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of `df` and replicate each lookup row once per salt of its key."""
    if df.isStreaming:
        df, lookup = (
            side.withColumn("_salts", F.lit(STREAM_SALT_BUCKETS))
            for side in (df, lookup)
        )
    else:
        df, lookup = (side.withColumn("_key", F.xxhash64(*on)) for side in (df, lookup))
        hot_keys = F.broadcast(
            _find_hot_keys(keys_like.withColumn("_key", F.xxhash64(*on)))
        )
        df, lookup = (
            side.join(hot_keys, "_key", "left").drop("_key") for side in (df, lookup)
        )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Hashing the partition ID spreads identical rows and keeps salts stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), F.struct("*"))
    return (
        df.withColumn("_salt", F.pmod(row_hash, num_salts)).drop("_salts"),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))).drop(
            "_salts"
        ),
    )


def _find_hot_keys(df: DataFrame) -> DataFrame:
    """Return key hashes exceeding one partition's share of rows (always fewer keys than partitions).

    Shares are estimated from a sample. This only affects the number of salts; every row is joined.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = df.select("_key").sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_counts = materialize_with_stats(
        sampled.groupBy("_key").count(), total=F.sum("count")
    )
    rows_per_partition = (key_counts.figures["total"] or 0) // num_partitions + 1
    hot_keys = key_counts.frame.filter(F.col("count") > rows_per_partition)
    return hot_keys.select(
        "_key", F.ceil(F.col("count") / rows_per_partition).alias("_salts")
    )
