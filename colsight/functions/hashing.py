"""Hash functions for compact keys and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible over trillions of inputs."""
    return F.struct(
        F.xxhash64(*columns).alias("high"),
        F.xxhash64(F.lit("low"), *columns).alias("low"),
    )


def deterministic_uniform(row_id: Column | str, seed: int = 0) -> Column:
    """Return a pseudorandom number in [0, 1) per row that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / float(2**53)
