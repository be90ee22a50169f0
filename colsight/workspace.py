"""Persist intermediate results to shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from colsight.functions.literals import sql_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.colsight.fileBytesPerTask"
# About 400,000 value-count rows in Parquet; each hash table built on them is 15 times as large.
DEFAULT_TASK_BYTES = 4 * 1024 * 1024
# Assumed ratio of in-memory row size to on-disk file size.
ROW_BYTES_PER_FILE_BYTE = 3

logger = logging.getLogger(__name__)


class Measured(NamedTuple):
    """A materialized DataFrame with its row count, estimated bytes and any requested metrics."""

    frame: DataFrame
    rows: int
    size: int
    figures: dict[str, Any]

    def view(self, *expressions: str, where: str = "true") -> "Measured":
        """Filter and project the DataFrame, keeping the original statistics as upper bounds."""
        return self._replace(frame=self.frame.filter(where).selectExpr(*expressions))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster has to name one,
    because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="colsight-"))
    if not sc.master.startswith("local"):
        _warn_if_local(sc.getCheckpointDir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage, for results that are read several times."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def save(
    frame: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as a new Parquet table and read it back.

    Unlike a checkpoint, a table gives the optimizer its actual size rather than an inherited
    estimate, which matters for iterative self-joins.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    frame.write.parquet(path, partitionBy=list(partition_by))
    return (
        spark.read.schema(frame.schema)
        .parquet(path)
        .select(*map(sql_name, frame.columns))
    )


def materialize_with_stats(
    frame: DataFrame, *, as_table: bool = False, **metrics: Column
) -> Measured:
    """Materialize `frame`, collecting its row count, size and extra `metrics` in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({row_size_sql(frame.schema)}), 0) AS byte_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized_df = save(observed_df) if as_table else checkpoint(observed_df)
    stats = dict(observation.get)
    return Measured(
        materialized_df, stats.pop("row_count"), stats.pop("byte_count"), stats
    )


def repartition_small_scan(scan_df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Only inputs with few partitions are affected. Larger inputs are returned without a shuffle.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() > parallelism:
        return scan_df
    return scan_df.repartition(parallelism, *map(sql_name, columns or scan_df.columns))


def num_tasks_for_frame(frame: DataFrame) -> int:
    """Estimate the number of tasks needed for each partition of `frame` to fit in memory.

    Spark sizes tasks by compressed bytes, which is far too coarse for chained aggregations with
    one group per row. This estimate uses input file sizes and does not trigger a job. Returns 1
    if the files are small or there are none, and otherwise at least the default parallelism.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    file_sources = [
        source for source in sources if source.nodeName() == "LogicalRelation"
    ]
    file_bytes = sum(source.relation().sizeInBytes() for source in file_sources)
    return num_tasks_for_size(frame.sparkSession, file_bytes * ROW_BYTES_PER_FILE_BYTE)


def num_tasks_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Like `num_tasks_for_frame`, but from a `row_size_sql` total, unaffected by compression."""
    num_tasks = -(-size_bytes // target_task_bytes(spark))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def target_task_bytes(spark: SparkSession) -> int:
    """Return the target in-memory bytes per task, as measured by `row_size_sql`."""
    file_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return file_bytes * ROW_BYTES_PER_FILE_BYTE


def repartition_large_input(frame: DataFrame, *columns: str) -> DataFrame:
    """Repartition a large input using `num_tasks_for_frame` before a high-cardinality groupBy."""
    num_tasks = num_tasks_for_frame(frame)
    return (
        frame.repartition(num_tasks, *map(sql_name, columns))
        if num_tasks > 1
        else frame
    )


def row_size_sql(schema: StructType) -> str:
    """Return SQL estimating a row's in-memory size: a slot per field plus variable-length data."""
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        name = sql_name(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"2L * coalesce(octet_length(to_json({name})), 0)")
    return " + ".join(size_exprs)


@cache
def _warn_if_local(folder: str) -> None:
    if folder.startswith("file:"):
        logger.warning("%s works only if every machine mounts it at that path.", folder)
