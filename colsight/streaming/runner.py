"""Shared helpers for streaming jobs: result tables, checkpoint locations and query startup."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from colsight.sinks.keyed_table import KeyedTable


class ResultTableSpec(NamedTuple):
    """The schema, key columns and bucket count of a streaming job's result table.

    Multiple `buckets` benefit jobs that look up rows in their result table.
    """

    schema: str
    keys: Sequence[str]
    buckets: int = 1

    def table(self, spark: SparkSession, output_path: str) -> KeyedTable:
        """Return the result table of the job that writes to `output_path`."""
        return KeyedTable(
            spark, f"{output_path}/table", self.keys, buckets=self.buckets
        )

    def read(self, spark: SparkSession, output_path: str) -> DataFrame:
        """Read the table as of the last committed batch, or an empty DataFrame if there is none."""
        table = self.table(spark, output_path)
        return (
            table.read() if table.exists() else spark.createDataFrame([], self.schema)
        )


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    table: KeyedTable,
    output_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint under `output_path`.

    `apply_batch` receives each micro-batch and a tag, which it must use to commit to `table`. This
    ensures a batch replayed after a failure is not applied twice. `every` is the trigger interval,
    such as '1 minute'; if it is None, the query processes all available input and stops.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.has(tag):
            # The state store only advances when the batch is consumed, so write to a no-op sink.
            batch.write.format("noop").mode("append").save()
        else:
            apply_batch(batch, tag)

    writer = stream.writeStream.outputMode("update").foreachBatch(apply_once)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{output_path}/progress")


def start_upsert_stream(
    aggregate: DataFrame, spec: ResultTableSpec, output_path: str, every: str | None
) -> StreamingQuery:
    """Start a query that upserts the rows of a streaming aggregate updated by each micro-batch."""
    table = spec.table(aggregate.sparkSession, output_path)
    return start(aggregate, table.upsert, table, output_path, every)
