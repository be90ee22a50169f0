"""Stream the files that arrive in a folder, regardless of name, age or size.

Spark's file source skips files that are empty, hidden, or much older than the newest it has seen.
The stream therefore reads a notification log instead of the inbox itself: each poll lists the
inbox and appends any new file names to the log.
"""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.storage import Listing, exists, list_files

# A notification either names a file or is a marker telling the `watcher` that wrote it to poll.
_NOTIFICATION_SCHEMA = "file_name string, size bigint, watcher string"
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A watched `folder` and its notification `log`."""

    spark: SparkSession
    folder: str
    log: str
    files_per_batch: int | None = None
    keeps_watching: bool = False
    watcher: str = field(default_factory=lambda: uuid.uuid4().hex)

    def notices(self) -> DataFrame:
        """Poll the folder for new files and return the stream of all notifications."""
        self._look()
        reader = self.spark.readStream.schema(_NOTIFICATION_SCHEMA).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        return reader.parquet(self.log)

    def take(self, batch: DataFrame) -> Listing:
        """Return the files in a notification batch. Poll again if it has this watcher's marker."""
        if (
            self.keeps_watching
            and not batch.filter(F.col("watcher") == self.watcher).isEmpty()
        ):
            self._look()
        return Listing.of(
            self.folder, batch.filter("file_name IS NOT NULL").drop("watcher")
        )

    def _look(self) -> None:
        notifications = list_files(self.spark, self.folder).frame.selectExpr(
            "*", "string(NULL) AS watcher"
        )
        if exists(self.spark, self.log):
            notifications = notifications.join(
                self.spark.read.schema(_NOTIFICATION_SCHEMA).parquet(self.log),
                "file_name",
                "anti",
            )
        if self.keeps_watching:
            poll_marker = self.spark.range(1).select(
                F.lit(self.watcher).alias("watcher")
            )
            notifications = notifications.unionByName(
                poll_marker, allowMissingColumns=True
            )
        writer = notifications.hint("rebalance").write.option(
            "maxRecordsPerFile", self.files_per_batch or 0
        )
        writer.parquet(self.log, mode="append")
