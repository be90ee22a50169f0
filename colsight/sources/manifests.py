"""Read manifests: lists such as ['a.X.txt', 'b.Y.txt'] that name the column files to profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.sources.files import with_column_key
from colsight.storage import list_files, read_files


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries from a manifest file or a directory of manifests."""
    listing = list_files(spark, path)
    manifests = read_files(listing.frame, listing.folder)
    return parse_manifest_entries(
        manifests.withColumnRenamed("file_name", "manifest_name")
    )


def parse_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return one (manifest_name, position, file_name) row per quoted name in each `file_text`."""
    file_names = F.regexp_extract_all("file_text", F.lit("'([^']*+)'"), 1)
    return manifests.select(
        "manifest_name", F.posexplode(file_names).alias("position", "file_name")
    )


def reconcile(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return every listed or existing file with its `status`: READY, MISSING or UNLISTED.

    `last_listing` is the file's last manifest entry, ordered by manifest name and then position.
    """
    listed_files = entries.selectExpr(
        "file_name", "struct(manifest_name, position) AS listing"
    )
    all_files = listed_files.unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    status_sql = """
        CASE count(listing) WHEN 0 THEN 'UNLISTED' WHEN count(*) THEN 'MISSING' ELSE 'READY' END"""
    file_statuses = all_files.groupBy("file_name").agg(
        F.expr("count(listing) AS times_listed"),
        F.expr(f"{status_sql} AS status"),
        F.expr("max(listing) AS last_listing"),
    )
    return with_column_key(file_statuses).select(
        "file_name", "dataset", "column_name", "times_listed", "status", "last_listing"
    )


def select_latest_files(reconciled: DataFrame) -> DataFrame:
    """Select the file to profile for each column: the last listed file with status READY."""
    ready_files = reconciled.filter("status = 'READY' AND column_name IS NOT NULL")
    return ready_files.groupBy("dataset", "column_name").agg(
        F.expr("max_by(file_name, last_listing) AS file_name")
    )
