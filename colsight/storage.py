"""Read and write individually named files in a shared folder, which Spark's writers cannot create.

Paths are resolved the same way as in Spark and opened through `pyarrow.fs`, so a folder may be on
any file system that both support. File contents are only read and written by executors.
"""

import posixpath
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colsight.tasks import Batches
from colsight.workspace import materialize_with_stats

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_NAME_PART_LENGTH = 120
_FILES_PER_BATCH = 100
_FILES_PER_TASK = 2000
# Non-data files: Spark's success marker, Hadoop's checksums and this module's temporary files.
_AUXILIARY_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc|\.[0-9a-f]{32}\.draft")


class Listing(NamedTuple):
    """The files in a `folder` as (file_name, size) rows, with their `count` and total `size`."""

    folder: str
    frame: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, folder: str, files: DataFrame) -> "Listing":
        """Build a listing by materializing `files` and computing their count and total size."""
        materialized = materialize_with_stats(
            files, total=F.expr("coalesce(sum(size), 0)")
        )
        return cls(
            folder, materialized.frame, materialized.rows, materialized.figures["total"]
        )


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` to an Arrow file system and a path within it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    scheme, _, rest = hadoop_fs.makeQualified(hadoop_path).toString().partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, location = resolve_filesystem(spark, path)
    return filesystem.get_file_info(location).type != fs.FileType.NotFound


def list_files(spark: SparkSession, path: str, nested: str | None = None) -> Listing:
    """List a single file or the files in a folder, including empty and hidden ones.

    If a `nested` regex is given, list recursively and keep files whose relative path matches it.
    """
    filesystem, location = resolve_filesystem(spark, path)
    info = filesystem.get_file_info(location)
    if info.is_file:
        path, sizes = path.removesuffix(info.base_name) or ".", {
            info.base_name: info.size
        }
    else:
        sizes = {
            posixpath.relpath(entry.path, location): entry.size
            for entry in filesystem.get_file_info(
                fs.FileSelector(location, recursive=bool(nested))
            )
            if entry.is_file and not _AUXILIARY_FILE_PATTERN.fullmatch(entry.base_name)
        }
    if nested:
        sizes = {
            name: size for name, size in sizes.items() if re.fullmatch(nested, name)
        }
    names = pa.array(list(sizes), pa.string())
    table = pa.table(
        {"file_name": names, "size": pa.array(list(sizes.values()), pa.int64())}
    )
    return Listing(path, spark.createDataFrame(table), len(sizes), sum(sizes.values()))


def num_tasks_for_files(spark: SparkSession, num_files: int) -> int:
    """Return the task count for `num_files` files. Every file adds overhead, however small."""
    return max(
        1,
        min(num_files, spark.sparkContext.defaultParallelism),
        num_files // _FILES_PER_TASK,
    )


def encode_name_part(text: Column | str) -> Column:
    """Encode text as a unique, non-hidden file name component of bounded length.

    Safe names are unchanged. Others are URL-encoded; long ones are truncated with a hash suffix.
    """
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    safe_name = F.regexp_replace(encoded, r"\A(?=[._]|\z)", "~")
    digest = F.sha2(text, 256)
    truncated = F.concat_ws(
        "~", F.substring(safe_name, 1, _MAX_NAME_PART_LENGTH - 65), digest
    )
    return F.when(F.length(safe_name) > _MAX_NAME_PART_LENGTH, truncated).otherwise(
        safe_name
    )


def filter_existing_files(df: DataFrame, folder: str) -> DataFrame:
    """Keep rows whose `file_name` exists. Tasks check this without opening or listing files."""
    filesystem, root = resolve_filesystem(df.sparkSession, folder)

    def filter_partition(batches: Batches) -> Batches:
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            yield batch.filter(
                [entry.is_file for entry in filesystem.get_file_info(paths)]
            )

    return _repartition_by_file(df).mapInArrow(filter_partition, df.schema)


def read_files(df: DataFrame, folder: str) -> DataFrame:
    """Add a `file_text` column with the content of each `file_name`, or null if it is missing.

    Tasks open the files by name, so the folder is never listed.
    """
    filesystem, root = resolve_filesystem(df.sparkSession, folder)

    def read_file(name: str) -> bytes | None:
        try:
            with filesystem.open_input_file(f"{root}/{name}") as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                rows = batch.slice(start, _FILES_PER_BATCH)
                contents = [read_file(name) for name in rows["file_name"].to_pylist()]
                yield rows.append_column("file_text", pa.array(contents, pa.binary()))

    schema = StructType([*df.schema]).add("file_text", "binary")
    fetched = _repartition_by_file(df).mapInArrow(read_partition, schema)
    return fetched.withColumn("file_text", F.col("file_text").cast("string"))


def write_files(df: DataFrame, folder: str, replace: bool = False) -> int:
    """Write each (file_name, file_text) row as a UTF-8 file and return the number of rows.

    Each file is written atomically. Unless `replace` is set, existing files are not overwritten:
    different content raises `FileExistsError`, while identical content is accepted so that task
    retries are idempotent.
    """
    filesystem, root = resolve_filesystem(df.sparkSession, folder)
    filesystem.create_dir(root)

    def write_file(name: str, content: bytes) -> bool:
        target_path = f"{root}/{name}"
        if not replace and filesystem.get_file_info(target_path).is_file:
            with filesystem.open_input_file(target_path) as existing:
                return existing.read() == content
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, target_path)
        return True

    def write_partition(batches: Batches) -> Batches:
        for batch in batches:
            saved = [
                write_file(name.as_py(), text.as_py())
                for name, text in zip(*batch.columns)
            ]
            yield pa.record_batch(
                {"file_name": batch[0], "saved": pa.array(saved, pa.bool_())}
            )

    encoded = _repartition_by_file(df.selectExpr("file_name", "binary(file_text)"))
    results = encoded.mapInArrow(write_partition, "file_name string, saved boolean")
    num_files, conflicting_file = results.selectExpr(
        "count(*)", "min(IF(saved, NULL, file_name))"
    ).first()
    if conflicting_file is not None:
        raise FileExistsError(f"{folder}/{conflicting_file} exists already")
    return num_files


def _repartition_by_file(df: DataFrame) -> DataFrame:
    materialized = materialize_with_stats(df)
    return materialized.frame.repartition(
        num_tasks_for_files(df.sparkSession, materialized.rows), "file_name"
    )
