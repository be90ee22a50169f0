"""Helpers for running this library's Python code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from os import pathsep
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colsight.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, ensuring this library is available on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors once per application, so it need not be installed there."""
    package = Path(__file__).parent
    is_shipped = any(
        f"/{package.name}-library-" in path for path in spark.sparkContext.listFiles
    )
    # A package that is not a folder was imported from an archive that spark-submit already shipped.
    if (
        is_shipped
        or not package.is_dir()
        or _is_importable_by_local_workers(spark, package)
    ):
        return
    path = f"{new_scratch_path(spark, f'{package.name}-library')}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    try:
        stream.write(_zip_package(package))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)


def _is_importable_by_local_workers(spark: SparkSession, package: Path) -> bool:
    """Return whether Spark runs in local mode and its workers can already import `package`.

    Local workers inherit the JVM's working directory and PYTHONPATH, but not `sys.path`.
    """
    system = spark._jvm.System
    search_paths = [
        system.getProperty("user.dir"),
        *(system.getenv("PYTHONPATH") or "").split(pathsep),
    ]
    is_on_path = package.parent.resolve() in (
        Path(folder).resolve() for folder in search_paths if folder
    )
    return is_on_path and spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
