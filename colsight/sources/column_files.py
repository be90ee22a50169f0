"""Read column extracts: `<dataset>.<column>[.ext]` files containing `value<TAB>count` lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.functions.barrier import with_pushdown_barrier
from colsight.sources.files import with_column_key
from colsight.sources.text_files import Split, map_splits, plan_splits, slice_lines
from colsight.storage import Listing, list_files
from colsight.workspace import save


class BadLineError(ValueError):
    """Raised when a line in a column file cannot be parsed as a value and a count."""


def scan_column_files(listing: Listing) -> DataFrame:
    """Parse every line of the listed files, recording any parse error in `problem`.

    `problem` is BAD_NAME, NO_TAB or BAD_COUNT. A malformed line keeps its full text as
    `cell_value` and has a null `freq`.
    """
    raw_lines = map_splits(listing, plan_splits(listing), _read_lines, "line binary")
    lines = with_column_key(raw_lines.selectExpr("file_name", "string(line) AS value"))
    count_text = F.regexp_extract("value", r"\A[^\t]*+\t *+([+-]?\d++) *+(?:\t|\z)", 1)
    problem_sql = """
        CASE
            WHEN column_name IS NULL THEN 'BAD_NAME'
            WHEN NOT contains(value, '\\t') THEN 'NO_TAB'
            WHEN count IS NULL THEN 'BAD_COUNT'
        END"""
    parsed_lines = lines.withColumn(
        "count", with_pushdown_barrier(count_text.try_cast("bigint"))
    )
    return parsed_lines.withColumn("problem", F.expr(problem_sql)).selectExpr(
        "file_name",
        "dataset",
        "column_name",
        "IF(problem IS NULL, substring_index(value, '\\t', 1), value) AS cell_value",
        "IF(problem IS NULL, count, NULL) AS freq",
        "problem",
    )


def quarantine_bad_lines(
    lines: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Save malformed lines to `quarantine_path` and return them.

    If no path is given, any malformed line raises `BadLineError`.
    """
    bad_lines = lines.selectExpr("file_name", "cell_value AS line", "problem").dropna()
    if quarantine_path is not None:
        return save(bad_lines.hint("rebalance"), quarantine_path)
    if bad_line := bad_lines.first():
        raise BadLineError(
            f"{bad_line.problem} in {bad_line.file_name}: {bad_line.line!r}"
        )
    return bad_lines.filter("false")


def read_column_files(
    spark: SparkSession, input_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read and validate column files, raising on malformed lines if there is no quarantine path."""
    lines = scan_column_files(list_files(spark, input_dir))
    quarantine_bad_lines(lines, quarantine_path)
    return lines


def _read_lines(split: Split, _: dict) -> Iterator[dict[str, pa.Array]]:
    for batch in split.own_lines(returns_break=True):
        yield {"line": slice_lines(batch.content, batch.bounds)}
