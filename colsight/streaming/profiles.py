"""Incrementally update generic profiles as files and rows arrive.

Late rows are always counted, so there are no watermarks. State grows with the number of columns,
days or distinct values tracked, never with the row count. Each `track_*` function starts a
streaming query, and the corresponding `read_current_*` function reads its result at any time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colsight.operators.cells import (
    BY_POSITION,
    explode_collection_cells,
    unpivot_table,
    join_headers,
)
from colsight.operators.inference import (
    CELL_CLASSES,
    build_class_count_aggs,
    convert_values,
    infer_types,
)
from colsight.operators.profile import PROFILE_STATS, TOP_VALUES, frequent_values
from colsight.sources.tsv import parse_files
from colsight.streaming.inbox import Inbox
from colsight.streaming.runner import ResultTableSpec, start_upsert_stream, start
from colsight.workspace import checkpoint, materialize_with_stats

_CELL_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in CELL_CLASSES)
_FILES_SPEC = ResultTableSpec(
    f"file_name string, column_count int, row_count bigint, {_CELL_COUNTS_SCHEMA}",
    ["file_name"],
)
_COLUMN_PROFILE_SPEC = ResultTableSpec(
    f"""dataset string, ordinal int, {_CELL_COUNTS_SCHEMA}, integer_min decimal(38), integer_max decimal(38),
        real_min double, real_max double, date_min string, date_max string""",
    BY_POSITION,
)
_DAILY_QUALITY_SPEC = ResultTableSpec(
    "dataset string, published_on date, row_count bigint, ragged_rows bigint, empty_cells bigint",
    ["dataset", "published_on"],
)
_FREQUENT_VALUES_SPEC = ResultTableSpec(
    "column_name string, rank int, cell_value string, freq bigint, distinct_values bigint",
    ["column_name", "rank"],
)
_RANGE_COLUMNS = [
    f"{data_type}_{stat}"
    for data_type in ("integer", "real", "date")
    for stat in ("min", "max")
]


def track_files(
    spark: SparkSession,
    folder: str,
    output_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Summarise each TSV file that arrives in `folder`, exactly once.

    Files must arrive atomically, for example by being moved in after downloading. They are
    processed regardless of name or modification time.
    """
    table = _FILES_SPEC.table(spark, output_path)
    inbox = Inbox(
        spark,
        folder,
        f"{output_path}/arrivals",
        files_per_batch,
        keeps_watching=bool(every),
    )

    def upsert_summaries(notifications: DataFrame, tag: str) -> None:
        new_files = inbox.take(notifications)
        if new_files.count:
            summaries = _summarize_files(*parse_files(new_files))
            file_names = new_files.frame.select("file_name")
            table.upsert(file_names.join(summaries, "file_name", "left").fillna(0), tag)

    return start(inbox.notices(), upsert_summaries, table, output_path, every)


def read_current_file_summaries(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each file's column count, row count and cell counts by class."""
    return _FILES_SPEC.read(spark, output_path)


def track_column_profile(
    headers: DataFrame, records: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Profile the columns of a stream of records."""
    typed_cells = convert_values(explode_collection_cells(headers, records))
    range_aggs = [F.expr(f"{PROFILE_STATS[name]} AS {name}") for name in _RANGE_COLUMNS]
    profile = typed_cells.groupBy(*BY_POSITION).agg(
        *build_class_count_aggs(), *range_aggs
    )
    return start_upsert_stream(profile, _COLUMN_PROFILE_SPEC, output_path, every)


def read_current_column_profile(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each column's cell counts by class and the min/max of its integers, reals and dates."""
    return _COLUMN_PROFILE_SPEC.read(spark, output_path)


def track_daily_quality(
    headers: DataFrame, records: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Track data quality by publication date. Late records update the date they were published."""
    column_count = "size(column_names)"
    non_empty_count = (
        f"size(filter(slice(cells, 1, {column_count}), cell -> cell != ''))"
    )
    dated = join_headers(records, headers).withColumn(
        "published_on", F.expr("date(published_at)")
    )
    daily_metrics = dated.groupBy(*_DAILY_QUALITY_SPEC.keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if(size(cells) != {column_count}) AS ragged_rows"),
        F.expr(f"sum({column_count} - {non_empty_count}) AS empty_cells"),
    )
    return start_upsert_stream(daily_metrics, _DAILY_QUALITY_SPEC, output_path, every)


def read_current_daily_quality(spark: SparkSession, output_path: str) -> DataFrame:
    """Read row, ragged row and empty cell counts per dataset and date (null for undated rows)."""
    return _DAILY_QUALITY_SPEC.read(spark, output_path)


def track_frequent_values(
    df: DataFrame, output_path: str, every: str | None = None, k: int = TOP_VALUES
) -> StreamingQuery:
    """Track exact distinct counts and the `k` most frequent values of each column in a stream.

    Counts only increase, so the new top `k` must come from the previous top `k` and the values in
    the micro-batch. A batch therefore never needs to scan the rest of the state.
    """
    table = _FREQUENT_VALUES_SPEC.table(df.sparkSession, output_path)

    def update_top_values(updates: DataFrame, tag: str) -> None:
        candidates = checkpoint(updates)
        if table.exists():
            top_values = table.read().selectExpr(
                "*", "IF(rank = 1, distinct_values, 0) AS new_values"
            )
            candidates = candidates.unionByName(top_values.select(*candidates.columns))
        table.replace(_rank_top_values(candidates, k), tag)

    # In a stream, current_timestamp() is fixed per micro-batch and preserved across replays.
    cells = unpivot_table(df).withColumn("batch_time", F.current_timestamp())
    counts = cells.groupBy("column_name", "cell_value").agg(
        F.expr("count(*) AS freq"),
        F.expr("bigint(min(batch_time) = max(batch_time)) AS new_values"),
    )
    return start(counts, update_top_values, table, output_path, every)


def read_current_frequent_values(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each column's most frequent values by `rank`, along with its distinct count."""
    return _FREQUENT_VALUES_SPEC.read(spark, output_path)


def _summarize_files(headers: DataFrame, records: DataFrame) -> DataFrame:
    materialized = materialize_with_stats(headers)
    counts = (
        infer_types(explode_collection_cells(materialized, records))
        .groupBy("dataset")
        .agg(F.expr("count_if(ordinal = 1) AS row_count"), *build_class_count_aggs())
    )
    return materialized.frame.join(counts, "dataset", "left").selectExpr(
        "dataset AS file_name",
        "size(column_names) AS column_count",
        "row_count",
        *CELL_CLASSES,
    )


def _rank_top_values(candidates: DataFrame, k: int) -> DataFrame:
    """Rank the top `k` values per column. Up to `k` may appear twice, with an old and new count."""
    distinct_counts = candidates.groupBy("column_name").agg(
        F.expr("sum(new_values) AS distinct_values")
    )
    top_candidates = frequent_values(candidates, ["column_name"], 2 * k)
    deduplicated = top_candidates.groupBy("column_name", "cell_value").agg(
        F.expr("max(freq) AS freq")
    )
    top_values = frequent_values(deduplicated, ["column_name"], k).join(
        distinct_counts, "column_name"
    )
    return top_values.select(
        *_FREQUENT_VALUES_SPEC.keys, "cell_value", "freq", "distinct_values"
    )
