"""Read delimited files with multiline quoted fields in parallel splits.

Spark's CSV reader supports such fields only by reading each file in a single task. Here each split
of a large file is first reduced to one row describing its quote state transition. Those rows
determine each split's initial state, so it can be parsed independently. No text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsight.sources.quoting import Dialect
from colsight.sources.text_files import Split, map_splits, plan_splits, split_bytes
from colsight.storage import Listing

_SPLIT_SUMMARY_SCHEMA = """start bigint, end bigint, open_from_outside boolean, open_from_inside boolean,
    last_quote bigint, has_text boolean"""


def read_first_records(listing: Listing, dialect: Dialect) -> DataFrame:
    """Return the first non-empty `record` per `file_name`, reading only the start of each file."""

    def read_split(split: Split, _: dict) -> Iterator[dict[str, pa.Array]]:
        for records in filter(len, dialect.records(split, False, None)):
            yield {"record": records.take([0])}
            return

    whole_files = listing.frame.selectExpr("file_name", "0L AS start", "size AS end")
    return _cast_records_to_string(
        map_splits(listing, whole_files, read_split, "record binary")
    )


def read_all_records(
    listing: Listing, dialect: Dialect, skip_header: bool
) -> DataFrame:
    """Return every non-empty `record` with its `file_name`, `split` and `number` in the split."""

    def read_split(split: Split, row: dict) -> Iterator[dict[str, pa.Array]]:
        skip_rows = int(skip_header and row["has_header"])
        row_offset = 0
        for records in filter(
            len, dialect.records(split, row["starts_inside"], row["last_quote"])
        ):
            row_numbers = np.arange(row_offset + skip_rows, row_offset + len(records))
            position_cols = {
                "split": np.full(len(row_numbers), split.start),
                "number": row_numbers,
            }
            yield {**position_cols, "record": records[skip_rows:]}
            skip_rows = 0
            row_offset = row_offset + len(records)

    splits = _resolve_split_states(listing, dialect)
    return _cast_records_to_string(
        map_splits(
            listing, splits, read_split, "split bigint, number bigint, record binary"
        )
    )


def _resolve_split_states(listing: Listing, dialect: Dialect) -> DataFrame:
    """Return each split with `starts_inside` and `has_header` flags and its file's `last_quote`.

    Only files with multiple splits need to be scanned.
    """

    def summarize_split(split: Split, _: dict) -> Iterator[dict[str, pa.Array]]:
        summary = {
            "start": split.start,
            "end": split.end,
            **dialect.summarize(split)._asdict(),
        }
        yield {name: pa.array([value]) for name, value in summary.items()}

    splits = plan_splits(listing)
    split_size = split_bytes(listing)
    split_cols = ["file_name", "start", "end"]
    single_split_states = splits.filter(F.col("size") <= split_size).selectExpr(
        *split_cols,
        "false AS starts_inside",
        "true AS has_header",
        "bigint(NULL) AS last_quote",
    )
    if listing.size <= split_size:
        return single_split_states
    summaries = map_splits(
        listing,
        splits.filter(F.col("size") > split_size),
        summarize_split,
        _SPLIT_SUMMARY_SCHEMA,
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A split's initial state is the state at the last reset, inverted once per later toggle.
    toggles = F.expr("count_if(open_from_outside AND NOT open_from_inside)").over(
        preceding_window
    )
    reset_expr = (
        "IF(open_from_outside = open_from_inside, open_from_outside != flipped, NULL)"
    )
    base_state = F.coalesce(
        F.expr(f"last({reset_expr}, true)").over(preceding_window), F.lit(False)
    )
    multi_split_states = summaries.withColumn("flipped", toggles % 2 == 1).select(
        *split_cols,
        (base_state != F.col("flipped")).alias("starts_inside"),
        (F.count_if("has_text").over(preceding_window) == 0).alias("has_header"),
        F.max("last_quote").over(file_window).alias("last_quote"),
    )
    return single_split_states.unionByName(multi_split_states)


def _cast_records_to_string(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.col("record").cast("string"))
