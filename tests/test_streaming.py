"""Test that streaming jobs resume after a stop or crash without losing or duplicating data."""

import os
import time
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest

from colsight.sources.portal import SCHEMAS
from colsight.streaming import labels, profiles
from tests.support import NO_BROADCASTS, assert_rows, frame, settings

JANUARY = datetime(2024, 1, 5, 23, 30)
MARCH = datetime(2024, 3, 1)
RECORDS = [
    [
        (1, "d", ["5", "x"], JANUARY),
        (2, "d", ["2.5"], MARCH),
        (3, "no header", ["1"], MARCH),
    ],
    [(4, "d", ["-3", "5/2019", "surplus"], JANUARY), (5, "d", ["nan", ""], None)],
]


def delete_first_commit(output: Path) -> None:
    """Simulate a crash between writing the first batch and committing it to the checkpoint."""
    for commit_file in (output / "progress" / "commits").iterdir():
        commit_file.unlink()


@pytest.fixture
def feed(spark, tmp_path) -> Callable:
    """Run a query once per batch, simulate a crash after the first, and return the output path."""

    def run(start_query: Callable, schema: str, batches: list[list[tuple]]) -> str:
        source = str(tmp_path / "inbox")
        output = tmp_path / "output"
        for batch_index, rows in enumerate(batches):
            frame(spark, rows, schema).write.parquet(source, mode="append")
            start_query(
                spark.readStream.schema(schema).parquet(source), str(output)
            ).awaitTermination()
            if batch_index == 0:
                delete_first_commit(output)
        return str(output)

    return run


@pytest.fixture(scope="module")
def headers(spark):
    return frame(spark, [("d", ["a", "b"])], SCHEMAS["dataset_headers"])


def test_new_files_are_summarized_exactly_once(spark, tmp_path):
    source = tmp_path / "inbox"
    output = tmp_path / "output"
    source.mkdir()
    batches = [
        {"a.tsv": 'x\ty\n1\t"two\nlines"\n2.5\n', "a[1].tsv": "x\ty\tz"},
        {"empty.tsv": ""},
        {"_b: old.tsv": "x\n5/2019"},
    ]
    for files in batches:
        for name, text in files.items():
            (source / name).write_text(text)
            if "old" in name:
                os.utime(source / name, (0, time.time() - 366 * 86_400))
        profiles.track_files(spark, str(source), str(output)).awaitTermination()
        if "a.tsv" in files:
            delete_first_commit(output)
    assert_rows(
        profiles.read_current_file_summaries(spark, str(output)),
        [
            ("a.tsv", 2, 2, 1, 1, 1, 0, 1),
            ("a[1].tsv", 3, 0, 0, 0, 0, 0, 0),
            ("empty.tsv", 0, 0, 0, 0, 0, 0, 0),
            ("_b: old.tsv", 1, 1, 0, 0, 0, 1, 0),
        ],
    )


def test_running_query_discovers_new_files(spark, tmp_path):
    source = tmp_path / "inbox"
    output = str(tmp_path / "output")
    source.mkdir()
    query = profiles.track_files(spark, str(source), output, every="100 milliseconds")
    try:
        (tmp_path / "download").write_text("x\n1\n")
        (tmp_path / "download").rename(source / ".late.tsv")
        deadline = time.monotonic() + 120
        while (
            profiles.read_current_file_summaries(spark, output).isEmpty()
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert_rows(
        profiles.read_current_file_summaries(spark, output),
        [(".late.tsv", 1, 1, 0, 1, 0, 0, 0)],
    )


def test_column_profile(spark, feed, headers):
    def start_query(records, output):
        return profiles.track_column_profile(headers, records, output)

    output = feed(start_query, SCHEMAS["dataset_rows"], RECORDS)
    expected_date = "2019-05-01 00:00:00"
    assert_rows(
        profiles.read_current_column_profile(spark, output),
        [
            ("d", 1, 0, 2, 2, 0, 0, -3, 5, 2.5, float("nan"), None, None),
            (
                "d",
                2,
                2,
                0,
                0,
                1,
                1,
                None,
                None,
                None,
                None,
                expected_date,
                expected_date,
            ),
        ],
    )


def test_late_rows_update_daily_quality_with_broadcast_disabled(spark, feed, headers):
    def start_query(records, output):
        return profiles.track_daily_quality(headers, records, output)

    with settings(spark, NO_BROADCASTS):
        output = feed(start_query, SCHEMAS["dataset_rows"], RECORDS)
    assert_rows(
        profiles.read_current_daily_quality(spark, output),
        [
            ("d", date(2024, 1, 5), 2, 1, 0),
            ("d", date(2024, 3, 1), 1, 1, 1),
            ("d", None, 1, 0, 1),
        ],
    )


def test_top_k_values_are_ranked_by_total_count_across_batches(spark, feed):
    def start_query(stream_df, output):
        return profiles.track_frequent_values(stream_df, output, k=2)

    batches = [[*"aaabbbss"], [*"cccdddss", None], [*"eeess", "", "", None]]
    output = feed(
        start_query, "v string", [[(value,) for value in batch] for batch in batches]
    )
    actual = profiles.read_current_frequent_values(spark, output)
    assert_rows(actual, [("v", 1, "s", 6, 7), ("v", 2, None, 4, 7)])


def test_label_is_retracted_when_its_share_drops_to_threshold(spark, feed, lexicon):
    def start_query(values, output):
        return labels.track_semantic_labels(values, lexicon, output)

    output = feed(
        start_query,
        SCHEMAS["column_values"],
        [
            [
                ("d", "city", "ALBANY", 3),
                ("d", "city", None, 50),
                ("d", "zip", "10001", 1),
            ],
            [("d", "city", "QUEENS", 6), ("d", "city", "ALBANY", 1)],
        ],
    )
    assert_rows(
        labels.read_current_semantic_labels(spark, output),
        [
            ("d", "city", "CITY", 4, False),
            ("d", "city", "BOROUGH", 6, True),
            ("d", "city", "OTHER", 50, False),
            ("d", "zip", "ZIP_CODE", 1, True),
        ],
    )


def test_hand_labels_keep_highest_line_number_regardless_of_arrival_order(spark, feed):
    schema = "dataset string, column_name string, predicted_labels array<string>"
    predicted = frame(
        spark, [("D", "A", ["CITY", "BOROUGH"]), ("D", "B", ["COLOR"])], schema
    )

    def start_query(hand_labels, output):
        return labels.track_hand_labels(hand_labels, predicted, output)

    output = feed(
        start_query,
        SCHEMAS["hand_labels"],
        [
            [
                (9, "d", "a", "CITY ", None),
                (2, "d", "b", "COLOR", None),
                (3, None, "a", "CITY", None),
            ],
            [
                (4, "D", "A", "COLOR", None),
                (5, "d", "b", "CITY", ""),
                (6, "d", "c", "OTHER", None),
            ],
        ],
    )
    assert_rows(
        labels.read_current_hand_labels(spark, output),
        [
            ("D", "A", 9, ["CITY"], "OVERLAP"),
            ("D", "B", 5, ["CITY"], "DISAGREE"),
            ("D", "C", 6, ["OTHER"], "AGREE"),
        ],
    )
