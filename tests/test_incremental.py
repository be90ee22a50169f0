"""Test keyed tables and the incremental jobs that update them."""

import pytest
from pyspark.errors import PySparkException

from colsight.operators.cells import BY_NAME
from colsight.operators.lexicon import build_lexicon
from colsight.plans import incremental
from colsight.sinks.keyed_table import KeyedTable
from tests.support import assert_rows, extracts_frame, frame

ROW_SCHEMA = "key string, n int"


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3, buckets=1)
    expected = {}
    for updates in [{"a": 1, None: 1}, {None: 2, "b": 2}, {"b": 3}, {"c": 4}, {}]:
        table.upsert(frame(spark, updates.items(), ROW_SCHEMA))
        expected |= updates
        assert_rows(table.read(), expected.items())
    assert len(table.superseded_folders()) == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(spark, [("a", 1)], ROW_SCHEMA), tag="2024/q1.final")
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "IF(id < 8, 2, raise_error('stop')) AS n"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, tag="second")
    assert table.has("2024/q1.final") and not table.has("second")
    assert_rows(table.read(), [("a", 1)])


def test_delivery_is_merged_exactly_once(spark, tmp_path):
    headers = frame(spark, [("d", ["x"])], "dataset string, column_names array<string>")
    table = KeyedTable(spark, str(tmp_path), incremental.VALUE_KEYS)

    def merge(delivery_id: str, rows: list[list[str]]) -> bool:
        records = frame(
            spark, [("d", row) for row in rows], "dataset string, cells array<string>"
        )
        return incremental.merge_delivery(table, headers, records, delivery_id)

    assert merge("first", [["old"], [""], []])
    assert merge("second", [["new"], ["new"], [None]])
    assert not merge("second", [["new"], ["new"], [None]])
    assert_rows(
        incremental.get_delivery_outcomes(table, "second"),
        [
            ("d", 1, "old", 1, 0, "UNCHANGED"),
            ("d", 1, None, 3, 1, "UPDATED"),
            ("d", 1, "new", 2, 2, "INSERTED"),
        ],
    )


def test_dictionary_change_refreshes_only_affected_columns(spark, lexicon, tmp_path):
    values = extracts_frame(spark, {"boro": [("ASTORIA", 1)], "color": [("RED", 1)]})
    old_terms_df = frame(
        spark, [("NEIGHBORHOOD", "ASTORIA")], "dict_name string, term string"
    )
    table = KeyedTable(spark, str(tmp_path), BY_NAME)
    incremental.store_semantic_profiles(
        table, values, build_lexicon(old_terms_df), "v1"
    )
    before_df = table.read()

    incremental.refresh_semantic_profiles(
        table, values, lexicon, "v2", changed=["CITY"]
    )

    columns = ["column_name", "predicted_labels", "revision"]
    assert_rows(
        before_df.select(columns),
        [("boro", ["NEIGHBORHOOD"], "v1"), ("color", [], "v1")],
    )
    assert_rows(
        table.read().select(columns), [("boro", ["CITY"], "v2"), ("color", [], "v1")]
    )


def test_single_key_update_reads_and_compacts_only_its_bucket(spark, tmp_path):
    rows = [(str(n), n) for n in range(200)]
    initial_table = KeyedTable(spark, str(tmp_path), ["key"], buckets=8)
    initial_table.replace(frame(spark, rows, ROW_SCHEMA), "a")
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=1)
    update_df = frame(spark, [("7", -1)], ROW_SCHEMA)
    initial_files = set(table.read().inputFiles())
    matched_df = table.matching(update_df, ["key"])
    assert (len(initial_files), len(matched_df.inputFiles())) == (8, 1)
    assert_rows(matched_df, [("7", 7)])

    table.upsert(update_df, "b")
    assert len(initial_files & set(table.read().inputFiles())) == 7
    assert table.has("a") and table.has("b")
    assert_rows(table.read(), (dict(rows) | {"7": -1}).items())
