"""Test writing JSON profile documents and resuming an interrupted run."""

import json

import pytest

from colsight.operators.semantic import build_semantic_profiles
from colsight.plans.evaluation import saved_predictions
from colsight.plans.profiling import resume_profiles, save_profiles
from colsight.sinks.documents import save_semantic_profiles
from colsight.sources.portal import SCHEMAS
from colsight.storage import encode_name_part, write_files
from tests.support import (
    assert_rows,
    extracts_frame,
    frame,
    collect_rows,
    snapshot,
    values_frame,
)


@pytest.fixture(scope="module")
def collection(spark):
    headers = [
        ("mixed", ["v", None]),
        ("bare", []),
        ("../odd é", ["x"]),
        ("zoo", ["y"]),
    ]
    records = [
        ("mixed", [value]) for value in ("1", "3", "3.5", "5/2019", "ab", "ab", None)
    ]
    return (
        frame(spark, headers, "dataset string, column_names array<string>"),
        frame(
            spark, [*records, ("zoo", ["nan"])], "dataset string, cells array<string>"
        ),
    )


@pytest.fixture(scope="module")
def saved(collection, tmp_path_factory):
    folder = tmp_path_factory.mktemp("profiles")
    save_profiles(*collection, str(folder))
    return folder


def test_document_layout(saved):
    def make_numeric_stats(name, count, max_value, min_value, mean, stddev):
        stats = {
            "max_value": max_value,
            "min_value": min_value,
            "mean": mean,
            "stddev": stddev,
        }
        return {"type": name, "count": count, **stats}

    def make_column_profile(name, non_empty, empty, distinct, frequent, data_types):
        return {
            "column_name": name,
            "number_non_empty_cells": non_empty,
            "number_empty_cells": empty,
            "number_distinct_values": distinct,
            "frequent_values": frequent,
            "data_types": data_types,
        }

    timestamp = "2019-05-01 00:00:00"
    text_stats = {
        "shortest_values": ["ab"],
        "longest_values": ["ab"],
        "average_length": 2.0,
    }
    types = [
        make_numeric_stats("INTEGER (LONG)", 2, 3, 1, 2.0, 1.0),
        make_numeric_stats("REAL", 1, 3.5, 3.5, 3.5, 0.0),
        {
            "type": "DATE/TIME",
            "count": 1,
            "max_value": timestamp,
            "min_value": timestamp,
        },
        {"type": "TEXT", "count": 1, **text_stats},
    ]
    columns = [
        make_column_profile("v", 6, 1, 6, ["ab", None, "1", "3", "3.5"], types),
        make_column_profile(None, 0, 7, 1, [None], []),
    ]
    expected = json.dumps(
        {"dataset_name": "mixed", "columns": columns}, separators=(",", ":")
    )
    assert (saved / "mixed.json").read_text() == expected


def test_writes_one_document_per_dataset_inside_output_dir(saved):
    names = [json.loads(path.read_bytes())["dataset_name"] for path in saved.iterdir()]
    assert sorted(names) == ["../odd é", "bare", "mixed", "zoo"]


def test_existing_documents_are_never_overwritten(collection, saved):
    before = snapshot(saved)
    with pytest.raises(FileExistsError):
        save_profiles(*collection, str(saved))
    assert snapshot(saved) == before


def test_resume_writes_only_missing_or_corrupt_documents(collection, saved, tmp_path):
    expected = {path.name: path.read_bytes() for path in saved.iterdir()}
    # Simulate a crash: one document is truncated by a byte and another is missing.
    for name, content in expected.items():
        if name != "zoo.json":
            (tmp_path / name).write_bytes(
                content[:-1] if name == "mixed.json" else content
            )
    intact = {
        name: state
        for name, state in snapshot(tmp_path).items()
        if name != "mixed.json"
    }

    assert sorted(collect_rows(resume_profiles(*collection, str(tmp_path)))) == [
        ("mixed",),
        ("zoo",),
    ]
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == expected
    after = snapshot(tmp_path)
    assert intact.items() <= after.items()

    assert resume_profiles(*collection, str(tmp_path)).isEmpty()
    assert snapshot(tmp_path) == after


def test_write_files_is_idempotent_and_rejects_conflicting_content(spark, tmp_path):
    def write(text: str) -> int:
        files = frame(spark, [("a.json", text)], "file_name string, file_text string")
        return write_files(files, str(tmp_path / "with space"))

    assert write("{}") == write("{}") == 1
    with pytest.raises(FileExistsError):
        write("[]")
    assert (tmp_path / "with space" / "a.json").read_text() == "{}"


def test_encoded_file_names_are_unique_safe_and_not_hidden(spark):
    texts = [
        "",
        "~",
        ".",
        "..",
        "_a",
        "~_a",
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "*",
        "é" * 99,
        "é" * 98,
    ]
    names = set(
        collect_rows(values_frame(spark, texts).select(encode_name_part("cell_value")))
    )
    assert len(names) == len(texts)
    for (name,) in names:
        assert name[0] not in "._" and len(name) <= 120 and not set(name) & set("/*")


def test_semantic_documents_round_trip_special_dataset_and_column_names(
    spark, lexicon, tmp_path
):
    keys = [
        ("a", "b.color"),
        *((dataset, "color") for dataset in ("a.b", "_é/ ", "", "é" * 99)),
    ]
    values = frame(spark, [(*key, "RED", 1) for key in keys], SCHEMAS["column_values"])
    save_semantic_profiles(build_semantic_profiles(values, lexicon), str(tmp_path))
    assert len(list(tmp_path.glob("*.json"))) == len(keys)
    expected = [(*map(str.upper, key), ["COLOR"], [1], ["COLOR"]) for key in keys]
    assert_rows(saved_predictions(spark, str(tmp_path)), expected)


def test_saved_predictions_merge_case_variants_and_omit_dropped_columns(
    spark, lexicon, tmp_path
):
    variants = {"city": [("ALBANY", 1), ("?", 5)], "CITY": [("QUEENS", 9), ("?", 1)]}
    for columns in (variants | {"color": [("RED", 1)]}, variants):
        profiles = build_semantic_profiles(extracts_frame(spark, columns), lexicon)
        save_semantic_profiles(profiles, str(tmp_path))
    merged_row = ("D", "CITY", ["CITY", "BOROUGH", "OTHER"], [1, 9, 6], ["BOROUGH"])
    assert_rows(saved_predictions(spark, str(tmp_path)), [merged_row])
