"""Test the CLI end to end, from raw files to documents and reports. All files are synthetic."""

import json
from pathlib import Path

import pytest

from colsight.cli import main
from colsight.streaming.profiles import read_current_file_summaries
from tests.support import assert_rows, data_folder, frame, snapshot, write_tree

pytestmark = pytest.mark.usefixtures("spark")


def read_csv_lines(folder: Path) -> list[str]:
    return [
        line for part in folder.glob("*.csv") for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["profile-file"],
        ["profile-file", "a.tsv", "b.tsv"],
        ["run", "no_such_job", "data"],
        ["run", "route_columns", "data", "--output", "out"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_missing_input_is_reported_without_traceback(tmp_path, capsys):
    assert main(["run", "route_columns", str(tmp_path)]) == 1
    assert "column_values.parquet" in capsys.readouterr().err


def test_profile_file_writes_document_and_refuses_to_overwrite(tmp_path, capsys):
    write_tree(tmp_path, {"fees.tsv": "fee\tnote\n5\t\n7\tlate\n"})
    arguments = ["profile-file", str(tmp_path / "fees.tsv"), "--output", str(tmp_path)]
    assert main(arguments) == 0
    document = json.loads((tmp_path / "fees.tsv.json").read_text())
    assert document["dataset_name"] == "fees.tsv"
    assert [column["number_empty_cells"] for column in document["columns"]] == [0, 1]
    assert main(arguments) == 1
    assert "exists already" in capsys.readouterr().err


def test_profile_folder_parses_each_file_with_its_own_header(tmp_path):
    write_tree(
        tmp_path, {"in/a.tsv": "x\ty\n1\tq\n", "in/b.tsv": "y\tx\nr\t2", "in/c.tsv": ""}
    )
    arguments = ["profile-folder", str(tmp_path / "in"), str(tmp_path / "out")]
    assert main(arguments) == 0
    documents = [
        json.loads(path.read_text()) for path in sorted((tmp_path / "out").iterdir())
    ]
    frequent_values = [
        [
            (column["column_name"], *column["frequent_values"])
            for column in document["columns"]
        ]
        for document in documents
    ]
    assert frequent_values == [[("x", "1"), ("y", "q")], [("y", "r"), ("x", "2")], []]
    assert main(arguments) == 1


def test_profile_columns_and_evaluate_end_to_end(spark, tmp_path, capsys):
    write_tree(
        tmp_path,
        {
            "list.txt": "['d1.City.txt', 'd1.Classification', 'd2.gone.txt']",
            "columns/d1.City.txt": "ALBANY\t6\nQUEENS\t5\nno count\nN/A\t30\n",
            "columns/d1.Classification": "R2-WALK-UP\t1\nR2-LIFT\t2\n",
            "columns/d3.unlisted.txt": "not even read\n",
            "terms/CITY.csv": "queens\nAlbany\n",
            "terms/BOROUGH.csv": 'name,code\n"Queens",Q\n',
            "terms/BUILDING_CLASSIFICATION.csv": "R2,LIFT\nR2,WALK-UP\n",
            "out/D1.CITY.json": "stale",
            "out/D9.KEPT.json": '{"column_name":"KEPT","predictLabel":["COLOR"]}',
            "labels.csv": "d1,city,COLOR,\nd1,City,CITY ,\nd9,kept,CITY,OTHER\n",
        },
    )
    output_dir = tmp_path / "out"
    paths = [str(tmp_path / name) for name in ("list.txt", "columns", "terms", "out")]
    arguments = ["profile-columns", *paths]
    prior_document_state = snapshot(output_dir)["D9.KEPT.json"]

    assert main(arguments) == 1
    assert "NO_TAB in d1.City.txt" in capsys.readouterr().err
    assert (output_dir / "D1.CITY.json").read_text() == "stale"

    assert main([*arguments, "--quarantine"]) == 0
    assert json.loads((output_dir / "D1.CITY.json").read_text()) == {
        "column_name": "CITY",
        "actualTypes": ["CITY"],
        "semantic_types": [
            {"semantic_type": name, "count": count}
            for name, count in [("CITY", 6), ("BOROUGH", 5), ("OTHER", 30)]
        ],
        "predictLabel": ["CITY", "BOROUGH"],
    }
    type_counts = json.loads((output_dir / "D1.CLASSIFICATION.json").read_text())[
        "semantic_types"
    ]
    assert [entry["count"] for entry in type_counts] == [1, 2]
    assert snapshot(output_dir)["D9.KEPT.json"] == prior_document_state
    (quarantine,) = output_dir.glob("_runs/*/quarantine")
    assert_rows(
        spark.read.parquet(str(quarantine)), [("d1.City.txt", "no count", "NO_TAB")]
    )
    assert read_csv_lines(quarantine.parent / "missing_files") == [
        "file_name",
        "d2.gone.txt",
    ]

    report_dir = tmp_path / "report"
    assert (
        main(
            ["evaluate", str(tmp_path / "labels.csv"), str(output_dir), str(report_dir)]
        )
        == 0
    )
    # The document from an earlier run is preserved but excluded from this run's predictions.
    comparison = ["D1.CITY,CITY,,CITY,BOROUGH", "D9.KEPT,CITY,OTHER,,"]
    assert sorted(read_csv_lines(report_dir / "comparison")) == comparison
    header, *scores = read_csv_lines(report_dir / "scores")
    assert header == "semantic_type,correct,actual,predicted,precision,recall"
    assert len(scores) == 23 and "CITY,1,2,1,1.0,0.5" in scores


def test_run_builds_searchable_index(spark, portal, tmp_path, capsys):
    index = str(tmp_path / "index")
    summary = str(tmp_path / "summary")
    assert (
        main(["run", "build_value_index", portal, "--output", index, "--save", summary])
        == 0
    )
    assert spark.read.parquet(summary).filter("token = 'ALBANY'").count() == 1
    for query, should_match in [
        ("Albany, queens", True),
        ("albany nowhere_at_all", False),
    ]:
        assert main(["search", index, query]) == 0
        assert ("_mixed/up" in capsys.readouterr().out) == should_match

    rows = [("COMMON", f"d{n}", 1, n) for n in range(40)]
    postings = frame(
        spark, rows, "token string, dataset string, ordinal int, cells bigint"
    )
    postings.write.parquet(index + "2")
    assert (
        main(["search", index + "2", "common", "--save", str(tmp_path / "hits")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "hits")).count() == 40


def test_watch_stops_after_processing_available_files(spark, tmp_path):
    write_tree(tmp_path, {"in/a.tsv": "x\n1\n"})
    output = str(tmp_path / "out")
    assert read_current_file_summaries(spark, output).isEmpty()
    assert main(["watch", str(tmp_path / "in"), output]) == 0
    assert_rows(
        read_current_file_summaries(spark, output), [("a.tsv", 1, 1, 0, 1, 0, 0, 0)]
    )


def test_resume_runs_without_prior_output_and_is_idempotent(tmp_path, capsys):
    arguments = ["resume", data_folder("sf0.001"), str(tmp_path / "out")]
    assert main(arguments) == main(arguments) == 0
    saved_count = len(list((tmp_path / "out").iterdir()))
    assert saved_count and capsys.readouterr().out.split()[1::4] == [
        str(saved_count),
        "0",
    ]


def test_check_dictionaries_fails_on_misnamed_file(portal, tmp_path, capsys):
    write_tree(tmp_path, {"cities.csv": "name\nAlbany\n", "COLOR.csv": "name\nRed\n"})
    assert main(["check-dictionaries", portal, str(tmp_path)]) == 1
    missing = capsys.readouterr().err.rpartition(" lacks ")[2].strip().split(", ")
    assert len(missing) == 13 and "CITY" in missing and "COLOR" not in missing
