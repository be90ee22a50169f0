"""Test jobs on small synthetic tables against hand-computed results on both sides of each threshold."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colsight.plans.registry import JOBS
from colsight.sources.portal import SCHEMAS
from colsight.sources.sheets import read_terms
from tests.cases import TERMS
from tests.support import assert_rows, run_selected_concurrently

PHONE = "292-555-0101"
OCTOBER = datetime(2024, 10, 1)


def build_dataset_tables(**datasets: dict[str, list]) -> dict[str, list]:
    """Build the header and row tables from each dataset's equal-length columns."""
    rows = [
        (name, [None if cell is None else str(cell) for cell in cells], None)
        for name, columns in datasets.items()
        for cells in zip(*columns.values())
    ]
    return records({name: list(columns) for name, columns in datasets.items()}, rows)


def records(headers: dict[str, list], rows: list[tuple]) -> dict[str, list]:
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    return {"dataset_headers": list(headers.items()), "dataset_rows": indexed_rows}


def build_extract_tables(
    columns: dict[str, dict], labels: dict[str, tuple] | None = None
) -> dict[str, list]:
    """Build the value count and hand label tables from columns keyed by `dataset.column`."""
    value_rows = [
        (*key.split("."), *value_count)
        for key in columns
        for value_count in columns[key].items()
    ]
    label_rows = [
        (n, *key.split("."), *column_labels)
        for n, (key, column_labels) in enumerate((labels or {}).items())
    ]
    return {"column_values": value_rows, "hand_labels": label_rows}


def words(prefix: str, count: int) -> dict[str, int]:
    return {f"{prefix}{n}": 1 for n in range(count)}


def sweep_row(basis: str, threshold_pct: int, city_pct: int, borough_pct: int) -> tuple:
    correct_count = int(threshold_pct < borough_pct)
    predicted_count = correct_count + (threshold_pct < city_pct)
    metrics = (
        correct_count / max(predicted_count, 1),
        float(correct_count),
        correct_count / 23,
        correct_count / 23,
    )
    return basis, threshold_pct, correct_count, 1, predicted_count, *metrics


WORKED_EXAMPLES = {
    "values_by_semantic_type": (
        build_extract_tables(
            {
                "a.city": {"ASTORIA": 2, "?": 9},
                "a.old city": {"ASTORIA": 3, " ASTORIA": 1},
                "b.city": {"ASTORIA": 4},
                "b.notes": {"ASTORIA": 50},
            }
        ),
        [("CITY", "ASTORIA", 9, 3, 2), ("CITY", " ASTORIA", 1, 1, 1)],
    ),
    "label_confusion": (
        build_extract_tables(
            {
                "a.city": {"ALBANY": 1, "QUEENS": 1},
                "b.city": {"QUEENS": 1},
                "c.x": {"1": 1},
            },
            {"A.City": ("CITY",), "b.city": ("CITY",), "c.x": ("OTHER",)},
        ),
        [("CITY", "CITY", 1, 0), ("CITY", "BOROUGH", 2, 1), ("OTHER", "NONE", 1, 1)],
    ),
    "label_threshold_sweep": (
        build_extract_tables(
            {"a.city": {"ALBANY": 3, "QUEENS": 2, None: 5}}, {"a.city": ("BOROUGH",)}
        ),
        [
            sweep_row(basis, threshold_pct, *label_pcts)
            for basis, label_pcts in {"MATCHED": (60, 40), "ALL": (30, 20)}.items()
            for threshold_pct in range(0, 100, 10)
        ],
    ),
    "dataset_quality_report": (
        records(
            {"a": ["x", "y", "z"], "bare": ["x"]},
            [
                ("a", cells)
                for cells in (["1", "", "k"], ["1", None, "k"], ["2"], ["3", "", *"k4"])
            ]
            + [("lost", ["1"])],
        ),
        [
            ("a", True, 4, 1, 1, 1, 1, 1),
            ("bare", True, 0, 0, 0, 0, 1, 0),
            ("lost", False, 1, 0, None, None, None, None),
        ],
    ),
    "type_violations": (
        build_dataset_tables(
            a={
                "at 90": [1] * 89 + [2.5] + ["x"] * 9 + [10001, None],
                "at 89": [1] * 89 + ["x"] * 11 + [None],
            }
        ),
        [
            ("a", 1, "at 90", "x", "NUMBER", "TEXT", 9),
            ("a", 1, "at 90", "10001", "NUMBER", "DATE/TIME", 1),
        ],
    ),
    # A single value that differs from n equal values has an absolute z-score of sqrt(n).
    "numeric_outliers": (
        build_dataset_tables(
            a={"z is 3": [0] * 9 + [10, 0.5], "just over": [0] * 10 + [-7]}
        ),
        [("a", 2, "just over", "-7", "INTEGER", -(10**0.5), 1)],
    ),
    "disguised_missing_values": (
        build_dataset_tables(
            a={"x": [" n/a ", "-", "", "NAB", "0"], "clean": ["NONE!", None, 1, 2, 3]}
        ),
        [("a", 1, "x", 1, 2, 2, " n/a ")],
    ),
    "value_shapes": (
        build_extract_tables(
            {"a.x": {"Elm St. 42": 2, "Éa  Rd. 10": 2, "7": 1, "": 9, None: 9}}
        ),
        [("a", "x", "A A. 99", 4, 2, "Elm St. 42"), ("a", "x", "9", 1, 1, "7")],
    ),
    "monthly_profile_drift": (
        records(
            {"a": ["x"]},
            [
                ("a", ["1"], datetime(2024, 1, 31, 23, 59)),
                *(
                    ("a", cells, datetime(2024, 3, 1))
                    for cells in (["2"], [], ["x"], ["2.5"])
                ),
                ("a", ["undated"], None),
            ],
        ),
        [
            ("a", 1, date(2024, 1, 1), 1, None, None),
            ("a", 1, date(2024, 3, 1), 4, date(2024, 1, 1), 0.75),
        ],
    ),
    "dictionary_gaps": (
        build_extract_tables(
            {
                "a.color": {"RED": 1, "TEAL": 1, "MAUVE": 9, "": 99},
                "b.color": {"RED": 1, "TEAL": 1, **{f"X{n:02}": 1 for n in range(49)}},
                "c.color": {"NO LABEL": 99},
            }
        ),
        [("COLOR", 1, "TEAL", 2, 2), ("COLOR", 2, "MAUVE", 1, 9)]
        + [("COLOR", n + 3, f"X{n:02}", 1, 1) for n in range(48)],
    ),
    "detector_overlap": (
        build_extract_tables(
            {"a.x": {"5TH AVE": 2, "ELM AVE": 1}, "b.y": {"5TH AVE": 3}}
        ),
        [
            ("ADDRESS", "ADDRESS", 1, 5, "5TH AVE"),
            ("ADDRESS", "STREET_NAME", 1, 5, "5TH AVE"),
            ("STREET_NAME", "STREET_NAME", 2, 6, "5TH AVE"),
        ],
    ),
    "build_column_catalog": (
        build_dataset_tables(
            a={
                "city": ["albany"] * 3 + ["Queens"] * 2,
                "tie": [1.5, 1.5, "x", "y", ""],
            },
            b={"color": []},
        ),
        [
            ("a", 1, "city", 5, 0, 2, "TEXT", 5, ["CITY"]),
            ("a", 2, "tie", 4, 1, 4, "REAL", 0, []),
            ("b", 1, "color", 0, 0, 0, None, 0, []),
        ],
    ),
    "label_by_content": (
        build_extract_tables(
            {
                "a.at 40": {PHONE: 40, "?": 60},
                "a.at 41": {PHONE: 41, "?": 59, "": 900},
                "a.fax": {PHONE: 1},
            }
        ),
        [
            ("a", "at 41", "PHONE_NUMBER", 41, 100, False),
            ("a", "fax", "PHONE_NUMBER", 1, 1, True),
        ],
    ),
    # Three of 1,500 datasets exactly meet the 0.2% support threshold; two fall below it.
    "label_combinations": (
        build_extract_tables(
            {
                **{f"d{n}.color": {"RED": 1} for n in range(1500)},
                **{f"d{n}.fax": {PHONE: 1} for n in range(3)},
                **{f"d{n}.zip": {"10001": 1} for n in range(2)},
            }
        ),
        [("COLOR,PHONE_NUMBER", 2, 3, 0.002)],
    ),
    "candidate_keys": (
        build_dataset_tables(
            a={
                "id": range(20),
                "row": [n // 4 for n in range(20)],
                "seat": [n % 4 for n in range(20)],
                "one empty": [*range(19), ""],
            },
            nineteen={"id": range(19)},
            screened={
                "row": [n // 40 for n in range(1600)],
                "same row": [n // 40 for n in range(1600)],
                "seat": [n % 40 for n in range(1600)],
            },
        ),
        [("a", "1", 1, 20), ("a", "2,3", 2, 20)]
        + [("screened", key, 2, 1600) for key in ("1,3", "2,3")],
    ),
    "functional_dependencies": (
        build_dataset_tables(
            one_percent={"x": [0, 1, 2, 3] * 25, "y": [1, 1] + [0, 1] * 49},
            over_one={"x": [0, 1, 2] * 33, "y": [1, 1, 1] + [0, 1, 1] * 32},
            twenty={"x": [*range(10)] * 2, "y": ([0] + [1] * 9) * 2},
            nineteen={"x": [0, 1, 2] * 6 + [0], "y": [0, 1, 1] * 6 + [0]},
            too_varied={
                "x": [*range(11), *range(9)],
                "y": [0, 1] * 5 + [0] + [0, 1] * 4 + [0],
            },
            too_constant={"x": [0] * 9 + [1] * 45 + [2] * 46, "y": [0] * 9 + [1] * 91},
        ),
        [("one_percent", 1, 2, 100, 4, 2, 1), ("twenty", 1, 2, 20, 10, 2, 0)],
    ),
    "dependency_violations": (
        build_dataset_tables(a={"x": [0, 1, 2, 3] * 25, "y": [1, 1] + [0, 1] * 49}),
        [("a", 1, 2, 0, "0", "1", "0", 24)],
    ),
    "joinable_columns": (
        build_extract_tables(
            {
                "a.twenty": words("v", 20),
                "a.same dataset": words("v", 20) | words("a", 9),
                "b.has 90": words("v", 18) | words("b", 10),
                "c.nineteen": words("v", 17) | words("c", 2),
                "d.hundred": words("w", 100),
                "e.has 89": words("w", 89) | words("e", 11),
                "f.nineteen": words("w", 19),
            }
        ),
        [("a", "twenty", "b", "has 90", 18, 0.9, 0.6)],
    ),
    "unionable_datasets": (
        {
            "dataset_headers": [
                ("four", [*"abcd"]),
                ("five", ["A!", "b", "B", " c", "d", "e", "?", None]),
                ("fifteen", [*words("n", 15)]),
                ("nineteen", [*words("n", 19)]),
                ("two", [*"xy"]),
                ("two again", [*"xy"]),
                ("three", [*"pqr"]),
                ("three again", [*"rqp"]),
            ]
        },
        [("five", "four", 4, 0.8), ("three", "three again", 3, 1.0)],
    ),
    "numeric_histograms": (
        build_dataset_tables(a={"x": [0, 9.9, 10, 100, 100, "nan"], "same": [7] * 6}),
        [
            ("a", 1, 1, 2, 0.0, 9.9),
            ("a", 1, 2, 1, 10.0, 10.0),
            ("a", 1, 10, 2, 100.0, 100.0),
            ("a", 2, 1, 6, 7.0, 7.0),
        ],
    ),
    "column_date_formats": (
        build_dataset_tables(
            a={"x": ["2019-1-5", "2020-02-29", "2019-1-5", "3/4/2018", "2019-02-29"]}
        ),
        [
            ("a", 1, "x", "%Y-%m-%d", 3, "2019-01-05", "2020-02-29", 0.75),
            ("a", 1, "x", "%m/%d/%Y", 1, "2018-03-04", "2018-03-04", 0.25),
        ],
    ),
    "misplaced_values": (
        build_extract_tables(
            {
                "a.school": {
                    "ELM SCHOOL": 9,
                    "P.S. 41": 1,
                    PHONE: 2,
                    "ABDUL": 1,
                    "WATER BOARD": 1,
                },
                "a.dba": {"ELM LLC": 9, "VRIRMU,CORP.": 1, "LEWIS X": 1},
                "a.last name": {"SMITH": 9},
                "a.agency": {"DOT": 9},
                "a.phone": {PHONE: 9},
                "b.school": {"ELM SCHOOL": 9, PHONE: 1},
            }
        ),
        [
            ("a", "school", PHONE, "PHONE_NUMBER", "phone", 2),
            ("a", "school", "WATER BOARD", "CITY_AGENCY", "agency", 1),
        ],
    ),
    "coordinate_extents": (
        build_extract_tables(
            {
                "a.x": {"(90, -180)": 2, "(-1.5,2)": 1, "(90.1, 5)": 7},
                "a.y": {"1, 2": 1},
            }
        ),
        [("a", "x", 3, 2, -1.5, 90.0, -180.0, 2.0)],
    ),
    "build_starter_dictionaries": (
        build_extract_tables(
            {
                **{f"d{n}.first": {" ann": 1, "BO": 1, "N/A": 1} for n in range(2)},
                **{f"d{n}.x": {"ANN": 1, **({"BO": 1} if n else {})} for n in range(3)},
                "d0.town": {"ELM": 1},
                "d0.city": {"ELM": 1},
            },
            {
                **{f"d{n}.first": ("PERSON_NAME",) for n in range(2)},
                **{f"d{n}.x": ("OTHER",) for n in range(3)},
                "d0.town": ("CITY",),
                "d0.city": ("CITY",),
            },
        ),
        [
            ("FIRST_NAME", "ANN", 2, 2, 5, False),
            ("FIRST_NAME", "BO", 2, 2, 4, True),
            ("CITY", "ELM", 2, 1, 2, False),
        ],
    ),
    "search_datasets": (
        build_dataset_tables(
            a={"x": ["bay bay", "ridge"], "y": ["Ridge-Bay", "x"]},
            b={"x": ["bay", "bay"], "y": ["bay ridge", "ridge bay"]},
            c={"x": ["bay"], "y": ["ridge"]},
        ),
        [("BAY RIDGE", "b", 1, 2, 2, 1), ("BAY RIDGE", "a", 2, 1, 1, 2)],
    ),
    # The schemas of e1 and e3 differ too much to match directly, but are linked transitively via e2.
    "stack_dataset_editions": (
        records(
            {"e1": [*"dcba"], "e2": [*"abcde"], "e3": [*"A?abcdef"], "alone": [*"xyz"]},
            [
                ("e1", [*"43219"]),
                ("e3", [*"1xx234", ""]),
                ("e3", ["1"]),
                ("alone", ["1"]),
            ],
        ),
        [
            ("e1", "e1", 0, [*"1234", None, None], 0),
            ("e1", "e3", 1, [*"1234", None, None], 0),
            ("e1", "e3", 2, ["1", *[None] * 5], 2),
        ],
    ),
    "validate_delivery": (
        records(
            {"a": ["id", "kind", "nineteen"]},
            [
                *(("a", [str(n), "xy"[n % 2], "z" * n], None) for n in range(20)),
                *(("a", cells, OCTOBER) for cells in (["20", "x"], ["20", "7"], ["3"])),
                ("no header", ["1"], OCTOBER),
            ],
        ),
        [
            ("a", 1, "TYPE", 3, 0, None),
            ("a", 1, "FILLED", 3, 0, None),
            ("a", 1, "UNIQUE", 3, 2, 21),
            ("a", 2, "TYPE", 3, 1, 21),
            ("a", 2, "FILLED", 3, 1, 22),
            ("a", 2, "KNOWN", 3, 1, 21),
        ],
    ),
}


def write_tables(tmp_path_factory, job_name: str) -> str:
    input_dir = tmp_path_factory.mktemp(job_name)
    tables = {"dictionary_terms": TERMS, **WORKED_EXAMPLES[job_name][0]}
    for table_name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_dir / f"{table_name}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dirs = {
        job_name: write_tables(tmp_path_factory, job_name)
        for job_name in WORKED_EXAMPLES
    }
    return run_selected_concurrently(
        request, "worked", lambda job_name: JOBS[job_name](spark, input_dirs[job_name])
    )


@pytest.mark.parametrize("worked", WORKED_EXAMPLES)
def test_job_returns_expected_rows(results, worked):
    assert_rows(results[worked].result(), WORKED_EXAMPLES[worked][1])


def test_delivered_rows_are_either_accepted_or_quarantined(
    spark, tmp_path_factory, tmp_path
):
    input_dir = write_tables(tmp_path_factory, "validate_delivery")
    JOBS["validate_delivery"](spark, input_dir, str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/accepted").select("row_id", "cells"),
        [
            (20, ["20", "x"]),
            (23, ["1"]),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("row_id", "failures.rule"),
        [
            (21, ["UNIQUE", "KNOWN", "TYPE"]),
            (22, ["UNIQUE", "FILLED"]),
        ],
    )


def test_stacking_reports_columns_and_skipped_positions(
    spark, tmp_path_factory, tmp_path
):
    input_dir = write_tables(tmp_path_factory, "stack_dataset_editions")
    JOBS["stack_dataset_editions"](spark, input_dir, str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/columns"), [("e1", [*"ABCDEF"])])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/skipped"),
        [
            ("e1", "e3", 2, "?", "EMPTY"),
            ("e1", "e3", 3, "a", "REPEATED"),
        ],
    )


def test_starter_dictionaries_are_loadable_and_empty_ones_are_logged(
    spark, tmp_path_factory, caplog
):
    input_dir = write_tables(tmp_path_factory, "build_starter_dictionaries")
    JOBS["build_starter_dictionaries"](spark, input_dir, f"{input_dir}/lists")
    assert_rows(read_terms(spark, f"{input_dir}/lists"), [("FIRST_NAME", "BO", 1)])
    assert "LAST_NAME" in caplog.text and "FIRST_NAME" not in caplog.text
