"""Tests for reading column files, manifests and CSV sheets. All data and corruption is synthetic."""

import csv
import gzip
import random

import pytest
from pyarrow import fs

from colsight.operators.dictionaries import clean_terms
from colsight.operators.evaluation import clean_labels
from colsight.plans import folders
from colsight.sinks.reports import write_term_lists
from colsight.sources import sheets
from colsight.sources.column_files import BadLineError, read_column_files
from colsight.sources.manifests import select_latest_files, read_manifests, reconcile
from colsight.sources.text_files import Split
from colsight.storage import list_files
from tests.support import assert_rows, frame, settings, write_tree


def test_bad_lines_raise_by_default_and_can_be_quarantined(spark, tmp_path):
    text = f'"a\t +3 \textra\r\n\t-1\r\rno tab\nb\t1.0\nc\t{2**63}\n'
    write_tree(
        tmp_path, {"in/d.Col.v2.txt": text, "in/nodot": "x\t1", "in/d.empty": ""}
    )
    input_dir = str(tmp_path / "in")
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(BadLineError):
        read_column_files(spark, input_dir)

    lines = read_column_files(spark, input_dir, quarantine_dir)

    valid_rows = [('"a', 3, None), ("", -1, None)]
    errors = {
        "": "NO_TAB",
        "no tab": "NO_TAB",
        "b\t1.0": "BAD_COUNT",
        f"c\t{2**63}": "BAD_COUNT",
    }
    rows = valid_rows + [(line, None, error) for line, error in errors.items()]
    bad_name_row = ("nodot", "NODOT", None, "x\t1", None, "BAD_NAME")
    assert_rows(
        lines, [bad_name_row, *(("d.Col.v2.txt", "D", "COL", *row) for row in rows)]
    )
    assert spark.read.parquet(quarantine_dir).count() == 5


def test_reads_files_with_unusual_names_or_misleading_extensions(spark, tmp_path):
    names = ["_d.ZIP.txt", ".ZIP", "d.TIME: START.txt", "d.plain.txt.gz", "it's 5+5%.x"]
    write_tree(tmp_path, dict.fromkeys([*names, "_SUCCESS", ".d.x.crc"], "\ufeffa\t1"))
    (tmp_path / "d.packed.txt").write_bytes(gzip.compress("\ufeffa\t1".encode()))
    lines = read_column_files(spark, str(tmp_path)).select("file_name", "cell_value")
    assert_rows(lines, [(name, "\ufeffa") for name in [*names, "d.packed.txt"]])


def read_text_by_splits(path) -> bytes:
    size = path.stat().st_size
    splits = [
        Split(fs.LocalFileSystem(), str(path), *bounds)
        for bounds in ((0, 3), (3, size))
    ]
    chunks = [chunk for split in splits for chunk in split.own_lines()]
    return b"".join(
        chunk.content[chunk.bounds[0] : chunk.bounds[-1]] for chunk in chunks
    )


@pytest.mark.parametrize("codec", ["snappy", "deflate", "lz4"])
def test_reads_hadoop_compressed_files_and_raises_on_truncation(spark, tmp_path, codec):
    lines = [
        *(f"v{n}\t{n}" for n in range(40_000)),
        "long " * 120_000 + "\t1",
        "last\t2",
    ]
    df = frame(spark, [(line,) for line in lines], "value string").coalesce(1)
    df.write.text(str(tmp_path / "out"), compression=codec)
    (part_file,) = (tmp_path / "out").glob("part-*")
    actual = read_text_by_splits(part_file).decode(errors="replace").splitlines()
    assert len(set(actual) & set(lines)) == len(lines) and actual == lines

    # Simulate a truncated file.
    (tmp_path / "cut").write_bytes(part_file.read_bytes()[:-9])
    with pytest.raises(OSError):
        read_text_by_splits(tmp_path / "cut")


@pytest.mark.parametrize("text", [b"x^2\t1\n", b"x^2\t1\n" * 9000, b"a\t1\n"], ids=len)
def test_plain_text_is_not_detected_as_deflate(tmp_path, text):
    (tmp_path / "d.x.deflate").write_bytes(text)
    assert read_text_by_splits(tmp_path / "d.x.deflate") == text


def test_selects_last_listed_existing_file_per_column(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "lists/2.txt": "['d.X.txt', 'D.x', 'd.x.gone']\n",
            "lists/1.txt": "['a', 'b', 'c', 'd.x.old', 'nodot']",
            **{
                f"columns/{name}": ""
                for name in ("d.X.txt", "D.x", "d.x.old", "nodot", "d.unlisted")
            },
        },
    )
    entries = read_manifests(spark, str(tmp_path / "lists"))
    reconciled = reconcile(entries, list_files(spark, str(tmp_path / "columns")).frame)
    assert_rows(select_latest_files(reconciled), [("D", "X", "D.x")])


def test_reads_only_listed_files_and_logs_missing_term_lists(spark, tmp_path, caplog):
    write_tree(
        tmp_path,
        {
            "lists/_1": "['_d.zip', 'd.Color']",
            "columns/_d.zip": "10001\t2\nbad\n",
            "columns/d.Color": "",
            "terms/COLOR.csv": "name\nRed\n",
        },
    )
    (tmp_path / "columns/d.unlisted").write_bytes(gzip.compress(b"cut off")[:12])
    paths = [str(tmp_path / name) for name in ("lists", "columns", "terms", "out")]
    assert_rows(
        folders.profile_listed_columns(spark, *paths, strict=False),
        [
            ("_D", "ZIP", "_d.zip", 1, ["ZIP_CODE"], [2], ["ZIP_CODE"], []),
            ("D", "COLOR", "d.Color", 0, [], [], [], ["COLOR"]),
        ],
    )
    assert " CITY.csv" in caplog.text and "BUILDING_CLASSIFICATION.csv" in caplog.text
    assert "COLOR.csv" not in caplog.text


@pytest.mark.parametrize(
    ("dict_name", "expected"),
    [
        ("CITY", {"BAY, RIDGE": 2, ' A"B-': 1}),
        ("COLOR", {"BAY, RIDGE": 2, ' A"B-': 1, "BR": 1}),
        ("NEIGHBORHOOD", {"BAYRIDGE": 2, 'A"B': 1}),
    ],
)
def test_reads_plain_aliased_and_normalized_term_lists(
    spark, tmp_path, dict_name, expected
):
    write_tree(
        tmp_path,
        {"any.csv": 'name,short\n"Bay, Ridge",br\n"BAY, RIDGE"\n" a""b-",\n,\n'},
    )
    terms = clean_terms(
        sheets.read_term_list(spark, str(tmp_path / "any.csv"), dict_name)
    )
    assert_rows(terms.drop("dict_name"), expected.items())


def test_multi_file_sheet_rows_are_numbered_in_file_name_order(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "2.csv": 'D,A,"CITY\n",CITY\n' + "d,b,COLOR,\n" * 50,
            "1.csv": "d,a,COLOR,OTHER\n,a,COLOR,\n",
        },
    )
    assert_rows(
        clean_labels(sheets.read_labels(spark, str(tmp_path))),
        [
            ("D", "A", ["CITY"], 3, 2),
            ("D", "B", ["COLOR"], 53, 50),
        ],
    )


def test_sheets_preserve_special_characters_in_names_and_values(spark, tmp_path):
    names = ["A+B", "BUILDING_CLASSIFICATION"]
    write_tree(
        tmp_path, {f"plain/{name}.csv": "header\n\\N,\\N,\\N\n" for name in names}
    )
    input_dir = str(tmp_path / "plain")
    assert_rows(
        sheets.read_terms(spark, input_dir), [(name, "\\N", 1) for name in names]
    )
    assert_rows(
        sheets.read_term_lists(spark, input_dir, beside_codes=True),
        [("A+B", "\\N", "\\N")],
    )
    assert_rows(
        sheets.read_codes(spark, input_dir), [("header", [], 1), ("\\N", ["N"], 2)]
    )
    labels = clean_labels(sheets.read_labels(spark, f"{input_dir}/A+B.csv"))
    assert_rows(labels, [("\\N", "\\N", ["\\N"], 2, 1)])

    rows = [(name, "\\N") for name in [*names, "_a/b=c: 5%"]]
    write_term_lists(
        frame(spark, rows, "dict_name string, term string"), str(tmp_path / "written")
    )
    assert_rows(
        sheets.read_terms(spark, str(tmp_path / "written")).drop("entries"), rows
    )


def test_term_lists_named_like_hidden_files_are_read_in_splits(spark, tmp_path):
    names = ["_OLD", ".DRAFT", "TIME: 5%", "CITY"]
    text = "term,short\n" + '"two\nlines",x\n' * 30 + " ,\n#1,\n"
    ignored_files = {
        "notes.txt": text,
        "CITY.csv.bak": text,
        "_temporary/0/part-0.csv": text,
    }
    write_tree(tmp_path, {f"{name}.csv": text for name in names} | ignored_files)
    terms = [*[("two\nlines", "x")] * 30, (" ", None), ("#1", None)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        actual = sheets.read_term_lists(spark, str(tmp_path))
    assert_rows(actual, [(name, *term) for name in names for term in terms])


def test_sheet_rows_are_numbered_in_order_when_quoted_fields_span_splits(
    spark, tmp_path
):
    rng, chars = random.Random(5), [*'aé #,""\\\n\r']
    rows = [
        ["".join(rng.choices(chars, k=rng.randint(1, 9))) for _ in "xy"]
        for _ in range(150)
    ]
    with (tmp_path / "_labels.csv").open(
        "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        csv.writer(csv_file).writerows(rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = sheets.read_sheet(spark, str(tmp_path / "_labels.csv"), ["x", "y"])
    assert_rows(actual, [(*row, row_number) for row_number, row in enumerate(rows, 1)])
