"""Tests for reading TSV datasets as whole files and in splits."""

import gzip
import random
import re

import pytest
from pyarrow import fs

from colsight.sources import text_files
from colsight.sources.quoting import TSV
from colsight.sources.tsv import read_datasets, read_table
from tests.support import assert_rows, collect_rows, settings


def encode(field: str, rng: random.Random) -> str:
    needs_quotes = not field or field.startswith('"') or set(field) & set("\t\r\n")
    if not needs_quotes and rng.random() < 0.7:
        return field
    return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'


@pytest.mark.parametrize("split_bytes", ["37", "128m"])
def test_random_files_round_trip(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    tokens = ["a", "é", " ", '"', '"', "\\", "\t", "\n", "\n", "\r\n"]
    headers, records = [], []
    for file_index in range(3):
        name, header = f"part {file_index}+%.tsv", [
            f"h\n{n}" for n in range(file_index + 1)
        ]
        rows = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(7)))
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(60)
        ]
        rows.insert(30, ["line\n" * 30, "after a field that spans several splits"])
        line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
        lines = [
            "\t".join(encode(field, rng) for field in row) for row in [header, *rows]
        ]
        text = "\n" * 50 * file_index + "".join(
            rng.choice(line_endings) + line for line in lines
        )
        (tmp_path / name).write_bytes(text.encode())
        headers.append((name, header))
        records += [(name, row) for row in rows]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual_headers, actual_records = read_datasets(spark, str(tmp_path))
    assert actual_records.rdd.getNumPartitions() > 50 or split_bytes == "128m"
    assert_rows(actual_headers, headers)
    assert_rows(actual_records, records)


def test_read_table_matches_spark_csv_reader(spark, tmp_path):
    path = tmp_path / "permits.tsv.gz"
    text = 'id\t\ta.b\tNote\tnote\n1\t""\t \t"two\nlines"\t"say \\"hi\\""\n\n2\n3\t4\t5\t6\t7\t8\n'
    path.write_bytes(gzip.compress(text.encode()))
    expected = spark.read.csv(str(path), sep="\t", header=True, multiLine=True)
    actual = read_table(spark, str(path))
    assert actual.columns == expected.columns == ["id", "_c1", "a.b", "Note3", "note4"]
    assert_rows(actual, collect_rows(expected))


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    # Synthetic files; the first has deliberately malformed quotes.
    (tmp_path / "broken.tsv").write_text('a\tb\n"x"y\tz\n"never closed\n1\t2\n')
    (tmp_path / "fine.tsv").write_text("c\n3\n")
    _, records = read_datasets(spark, str(tmp_path))
    actual = collect_rows(records)
    assert ("broken.tsv", ['x"y', "z"]) in actual
    assert [cells for name, cells in actual if name == "fine.tsv"] == [["3"]]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_quoted_field_spans_lines_only_if_quote_is_closed(spark, tmp_path, split_bytes):
    (tmp_path / "_stray.tsv").write_text('a\n"never closed\n' + "row\n" * 200)
    (tmp_path / ".closed: late").write_text('\ufeff"a"\n"' + "row\n" * 200 + '"\nlast')
    (tmp_path / "packed.tsv").write_bytes(
        gzip.compress((tmp_path / "_stray.tsv").read_bytes(), 0)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        headers, records = read_datasets(spark, str(tmp_path))
    unclosed = ["never closed", *["row"] * 200]
    closed = ["row\n" * 200, "last"]
    cells = {"_stray.tsv": unclosed, "packed.tsv": unclosed, ".closed: late": closed}
    assert_rows(headers, [(name, ["a"]) for name in cells])
    assert_rows(records, [(name, [cell]) for name in cells for cell in cells[name]])


def test_only_split_metadata_is_shuffled(spark, tmp_path, capsys):
    (tmp_path / "a.tsv").write_text("x\n" * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        read_datasets(spark, str(tmp_path))[1].explain()
    downstream_plan = capsys.readouterr().out.partition("MapInArrow")[0]
    assert "cells" in downstream_plan and not re.search(
        "Exchange|Sort|Window", downstream_plan
    )


def test_parsing_random_bytes_is_independent_of_split_and_chunk_size(
    tmp_path, monkeypatch
):
    rng, path = random.Random(4), tmp_path / "random"
    field_regex = rb'(?:"(?:[^"\\]|\\.)*"[^\t\n]*|"[^\n]*|[^\t\n]*)'
    for _ in range(400):
        content = bytes(rng.choices(b'ab""\\\t\n\n\r', k=rng.randint(1, 60)))
        path.write_bytes(content)
        for name in ("CHUNK_BYTES", "_FIRST_CHUNK_BYTES"):
            monkeypatch.setattr(text_files, name, rng.choice([1, 3, 100]))
        size = rng.choice([2, 7, 100])
        offsets = range(0, len(content), size)
        splits = [
            text_files.Split(fs.LocalFileSystem(), str(path), start, start + size)
            for start in offsets
        ]

        chunks = [
            chunk for split in splits for chunk in split.own_lines(returns_break=True)
        ]
        lines = [
            text_files.slice_lines(chunk.content, chunk.bounds) for chunk in chunks
        ]
        assert [
            line.as_py() for chunk in lines for line in chunk
        ] == content.splitlines()

        summaries, in_quotes, records = list(map(TSV.summarize, splits)), False, []
        last_quote = (
            max(summary.last_quote for summary in summaries)
            if len(splits) > 1
            else None
        )
        for split, summary in zip(splits, summaries):
            for batch in TSV.records(split, in_quotes, last_quote):
                records += batch.to_pylist()
            in_quotes = (
                summary.open_from_inside if in_quotes else summary.open_from_outside
            )
        expected = re.findall(
            rb"(?s)(%s(?:\t%s)*)(?:\n|\Z)" % (field_regex, field_regex), content
        )
        assert records == list(
            filter(None, (text.removesuffix(b"\r") for text in expected))
        )
