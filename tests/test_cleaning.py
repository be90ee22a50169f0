"""Test the output tables of the cleaning jobs. All rows, including misspellings, are synthetic."""

from datetime import date

from colsight.plans.quality import load_typed_table, standardize_request_values
from colsight.sources.portal import SCHEMAS
from tests.cases import TERMS
from tests.support import assert_rows, frame


def test_typed_table_keeps_all_rows_and_quarantines_invalid_values(spark, tmp_path):
    rows = [(str(n), "1_0", "5/2019", "7", None) for n in range(8)]
    rows += [("8", "2.5", "", "x", ""), ("n/a", "free", "2019-1-5", "y", None)]
    schema = "no string, `fee.usd` string, day string, note string, unused string"
    frame(spark, rows, schema).write.parquet(str(tmp_path / "fees.parquet"))
    output = tmp_path / "out"

    types_df = load_typed_table(
        spark, str(tmp_path), str(output), table="fees", row_key="no"
    )

    assert_rows(
        types_df,
        [
            ("no", "INTEGER", 9, 1, 0),
            ("fee.usd", "REAL", 9, 1, 0),
            ("day", "DATE/TIME", 9, 0, 1),
            ("note", "TEXT", 10, 0, 0),
            ("unused", "TEXT", 0, 0, 10),
        ],
    )
    typed_rows = [(n, 10.0, date(2019, 5, 1), "7", None) for n in range(8)]
    typed_rows += [(8, 2.5, None, "x", None), (None, None, date(2019, 1, 5), "y", None)]
    assert_rows(spark.read.parquet(str(output / "table")), typed_rows)
    rejected = [("n/a", "no", "n/a"), ("n/a", "fee.usd", "free")]
    assert_rows(spark.read.parquet(str(output / "quarantine")), rejected)


def test_standardization_changes_only_misspelled_cells(spark, tmp_path):
    rows = [
        (" broklyn", "audi", "broklyn"),
        ("", None, None),
        ("Elsewhere", "CHEVROLT", "x"),
    ] * 2
    tables = {
        "towed": frame(spark, rows, "boro string, make string, note string"),
        "dictionary_terms": frame(spark, TERMS, SCHEMAS["dictionary_terms"]),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    output = str(tmp_path / "out")

    dictionary_by_column = {"boro": "BOROUGH", "make": "CAR_MAKE"}
    standardize_request_values(
        spark, str(tmp_path), output, "towed", dictionary_by_column
    )

    expected = [
        ("BROOKLYN", "AUDI", "broklyn"),
        ("", None, None),
        ("Elsewhere", "CHEVROLET", "x"),
    ]
    assert spark.read.parquet(output).columns == ["boro", "make", "note"]
    assert_rows(spark.read.parquet(output), expected * 2)
