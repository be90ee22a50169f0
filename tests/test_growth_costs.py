"""Test that dictionary expansion does not rebroadcast known terms on every iteration."""

from pyspark.sql import functions as F

from colsight.operators.growth import discover_new_terms
from colsight.sources.portal import SCHEMAS
from tests.support import assert_rows, frame


def test_terms_are_broadcast_once_across_iterations(spark, monkeypatch):
    # LATE gets its third supporting dataset two iterations after its first.
    rows = [
        (dataset, f"c{step}", value, 1)
        for step in range(3)
        for dataset in "abc"
        for value in [
            *(f"T{5 * step + n}" for n in range(11)),
            "LATE" * (dataset == "abc"[step]),
        ]
    ]
    terms = [("D", f"T{n}") for n in range(-1000, 6)]
    row_counts, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: row_counts.append(df.count()) or broadcast(df)
    )

    values = frame(spark, rows, SCHEMAS["column_values"])
    new_terms_df = discover_new_terms(
        values, frame(spark, terms, "dict_name string, term string")
    )

    chained_terms = [("D", f"T{n}", (n - 1) // 5, 3) for n in range(6, 21)]
    assert_rows(new_terms_df, [*chained_terms, ("D", "LATE", 3, 3)])
    assert sum(row_counts) < 1.5 * len(terms)
