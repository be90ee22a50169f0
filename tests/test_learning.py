"""Test models using held-out columns, injected label errors and output invariants."""

import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
import regex

from colsight.learning import supervised
from colsight.learning.proposals import propose_types
from colsight.plans import learning
from colsight.sources.portal import SCHEMAS
from tests.portal import build_portal
from tests.support import assert_rows, data_folder, extracts_frame, frame

TRUTH_SCHEMA = (
    "dataset string, column_name string, labels array<string>, line_no bigint"
)


@pytest.fixture(scope="module")
def labelled_portal(tmp_path_factory) -> str:
    """Build the test portal with five types of synthetic columns, with nulls, duplicates and noise."""
    rng = random.Random(8)
    type_specs = {
        "PHONE_NUMBER": ("Tel", lambda: f"292-555-01{rng.randrange(100):02d}"),
        "WEBSITE": (
            "Link",
            lambda: f"www.{''.join(rng.choices('abcdef', k=6))}.example",
        ),
        "ZIP_CODE": ("Postcode", lambda: str(rng.randrange(10000, 99999))),
        "COLOR": (
            "Shade",
            lambda: rng.choice(["RED", "DARK RED", "BLUE", "PALE BLUE", "GREEN"]),
        ),
        "OTHER": ("Fee", lambda: f"{rng.uniform(0, 99):.2f}"),
    }
    values = [("empty", "all null", None, 5)]
    labels = []
    for n in range(150):
        label = rng.choice(list(type_specs))
        suffix, generate = type_specs[label]
        column = (f"made-{n}", rng.choice(["Site ", "yard_", "Keeper", ""]) + suffix)
        values += [
            (*column, value, 1)
            for value in [None, "", "N/A", *(generate() for _ in range(20))]
        ]
        labels.append((10_000 + n, *column, f" {label}", None))
    extra_rows = {"column_values": values, "hand_labels": labels}
    return build_portal(tmp_path_factory.mktemp("labelled"), extra_rows)


@pytest.fixture(params=["built", "supplied"])
def folder(request, labelled_portal) -> str:
    return labelled_portal if request.param == "built" else data_folder("sf0.01")


def split_rows(result_df) -> tuple[list[str], list]:
    """Return the training labels in descending frequency order, and the held-out rows."""
    rows = result_df.collect()
    counts = Counter(row.true_label for row in rows if row.split == "TRAIN")
    return [label for label, _ in counts.most_common()], [
        r for r in rows if r.split == "TEST"
    ]


def test_column_model_beats_majority_class_baseline(spark, folder, tmp_path):
    result_df = learning.learn_column_types(spark, folder, str(tmp_path))
    labels, held_out = split_rows(result_df)
    accuracy = mean(row.predicted_label == row.true_label for row in held_out)
    assert accuracy >= mean(row.true_label == labels[0] for row in held_out) + 0.45
    assert all(
        r.predicted_label in labels and 0 <= r.confidence <= 1
        for r in result_df.collect()
    )
    report = (
        spark.read.csv(str(tmp_path / "report"), header=True)
        .filter("label = 'ALL'")
        .first()
    )
    assert float(report.share_correct) == pytest.approx(accuracy)


def test_header_model_beats_top_3_frequency_baseline(spark, folder):
    labels, held_out = split_rows(learning.learn_header_routing(spark, folder))
    baseline = mean(row.true_label in labels[:3] for row in held_out)
    assert mean(row.true_label in row.candidates for row in held_out) >= baseline + 0.2
    assert all(len(set(row.candidates) & set(labels)) == 3 for row in held_out)


def test_value_model_is_consistent_and_meets_macro_recall_threshold(spark, folder):
    correct_by_label = defaultdict(list)
    predictions = {}
    for row in learning.learn_value_types(spark, folder).collect():
        correct_by_label[row.true_label].append(row.predicted_label == row.true_label)
        assert (
            predictions.setdefault(row.cell_value, row.predicted_label)
            == row.predicted_label
        )
    assert mean(map(mean, correct_by_label.values())) >= 0.5


@pytest.mark.parametrize(
    ("line_no", "prediction"), [(5, (None, None)), (1, ("CITY", 1.0))]
)
def test_training_with_zero_or_one_label(spark, tmp_path, line_no, prediction):
    values = extracts_frame(spark, {"a": [("x", 1)], "all null": [(None, 3)]})
    labels_df = frame(spark, [("d", "a", ["CITY"], line_no)], TRUTH_SCHEMA)
    result_df = supervised.predict_column_types(values, labels_df, str(tmp_path))
    assert_rows(result_df.select("predicted_label", "confidence"), [prediction] * 2)


def test_detects_injected_label_errors(spark):
    rng = random.Random(6)
    # Synthetic phone numbers and URLs.
    generators = {
        "PHONE_NUMBER": lambda: f"292-555-01{rng.randrange(100):02d}",
        "WEBSITE": lambda: f"www.{''.join(rng.choices('abcdef', k=6))}.example",
    }
    labels, mislabelled = list(generators), {7, 22}
    rows = [
        (f"d{n}", "c", generators[labels[n % 2]](), 1)
        for n in range(40)
        for _ in range(10)
    ]
    label_rows = [
        (f"d{n}", "c", [labels[(n + (n in mislabelled)) % 2]], n) for n in range(40)
    ]
    suspect_df = supervised.find_suspect_labels(
        frame(spark, rows, SCHEMAS["column_values"]),
        frame(spark, label_rows, TRUTH_SCHEMA),
    )
    first, second = suspect_df.orderBy("rank").collect()
    suggestions = {row.line_no: row.suggested_label for row in (first, second)}
    assert suggestions == {n: labels[n % 2] for n in mislabelled}
    assert (first.rank, second.rank) == (
        1,
        2,
    ) and first.suspicion >= second.suspicion > 0


def test_proposals_cover_unknown_formats_and_vocabularies_only(
    spark, lexicon, tmp_path
):
    columns = {
        "PermitCode": lambda n: [f"{letter}Q-{n}0{n}" for letter in "abc"] + ["N/A"],
        "case_status": lambda n: ["Open", "closed (paid)", "On hold", "-"][n % 2 :],
        "misleading name": lambda n: ["10001", "10002"],
        "remarks": lambda n: ["unlike any other " + "xyz"[n]],
    }
    rows = [
        (f"d{n}", name, v, 9)
        for n in range(3)
        for name in columns
        for v in columns[name](n)
    ]
    values = frame(spark, rows, SCHEMAS["column_values"])
    path = str(tmp_path / "terms")
    proposals_df = propose_types(values, lexicon, term_table=path)
    code, status = proposals_df.orderBy("proposed_name").collect()
    assert (code.proposed_name, code.kind, code.column_count) == ("CODE", "FORMAT", 3)
    assert (status.proposed_name, status.kind, status.coverage) == (
        "STATUS",
        "VOCABULARY",
        1,
    )
    assert all(regex.match(code.draft_rule, value) for value in code.typical_values)
    assert not any(
        regex.match(code.draft_rule, value) for value in status.typical_values
    )
    assert status.draft_rule == "TERM OF STATUS"
    assert_rows(
        spark.read.parquet(path), [("STATUS", value) for value in status.typical_values]
    )


def test_proposals_include_full_large_vocabulary_and_skip_numbers_and_dates(
    spark, lexicon, tmp_path
):
    words = [
        "Q" + str(n).translate(str.maketrans("0123456789", "BCFGJKQVWZ"))
        for n in range(1000)
    ]
    columns = {
        "species code": words,
        "permit code": ["AQ-1", "BQ-22"],
        "floors": ["3", "12"],
        "due": ["2024-01-05", "2024-02-06"],
    }
    rows = [
        (f"d{n}", name, v, 9)
        for n in range(3)
        for name in columns
        for v in columns[name]
    ]
    values = frame(spark, rows, SCHEMAS["column_values"])
    path = str(tmp_path / "terms")
    proposals_df = propose_types(values, lexicon, term_table=path)
    assert_rows(
        proposals_df.select("proposed_name", "draft_rule", "coverage"),
        [
            ("CODE", r"^(?:\p{L}+-[0-9]+)$", 1.0),
            ("CODE_2", "TERM OF CODE_2", 1.0),
        ],
    )
    assert_rows(spark.read.parquet(path), [("CODE_2", word) for word in words])
