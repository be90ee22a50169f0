"""Example-based tests for semantic type detection, column routing and label prediction."""

import pytest

from colsight.functions.routing import OTHER, SEMANTIC_TYPES, Route, has
from colsight.operators.classify import detect_types, match_all_types, route_columns
from colsight.operators.detectors import DETECTORS
from colsight.operators.semantic import assemble_profiles, build_semantic_profiles
from tests.cases import DETECTION_VALUES, DETECTIONS
from tests.support import assert_rows, extracts_frame, frame, collect_rows, values_frame


@pytest.fixture(scope="module")
def verdicts(spark, lexicon) -> dict[tuple[str, str], str]:
    matches = match_all_types(
        values_frame(spark, [None, "", *DETECTION_VALUES]), lexicon
    )
    return {
        (value, semantic_type): rule
        for value, semantic_type, rule in collect_rows(matches)
    }


@pytest.mark.parametrize("semantic_type", SEMANTIC_TYPES)
def test_detector(verdicts, semantic_type):
    positives, negatives = DETECTIONS[semantic_type]
    expected = {**positives, **dict.fromkeys([None, "", *negatives])}
    assert {
        value: verdicts.get((value, semantic_type)) for value in expected
    } == expected


def test_detectors_cover_all_types_and_rules_fit_in_bitmask():
    assert list(DETECTORS) == [*SEMANTIC_TYPES, OTHER]
    assert sum(len(detector.rules) for detector in DETECTORS.values()) < 64


def test_classifies_very_long_values(spark, lexicon):
    expected = [
        ("a-b." * 20_000 + "example", "WEBSITE"),
        ("(1," + " " * 80_000 + "2)", "LAT_LON_CORD"),
        ("BK/WH " * 200_000, "COLOR"),
        ("Maria " * 200_000 + "Smith", "PERSON_NAME"),
    ]
    negatives = ["a-b." * 20_000 + "!", "Maria Smith " * 50, "R2 UP " * 50]
    values = values_frame(spark, [*negatives, *(value for value, _ in expected)])
    assert_rows(match_all_types(values, lexicon).drop("matched_by"), expected)


def test_detect_types_sums_frequencies_of_duplicate_rows(spark, lexicon):
    values = extracts_frame(
        spark, {"c": [("BK/WH", 2), ("BK/WH", 2), ("BK/ZZ", 1), ("BK/ZZ", 1)]}
    )
    assert_rows(
        detect_types(values, ["COLOR"], lexicon),
        [("d", "c", "BK/WH", 4, "COLOR", "TOKENS")],
    )


def test_detect_types_raises_on_missing_lexicon_or_unknown_type(spark):
    values = extracts_frame(spark, {})
    with pytest.raises(ValueError, match="need a lexicon"):
        detect_types(values, ["CITY"])
    with pytest.raises(ValueError, match="Unknown semantic types"):
        detect_types(values, ["PLANET"])


def test_route_columns_uses_first_matching_route(spark):
    first_candidates = {
        "Street_Address": "ADDRESS",
        "RESPONDENT_ADDRESS__CITY_": "CITY",
        "VIOLATION_LOCATION__ZIP_CODE_": "LAT_LON_CORD",
        "school": "SCHOOL_NAME",
        "AGENCY_WEBSITE": "CITY_AGENCY",
        "District": "STREET_NAME",
        "MIDDLE_INITIAL": "PERSON_NAME",
        "ADDRESS_STREET_NAME": None,
        "SCHOOLS": None,
        None: None,
    }
    names = frame(spark, [(name,) for name in first_candidates], "column_name string")
    routed = route_columns(names).selectExpr("column_name", "get(candidates, 0)")
    assert_rows(routed, first_candidates.items())


def test_labels_require_over_40_percent_of_matched_cells(spark):
    columns = {
        "two": ({"CITY": 45, "NEIGHBORHOOD": 55}, ["CITY", "NEIGHBORHOOD"]),
        "exactly forty": ({"CITY": 6 * 10**17, "BOROUGH": 4 * 10**17}, ["CITY"]),
        "split three ways": ({"CITY": 34, "BOROUGH": 33, "NEIGHBORHOOD": 33}, []),
        "one match": ({"ZIP_CODE": 1, OTHER: 999}, ["ZIP_CODE"]),
        "no match": ({OTHER: 10}, []),
    }
    rows = [
        (name, priority, *entry)
        for name, (counts, _) in columns.items()
        for priority, entry in enumerate(counts.items())
    ]
    counts = frame(
        spark, rows, "name string, priority int, semantic_type string, cells bigint"
    )
    labels = assemble_profiles(counts, ["name"]).select("name", "predicted_labels")
    assert_rows(labels, [(name, expected) for name, (_, expected) in columns.items()])


def test_profile_with_custom_routes_and_ignore_case(spark, lexicon):
    counts = [("Astoria", 3), ("bay ridge", 1), (None, 2), ("?", 1)]
    values = extracts_frame(spark, {"town/city": counts})
    routes = [Route([has("TOWN")], ["NEIGHBORHOOD", "CITY"])]
    actual = build_semantic_profiles(values, lexicon, routes=routes, ignore_case=True)
    expected = (
        "d",
        "town/city",
        ["NEIGHBORHOOD", OTHER],
        [4, 3],
        ["NEIGHBORHOOD"],
        ["CITY"],
    )
    assert_rows(actual, [expected])
