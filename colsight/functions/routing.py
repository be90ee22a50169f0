"""Semantic types and the routing rules that map column names to candidate types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from colsight.functions.literals import sql_array, sql_string
from colsight.functions.text import tokenize

OTHER = "OTHER"
# Supported semantic type labels.
SEMANTIC_TYPES = (
    "ADDRESS",
    "AREA_OF_STUDY",
    "BOROUGH",
    "BUILDING_CLASSIFICATION",
    "BUSINESS_NAME",
    "CAR_MAKE",
    "CITY",
    "CITY_AGENCY",
    "COLLEGE_NAME",
    "COLOR",
    "LAT_LON_CORD",
    "LOCATION_TYPE",
    "NEIGHBORHOOD",
    "PARK_PLAYGROUND",
    "PERSON_NAME",
    "PHONE_NUMBER",
    "SCHOOL_LEVEL",
    "SCHOOL_NAME",
    "STREET_NAME",
    "SUBJECT_IN_SCHOOL",
    "VEHICLE_TYPE",
    "WEBSITE",
    "ZIP_CODE",
)


@dataclass(frozen=True)
class NamePredicate:
    """A predicate on an upper-cased column name. `has` and `lacks` use substring matching."""

    has: Sequence[str] = ()
    lacks: Sequence[str] = ()
    equals: str | None = None


@dataclass(frozen=True)
class Route:
    """Candidate types, in priority order, for columns whose name matches any of the predicates."""

    names: Sequence[NamePredicate]
    candidates: Sequence[str]


def has(*keywords: str, lacks: Sequence[str] = ()) -> NamePredicate:
    """Build a predicate for names that contain all of `keywords` and none of `lacks`."""
    return NamePredicate(keywords, lacks)


# Column name predicates and their candidate types. The first matching route is used.
ROUTES = (
    Route(
        [has("FIRST", "NAME"), has("LAST", "NAME")],
        ["PERSON_NAME", "ADDRESS", "BUSINESS_NAME"],
    ),
    Route([has("DBA"), has("BUSINESS", "NAME")], ["BUSINESS_NAME", "ADDRESS"]),
    Route([has("PHONE"), has("FAX")], ["PHONE_NUMBER"]),
    Route(
        [
            has("ADDRESS", lacks=["ZIP", "CITY", "STREET"]),
            has("ADDRESS", lacks=["ZIP", "CITY", "NAME"]),
        ],
        ["ADDRESS", "BUSINESS_NAME", "STREET_NAME"],
    ),
    Route([has("STR", lacks=["ADDRESS"])], ["STREET_NAME", "ADDRESS"]),
    Route(
        [has("CITY")],
        [
            "CITY",
            "BOROUGH",
            "NEIGHBORHOOD",
            "ZIP_CODE",
            "STREET_NAME",
            "ADDRESS",
            "PHONE_NUMBER",
        ],
    ),
    Route([has("NEIGHBORHOOD")], ["CITY", "BOROUGH", "NEIGHBORHOOD"]),
    Route([has("LAT", "LON"), has("LOCATION")], ["LAT_LON_CORD"]),
    Route([has("ZIP")], ["ZIP_CODE"]),
    Route([has("BORO")], ["BOROUGH", "CITY", "NEIGHBORHOOD"]),
    Route(
        [has("SCHOOL", "NAME"), has("ORG", "NAME"), NamePredicate(equals="SCHOOL")],
        ["SCHOOL_NAME", "PARK_PLAYGROUND", "ADDRESS", "COLLEGE_NAME"],
    ),
    Route([has("COLOR")], ["COLOR"]),
    Route([has("MAKE"), has("MODEL")], ["CAR_MAKE", "COLOR"]),
    Route([has("AGENCY")], ["CITY_AGENCY"]),
    Route([has("INTEREST")], ["AREA_OF_STUDY"]),
    Route([has("SUBJECT"), has("COURSE")], ["SUBJECT_IN_SCHOOL"]),
    Route([has("LEVEL"), has("SCHOOL", "TYPE")], ["SCHOOL_LEVEL"]),
    Route([has("UNIVERSITY"), has("COLLEGE")], ["COLLEGE_NAME"]),
    Route([has("WEBSITE")], ["WEBSITE"]),
    Route([has("CLASSIFICATION")], ["BUILDING_CLASSIFICATION"]),
    Route([has("VEHICLE", "TYPE")], ["VEHICLE_TYPE", "CAR_MAKE"]),
    Route([has("PREM", "TYP", "DESC")], ["LOCATION_TYPE"]),
    Route([has("PARK")], ["PARK_PLAYGROUND", "SCHOOL_NAME"]),
    Route([has("MI")], ["PERSON_NAME"]),
    Route(
        [has("LANDMARK")],
        ["COLLEGE_NAME", "STREET_NAME", "LOCATION_TYPE", "PARK_PLAYGROUND"],
    ),
)


def route_index_sql(upper_name: str, routes: Sequence[Route] = ROUTES) -> str:
    """Return SQL for the index of the first route matching a name, or `len(routes)` if none."""
    branches = " ".join(
        f"WHEN {_predicate_to_sql(upper_name, predicate)} THEN {index}"
        for index, route in enumerate(routes)
        for predicate in route.names
    )
    return f"CASE {branches} ELSE {len(routes)} END" if branches else str(len(routes))


def get_route_candidates(routes: Sequence[Route] = ROUTES) -> list[Sequence[str]]:
    """Return the candidate types for each index produced by `route_index_sql`."""
    unknown_types = {name for route in routes for name in route.candidates} - set(
        SEMANTIC_TYPES
    )
    if unknown_types:
        raise ValueError(f"Routes name unknown semantic types: {sorted(unknown_types)}")
    return [*(route.candidates for route in routes), []]


def extract_header_labels(column_name: Column | str) -> Column:
    """Return the column name tokens that are labels: ZIP_CODE has one, SITE_ZIP_CODE has none."""
    labels = F.expr(sql_array([*SEMANTIC_TYPES, OTHER]))
    tokens = tokenize(F.upper(F.coalesce(column_name, F.lit(""))))
    return F.filter(tokens, lambda token: F.array_contains(labels, token))


def _predicate_to_sql(column: str, predicate: NamePredicate) -> str:
    conditions = [
        f"contains({column}, {sql_string(keyword)})" for keyword in predicate.has
    ]
    conditions += [
        f"NOT contains({column}, {sql_string(keyword)})" for keyword in predicate.lacks
    ]
    if predicate.equals is not None:
        conditions.append(f"{column} = {sql_string(predicate.equals)}")
    return " AND ".join(conditions) or "true"
