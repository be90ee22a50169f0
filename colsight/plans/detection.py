"""Jobs that detect semantic types in all extracted columns, regardless of column name.

Each job returns the matching values of every column, with their frequency in `cells`.
"""

from pyspark.sql import DataFrame, SparkSession

from colsight.operators.cells import BY_NAME
from colsight.operators.classify import detect_types
from colsight.plans import inputs


def detect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latitude/longitude pairs in parentheses."""
    return _run_detection(spark, data_dir, ["LAT_LON_CORD"])


def detect_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-digit phone numbers."""
    return _run_detection(spark, data_dir, ["PHONE_NUMBER"])


def detect_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs, with an optional scheme and path."""
    return _run_detection(spark, data_dir, ["WEBSITE"])


def detect_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIP codes, excluding placeholders of all zeros or all nines."""
    return _run_detection(spark, data_dir, ["ZIP_CODE"])


def detect_addresses_and_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses and street names by suffix; a value can match both types."""
    return _run_detection(spark, data_dir, ["ADDRESS", "STREET_NAME"], "semantic_type")


def detect_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business names by legal form or industry keyword."""
    return _run_detection(spark, data_dir, ["BUSINESS_NAME"])


def detect_schools_and_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school and college names by keyword; "academy" matches both types."""
    return _run_detection(
        spark, data_dir, ["SCHOOL_NAME", "COLLEGE_NAME"], "semantic_type"
    )


def detect_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parks and playgrounds by keyword."""
    return _run_detection(spark, data_dir, ["PARK_PLAYGROUND"])


def detect_listed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities, school subjects, areas of study and location types by dictionary lookup."""
    dictionary_types = ["CITY", "SUBJECT_IN_SCHOOL", "AREA_OF_STUDY", "LOCATION_TYPE"]
    return _run_detection(spark, data_dir, dictionary_types, "semantic_type")


def detect_school_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school levels matching a whole value or the part before or after its first space."""
    return _run_detection(spark, data_dir, ["SCHOOL_LEVEL"])


def detect_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city agencies by abbreviation or keyword."""
    return _run_detection(spark, data_dir, ["CITY_AGENCY"], "matched_by")


def detect_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle types by dictionary lookup or keyword."""
    return _run_detection(spark, data_dir, ["VEHICLE_TYPE"], "matched_by")


def detect_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colors, their abbreviations and two-tone combinations."""
    return _run_detection(spark, data_dir, ["COLOR"], "matched_by")


def detect_building_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find building classes by code; any other words must appear in the code's description."""
    return _run_detection(spark, data_dir, ["BUILDING_CLASSIFICATION"], "matched_by")


def detect_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boroughs, including one-letter codes and misspellings."""
    return _run_detection(spark, data_dir, ["BOROUGH"], "matched_by")


def detect_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighborhoods, tolerating differences in punctuation, spacing and spelling."""
    return _run_detection(spark, data_dir, ["NEIGHBORHOOD"], "matched_by")


def detect_car_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find car makes, including values that contain a model or are truncated or misspelled."""
    return _run_detection(spark, data_dir, ["CAR_MAKE"], "matched_by")


def detect_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names by initials and by lookup in the first name and surname dictionaries."""
    return _run_detection(spark, data_dir, ["PERSON_NAME"], "matched_by")


def _run_detection(
    spark: SparkSession, data_dir: str, types: list[str], *details: str
) -> DataFrame:
    lexicon = inputs.load_lexicon(spark, data_dir, types)
    matches = detect_types(inputs.load_extracts(spark, data_dir), types, lexicon)
    return matches.selectExpr(*BY_NAME, "cell_value", *details, "freq AS cells")
