"""Shared fixtures: a small Spark session and a data directory with edge-case rows."""

import pytest
from pyspark.sql import SparkSession

from colsight.operators.dictionaries import clean_codes, extract_term_entries
from colsight.operators.lexicon import build_lexicon
from colsight.session import build_session
from colsight.sources.portal import SCHEMAS
from colsight.workspace import Measured
from tests.cases import CODES, TERMS
from tests.portal import build_portal
from tests.support import frame


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Test inputs are tiny, so tune the JVM for startup time rather than throughput.
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def portal(tmp_path_factory) -> str:
    """Path to the smallest dataset, with edge-case rows added to every portal table."""
    return build_portal(tmp_path_factory.mktemp("portal"))


@pytest.fixture(scope="session")
def lexicon(spark) -> Measured:
    """Lexicon built from the dictionary terms and building codes in `tests.cases`."""
    terms_df = frame(spark, TERMS, SCHEMAS["dictionary_terms"])
    codes_df = frame(
        spark, [(n, *line) for n, line in enumerate(CODES)], SCHEMAS["building_codes"]
    )
    return build_lexicon(extract_term_entries(terms_df), clean_codes(codes_df))
