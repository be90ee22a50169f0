"""Jobs that read raw files: downloaded datasets, column extracts and CSV sheets."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.functions.routing import extract_header_labels
from colsight.operators.cells import (
    BY_NAME,
    BY_POSITION_AND_NAME,
    count_collection_values,
)
from colsight.operators.dictionaries import CODE_LIST, extract_term_entries
from colsight.operators.lexicon import build_lexicon
from colsight.operators.semantic import build_semantic_profiles
from colsight.operators.term_lists import TYPE_BY_DICTIONARY, get_list_status
from colsight.plans.profiling import save_profiles
from colsight.sinks.documents import save_semantic_profiles
from colsight.sinks.reports import write_csv
from colsight.sources import manifests as manifest_files
from colsight.sources.column_files import scan_column_files, quarantine_bad_lines
from colsight.sources.sheets import read_codes, read_term_lists, read_terms
from colsight.sources.tsv import parse_files, read_datasets
from colsight.storage import Listing, exists, list_files, resolve_filesystem
from colsight.workspace import Measured, checkpoint, materialize_with_stats, save

logger = logging.getLogger(__name__)


class MissingListError(FileNotFoundError):
    """Raised when a required term list or code list is missing or empty."""


def profile_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Profile one TSV file and save `<file name>.json`, unless it already exists."""
    filesystem, fs_path = resolve_filesystem(spark, path)
    file_info = filesystem.get_file_info(fs_path)
    if not file_info.is_file:
        raise FileNotFoundError(f"{path} is not a file")
    dataset_names = spark.range(1).select(F.lit(file_info.base_name).alias("dataset"))
    return save_profiles(*read_datasets(spark, path), output, dataset_names)


def profile_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Profile each TSV file using its own header, and write to `output`, which must not exist."""
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    listing = list_files(spark, folder)
    dataset_names = listing.frame.selectExpr("file_name AS dataset")
    saved = save_profiles(*parse_files(listing), output, dataset_names)
    return saved.withColumnRenamed("dataset", "file_name")


def count_folder_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value counts for every column in a folder of TSV files."""
    values = count_collection_values(
        *read_datasets(spark, folder), BY_POSITION_AND_NAME
    )
    return values.withColumnRenamed("dataset", "file_name")


def save_dictionaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean a folder of term lists and save them as one dictionary table."""
    return save(read_terms(spark, folder), output)


def read_lexicon(spark: SparkSession, folder: str) -> Measured:
    """Build a lexicon from the term lists and code list in a folder.

    Logs a warning if a list required by a detector is missing or empty, since it matches nothing.
    """
    required = set(TYPE_BY_DICTIONARY)
    term_lists = read_term_lists(spark, folder).filter(
        F.col("dict_name").isin(*required)
    )
    terms = materialize_with_stats(
        extract_term_entries(term_lists), names=F.collect_set("dict_name")
    )
    codes = read_codes(spark, folder)
    if missing := sorted(required - set(terms.figures["names"])) + [CODE_LIST] * (
        codes is None
    ):
        file_names = ", ".join(f"{name}.csv" for name in missing)
        logger.warning(
            "%s lacks these lists, so their terms count as OTHER: %s",
            folder,
            file_names,
        )
    return build_lexicon(terms.frame, codes)


def check_dictionaries(
    values: DataFrame, folder: str, strict: bool = True
) -> DataFrame:
    """Report the status of every list required by the columns or present in the folder.

    If `strict` is set, raise `MissingListError` naming all missing or empty required lists.
    """
    spark = values.sparkSession
    term_lists = read_term_lists(spark, folder, beside_codes=True)
    missing = F.expr(
        "sort_array(collect_list(IF(status = 'MISSING', list_name, NULL)))"
    )
    report = materialize_with_stats(
        get_list_status(term_lists, read_codes(spark, folder), values), missing=missing
    )
    if strict and report.figures["missing"]:
        raise MissingListError(f"{folder} lacks {', '.join(report.figures['missing'])}")
    return report.frame


def profile_listed_columns(
    spark: SparkSession,
    manifests_path: str,
    columns_dir: str,
    dictionaries_dir: str,
    output: str,
    strict: bool = True,
) -> DataFrame:
    """Write a semantic profile, `DATASET.COLUMN.json`, for each column file in the manifests.

    Existing profiles of other columns in `output` are preserved. Missing files are reported in a
    per-run folder under `output/_runs`. A malformed line fails the job if `strict` is set;
    otherwise it is quarantined in that folder and skipped.
    """
    run_dir = f"{output}/_runs/{uuid.uuid4().hex}"
    listing = list_files(spark, columns_dir)
    latest_files = manifest_files.select_latest_files(
        _reconcile_manifests(spark, manifests_path, listing, run_dir)
    )
    selected_files = Listing.of(
        listing.folder, latest_files.join(listing.frame, "file_name")
    )
    lines = scan_column_files(selected_files)
    quarantined = quarantine_bad_lines(
        lines, None if strict else f"{run_dir}/quarantine"
    )

    raw_profiles = build_semantic_profiles(
        lines.filter("problem IS NULL"), read_lexicon(spark, dictionaries_dir)
    )
    bad_line_counts = quarantined.groupBy("file_name").agg(
        F.expr("count(*) AS bad_lines")
    )
    joined = selected_files.frame.join(bad_line_counts, "file_name", "left").join(
        raw_profiles, list(BY_NAME), "left"
    )
    array_columns = ("semantic_types", "type_cells", "predicted_labels")
    with_defaults = joined.selectExpr(
        *BY_NAME,
        "file_name",
        "coalesce(bad_lines, 0) AS bad_lines",
        *(f"coalesce({name}, array()) AS {name}" for name in array_columns),
    )
    profiles = checkpoint(
        with_defaults.withColumn("header_labels", extract_header_labels("column_name"))
    )
    save_semantic_profiles(profiles, output)
    return profiles


def _reconcile_manifests(
    spark: SparkSession, manifests_path: str, listing: Listing, run_dir: str
) -> DataFrame:
    entries = manifest_files.read_manifests(spark, manifests_path)
    reconciled = manifest_files.reconcile(entries, listing.frame)
    statuses = materialize_with_stats(
        reconciled, missing=F.expr("count_if(status = 'MISSING')")
    )
    if missing_count := statuses.figures["missing"]:
        report_path = f"{run_dir}/missing_files"
        write_csv(
            statuses.frame.filter("status = 'MISSING'").select("file_name"), report_path
        )
        logger.warning(
            "%d listed files are not in %s; see %s",
            missing_count,
            listing.folder,
            report_path,
        )
    return statuses.frame
