"""Jobs that classify and label the extracted columns and run diagnostics on the results."""

from pyspark.sql import DataFrame, SparkSession

from colsight.operators import classify, diagnostics
from colsight.operators.cells import BY_NAME
from colsight.operators.semantic import (
    build_semantic_profiles,
    aggregate_values_by_type,
)
from colsight.plans import inputs
from colsight.sinks.documents import save_semantic_profiles
from colsight.sources.manifests import parse_manifest_entries, reconcile
from colsight.sources.portal import load_table
from colsight.workspace import (
    checkpoint,
    new_scratch_path,
    save,
    repartition_small_scan,
)


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manifests with the column files, marking each file ready, missing or unlisted."""
    entries = parse_manifest_entries(load_table(spark, data_dir, "manifests"))
    return reconcile(entries, load_table(spark, data_dir, "column_files")).drop(
        "last_listing"
    )


def route_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate semantic types suggested by each column's name, in priority order."""
    return classify.route_columns(
        inputs.load_extracts(spark, data_dir).select(*BY_NAME).distinct()
    )


def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each value the first of its column's candidate semantic types that it matches."""
    values = inputs.load_extract_values(spark, data_dir)
    classified = classify.classify_values(values, inputs.load_lexicon(spark, data_dir))
    return classified.selectExpr(
        *BY_NAME, "cell_value", "semantic_type", "freq AS cells"
    )


def semantic_profile_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each column's semantic type counts and labels, and save `<dataset>.<column>.json`.

    Rerunning the job overwrites the documents.
    """
    semantic_profiles = build_semantic_profiles(
        inputs.load_extracts(spark, data_dir), inputs.load_lexicon(spark, data_dir)
    )
    profiles = checkpoint(semantic_profiles)
    save_semantic_profiles(
        profiles, output or new_scratch_path(spark, "semantic-profiles")
    )
    return profiles


def values_by_semantic_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the observed values of each semantic type and save them partitioned by type."""
    values_by_type = aggregate_values_by_type(_load_classified_values(spark, data_dir))
    # Rebalance so that a small partition is written as one file and a large one is split.
    return save(
        values_by_type.hint("rebalance", "semantic_type"),
        output,
        partition_by=["semantic_type"],
    )


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most widespread unmatched values across each label's columns."""
    return diagnostics.find_unmatched_values(
        _load_classified_values(spark, data_dir), BY_NAME
    )


def misplaced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that were probably entered in the wrong column of their dataset."""
    lexicon = inputs.load_lexicon(spark, data_dir)
    classified = classify.classify_candidates(
        inputs.load_extracts(spark, data_dir), BY_NAME, lexicon
    )
    return diagnostics.find_misplaced_values(classified, lexicon)


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure detector ambiguity by counting, for each pair of types, the values matching both."""
    values = repartition_small_scan(inputs.load_extracts(spark, data_dir), "cell_value")
    return diagnostics.compute_type_overlap(
        values, inputs.load_lexicon(spark, data_dir)
    )


def label_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label columns by trying every detector, to find those that a misleading name hides."""
    values = repartition_small_scan(inputs.load_extracts(spark, data_dir), "cell_value")
    return diagnostics.infer_labels_from_content(
        values, BY_NAME, inputs.load_lexicon(spark, data_dir)
    )


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the semantic types that frequently co-occur in a dataset."""
    profiles = build_semantic_profiles(
        inputs.load_extracts(spark, data_dir), inputs.load_lexicon(spark, data_dir)
    )
    return diagnostics.find_frequent_label_sets(profiles)


def _load_classified_values(spark: SparkSession, data_dir: str) -> DataFrame:
    values = inputs.load_extracts(spark, data_dir)
    return classify.classify_candidates(
        values, BY_NAME, inputs.load_lexicon(spark, data_dir)
    )
