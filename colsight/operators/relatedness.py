"""Find related columns and datasets based on overlapping values and column names."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.functions.text import ALPHANUMERIC
from colsight.operators import set_joins
from colsight.operators.cells import BY_NAME
from colsight.operators.graph import (
    connected_components,
    find_nearest_labels,
    propagate_to_neighbors,
)
from colsight.operators.joins import lookup_join
from colsight.workspace import checkpoint

# Columns with fewer distinct values overlap by chance.
MIN_VALUES = 20
JOIN_CONTAINMENT_THRESHOLD = Fraction(9, 10)
NEAR_DUPLICATE_SIMILARITY = Fraction(7, 10)
EDGE_SIMILARITY = Fraction(1, 2)
MIN_SHARED_NAMES = 3
HEADER_SIMILARITY = Fraction(4, 5)


def find_joinable_columns(
    values: DataFrame,
    threshold: Fraction = JOIN_CONTAINMENT_THRESHOLD,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Return cross-dataset column pairs whose distinct-value containment is at least `threshold`."""
    family = _build_value_sets(values, ceil(threshold * min_values))
    pairs = set_joins.expand_owner_pairs(
        family, set_joins.contained_sets(family, threshold)
    )
    return pairs.filter(
        f"size >= {min_values} AND dataset != other_dataset"
    ).selectExpr(
        *BY_NAME,
        "other_dataset",
        "other_column_name AS other_column",
        "shared AS shared_values",
        "shared / size AS containment",
        "jaccard",
    )


def find_similar_columns(
    values: DataFrame,
    threshold: Fraction = NEAR_DUPLICATE_SIMILARITY,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Return near-duplicate column pairs by Jaccard similarity. A few pairs may be missed.

    The similarity is exact for columns of up to 4,096 values. For larger columns the error is a
    few hundredths, so pairs within that margin below `threshold` may also be returned.
    """
    family = _build_value_sets(values, min_values)
    pairs = set_joins.approx_similar_sets(family, threshold)
    return set_joins.expand_unordered_owner_pairs(family, pairs).selectExpr(
        *BY_NAME,
        "other_dataset",
        "other_column_name AS other_column",
        "jaccard AS similarity_estimate",
    )


def find_similar_headers(
    headers: DataFrame,
    threshold: Fraction = HEADER_SIMILARITY,
    min_shared: int = MIN_SHARED_NAMES,
) -> DataFrame:
    """Return dataset pairs with similar sets of column names, ignoring order, case and separators."""
    family = _build_name_sets(headers, min_shared)
    pairs = set_joins.expand_unordered_owner_pairs(
        family, set_joins.similar_sets(family, threshold)
    )
    return pairs.filter(f"shared >= {min_shared}").selectExpr(
        "dataset AS dataset_a",
        "other_dataset AS dataset_b",
        "int(shared) AS shared_names",
        "jaccard",
    )


def find_header_families(headers: DataFrame) -> DataFrame:
    """Cluster datasets by header similarity, dropping singletons. `family` is the first member."""
    clustered = _cluster_by_similarity(
        _build_name_sets(headers, MIN_SHARED_NAMES), HEADER_SIMILARITY
    )
    return clustered.filter("size > 1").selectExpr("first.dataset AS family", "dataset")


def plain_name(name: Column | str) -> Column:
    """Normalize a column name by uppercasing it and removing non-alphanumeric characters."""
    return F.regexp_replace(F.upper(name), f"[^{ALPHANUMERIC}]+", "")


def find_domains(
    values: DataFrame,
    threshold: Fraction = EDGE_SIMILARITY,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Cluster columns by value overlap and return each with its cluster's first member and size."""
    clustered = _cluster_by_similarity(_build_value_sets(values, min_values), threshold)
    return (
        values.select(*BY_NAME)
        .distinct()
        .join(clustered, list(BY_NAME), "left")
        .selectExpr(
            *BY_NAME,
            "coalesce(first.dataset, dataset) AS domain_dataset",
            "coalesce(first.column_name, column_name) AS domain_column",
            "coalesce(size, 1) AS domain_size",
        )
    )


def propagate_labels(
    values: DataFrame,
    ground_truth: DataFrame,
    threshold: Fraction = EDGE_SIMILARITY,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Assign each column the first ground-truth label of the nearest labeled column, `hops` edges away."""
    family = _build_value_sets(values, min_values)
    known_labels = ground_truth.filter("size(labels) > 0").selectExpr(
        "dataset AS upper_dataset",
        "column_name AS upper_name",
        "labels[0] AS own_label",
    )
    columns = (
        values.select(*BY_NAME).distinct().join(family.owners, list(BY_NAME), "left")
    )
    normalized = columns.selectExpr(
        "*", "upper(dataset) AS upper_dataset", "upper(column_name) AS upper_name"
    )
    labeled = checkpoint(
        normalized.join(known_labels, ["upper_dataset", "upper_name"], "left")
    )
    seeds = (
        labeled.dropna().groupBy("set_id").agg(F.min("own_label")).toDF("node", "label")
    )
    # An oversized bucket's hub has its smallest label, so skipped edges cannot yield a better one.
    edges = checkpoint(
        _build_similarity_edges(
            family, threshold, hubs=seeds.toDF("set_id", "preference")
        )
    )
    # Columns with the same value set as a seed count as one hop away, like the seed's neighbors.
    one_hop_labels = propagate_to_neighbors(edges, seeds)
    nearest_labels = find_nearest_labels(edges, one_hop_labels).toDF(
        "set_id", "label", "hops"
    )
    return lookup_join(labeled, nearest_labels, ["set_id"], "left").selectExpr(
        *BY_NAME,
        "coalesce(own_label, label) AS label",
        "nvl2(own_label, 0, hops + 1) AS hops",
    )


def _cluster_by_similarity(
    family: set_joins.SetFamily, threshold: Fraction
) -> DataFrame:
    """Return each set owner with the `first` owner and `size` of its connected component."""
    edges = _build_similarity_edges(
        family, threshold, hubs=family.sets.selectExpr("set_id", "0 AS preference")
    )
    components = connected_components(edges).toDF("set_id", "component")
    owner_components = lookup_join(family.owners, components, ["set_id"], "left")
    members = owner_components.selectExpr(
        *family.keys, "coalesce(component, set_id) AS chain"
    )
    clusters = members.groupBy("chain").agg(
        F.min(F.struct(*family.keys)).alias("first"), F.expr("count(*) AS size")
    )
    return lookup_join(members, clusters, ["chain"])


def _build_name_sets(headers: DataFrame, min_names: int) -> set_joins.SetFamily:
    raw_names = headers.select("dataset", F.explode("column_names").alias("name"))
    names = raw_names.select("dataset", plain_name("name").alias("member")).filter(
        "member != ''"
    )
    return set_joins.build_set_family(names, ["dataset"], min_names)


def _build_value_sets(values: DataFrame, min_values: int) -> set_joins.SetFamily:
    members = values.filter("cell_value != ''").selectExpr(
        *BY_NAME, "cell_value AS member"
    )
    return set_joins.build_set_family(members, BY_NAME, min_values)


def _build_similarity_edges(
    family: set_joins.SetFamily, threshold: Fraction, hubs: DataFrame
) -> DataFrame:
    pairs = set_joins.find_similarity_edges(family, threshold, hubs)
    return pairs.selectExpr("set_id AS node", "other_set_id AS neighbor")
