"""Unsupervised clustering of columns by their generic profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.literals import to_sql_array
from colsight.operators.inference import (
    CELL_CLASSES,
    build_class_count_aggs,
    infer_types,
)
from colsight.workspace import materialize_with_stats

DEFAULT_NUM_CLUSTERS = 8
_FEATURE_COLUMNS = (*CELL_CLASSES, "distinct_values")


def cluster_profiles(
    values_df: DataFrame,
    keys: Sequence[str],
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Return each column's k-means `cluster` and its `squared_distance` from the centroid.

    A column's feature vector holds its fractions of empty, integer, real, date and text cells and
    its distinct value ratio.
    """
    counts_df = (
        infer_types(values_df)
        .groupBy(*keys)
        .agg(
            F.expr("sum(freq) AS cells"),
            F.expr("count(*) AS distinct_values"),
            *build_class_count_aggs("freq"),
        )
    )
    feature_vector = to_sql_array(
        f"coalesce({name} / cells, 0)" for name in _FEATURE_COLUMNS
    )
    features = materialize_with_stats(
        counts_df.selectExpr(*keys, f"{feature_vector} AS point")
    )
    if not features.rows:
        return features.frame.selectExpr(
            *keys, "0 AS cluster", "0D AS squared_distance"
        )

    kmeans = KMeans(
        k=num_clusters, featuresCol="point", predictionCol="cluster", seed=seed
    )
    clustered_df = (
        kmeans.setMaxIter(100)
        .setTol(1e-3)
        .fit(features.frame)
        .transform(features.frame)
    )
    dimensions = range(len(_FEATURE_COLUMNS))
    centroid = to_sql_array(f"avg(point[{dim}])" for dim in dimensions)
    centroids_df = clustered_df.groupBy("cluster").agg(F.expr(f"{centroid} AS center"))
    squared_distance = " + ".join(
        f"pow(point[{dim}] - center[{dim}], 2)" for dim in dimensions
    )
    # There are at most `num_clusters` centroids, so they are always small enough to broadcast.
    joined_df = clustered_df.join(F.broadcast(centroids_df), "cluster")
    return joined_df.selectExpr(
        *keys, "cluster", f"{squared_distance} AS squared_distance"
    )
