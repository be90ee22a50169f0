"""Build a column catalog and a searchable inverted index for a collection of datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.literals import sql_array
from colsight.functions.text import tokenize
from colsight.functions.value_types import VALUE_TYPES
from colsight.operators.cells import BY_POSITION, BY_POSITION_AND_NAME
from colsight.operators.classify import classify_values, detect_types
from colsight.operators.inference import (
    CELL_CLASSES,
    build_class_count_aggs,
    infer_types,
)
from colsight.operators.joins import lookup_join
from colsight.operators.ranking import with_preceding_sums
from colsight.operators.semantic import predict_labels
from colsight.workspace import Measured


def column_catalog(
    columns_df: DataFrame, values_df: DataFrame, lexicon: Measured
) -> DataFrame:
    """Compute each column's completeness, `main_type` and labels in one pass over its value counts.

    Values are uppercased before classification because casing in raw datasets is inconsistent.
    """
    typed_df = infer_types(values_df).withColumnRenamed("cell_value", "spelling")
    classified_df = classify_values(
        typed_df.withColumn("cell_value", F.upper("spelling")), lexicon
    )
    counts_df = classified_df.groupBy(*BY_POSITION, "priority", "semantic_type").agg(
        F.expr("sum(freq) AS cells"),
        F.expr("count(*) AS spellings"),
        *build_class_count_aggs("freq"),
    )
    type_counts_sql = ", ".join(
        f"sum({name})" for name in CELL_CLASSES if name != "empty_cells"
    )
    labels_sql = (
        "sort_array(collect_list(IF(is_label, struct(priority, semantic_type), NULL)))"
    )
    summary_df = (
        predict_labels(counts_df, BY_POSITION)
        .groupBy(*BY_POSITION, "matched_cells")
        .agg(
            F.expr("sum(cells - empty_cells) AS non_empty_cells"),
            F.expr("sum(empty_cells) AS empty_cells"),
            F.expr("sum(spellings) AS distinct_values"),
            F.expr(f"array({type_counts_sql}) AS typed_cells"),
            F.expr(f"{labels_sql}.semantic_type AS predicted_labels"),
        )
    )
    main_type_index_sql = (
        "int(array_position(typed_cells, nullif(array_max(typed_cells), 0)))"
    )
    return (
        columns_df.join(summary_df, list(BY_POSITION), "left")
        .fillna(0)
        .selectExpr(
            *BY_POSITION_AND_NAME,
            "non_empty_cells",
            "empty_cells",
            "distinct_values",
            f"element_at({sql_array(VALUE_TYPES)}, {main_type_index_sql}) AS main_type",
            "matched_cells",
            "coalesce(predicted_labels, array()) AS predicted_labels",
        )
    )


def compute_bounding_boxes(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the bounding box, cell count and distinct value count of each column's coordinates."""
    points_df = detect_types(values_df, ["LAT_LON_CORD"]).selectExpr(
        "*",
        "CAST(regexp_extract_all(cell_value, '([-+.0-9]+)') AS array<double>) AS point",
    )
    return points_df.groupBy(*keys).agg(
        F.expr("sum(freq) AS cells"),
        F.expr("count(*) AS distinct_values"),
        F.expr("min(point[0]) AS south"),
        F.expr("max(point[0]) AS north"),
        F.expr("min(point[1]) AS west"),
        F.expr("max(point[1]) AS east"),
    )


def build_token_index(cells_df: DataFrame) -> DataFrame:
    """Build an inverted index counting the `cells` that contain each uppercased token per column."""
    token_col = F.explode(F.array_distinct(tokenize(F.upper("cell_value")))).alias(
        "token"
    )
    postings_df = cells_df.select(token_col, *BY_POSITION)
    return postings_df.groupBy("token", *BY_POSITION).agg(F.expr("count(*) AS cells"))


def summarize_tokens(index_df: DataFrame) -> DataFrame:
    """Return each token's cell, column and dataset counts, and the column where it occurs most."""
    dataset_stats_df = index_df.groupBy("token", "dataset").agg(
        F.expr("sum(cells) AS cells"),
        F.expr("count(*) AS column_count"),
        F.expr("min(struct(-cells, dataset, ordinal)) AS top"),
    )
    return dataset_stats_df.groupBy("token").agg(
        F.expr("sum(cells) AS cells"),
        F.expr("sum(column_count) AS column_count"),
        F.expr("count(*) AS dataset_count"),
        F.expr("min(top).dataset AS top_dataset"),
        F.expr("min(top).ordinal AS top_ordinal"),
    )


def search_index(index_df: DataFrame, query: str) -> DataFrame:
    """Return the datasets that contain every token in `query`, with their matching columns."""
    tokens_col = F.array_distinct(tokenize(F.upper(F.lit(query))))
    tokens = index_df.sparkSession.range(1).select(tokens_col).first()[0]
    hits_df = (
        index_df.filter(F.col("token").isin(tokens))
        .groupBy("dataset")
        .agg(
            F.expr("size(collect_set(token)) AS words_found"),
            F.expr("sort_array(collect_set(ordinal)) AS ordinals"),
            F.expr("sum(cells) AS mentions"),
        )
    )
    return hits_df.filter(F.col("words_found") == len(tokens)).drop("words_found")


def batch_search_index(index_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """For each distinct `search_text`, rank the datasets with a column containing all its tokens.

    A column's `score` is the minimum cell count across those tokens, and each dataset is ranked by
    its highest-scoring column. Only columns that contain a query's rarest token are checked for the
    remaining tokens, which avoids join fan-out on common tokens.
    """
    tokens_col = F.array_distinct(tokenize(F.upper("search_text"))).alias("words")
    tokenized_df = queries_df.select("search_text").distinct().select("*", tokens_col)
    token_counts_df = index_df.groupBy("token").count()
    query_tokens_df = lookup_join(
        tokenized_df.withColumn("token", F.explode("words")), token_counts_df, ["token"]
    )
    rarest_token_df = query_tokens_df.groupBy("search_text", "words").agg(
        F.expr("min(struct(count, token)).token AS token")
    )
    candidates_df = lookup_join(index_df, rarest_token_df, ["token"]).selectExpr(
        "search_text", *BY_POSITION, "size(words) AS wanted", "explode(words) AS token"
    )
    grouped = candidates_df.join(index_df, ["token", *BY_POSITION]).groupBy(
        "search_text", *BY_POSITION
    )
    column_hits_df = grouped.agg(
        F.expr("min(cells) AS cells"), F.expr("count(*) = max(wanted) AS has_all")
    )
    dataset_hits_df = (
        column_hits_df.filter("has_all")
        .groupBy("search_text", "dataset")
        .agg(
            F.expr("min(struct(-cells, ordinal)).ordinal AS ordinal"),
            F.expr("-max(cells) AS lowest_first"),
            F.expr("int(count(*)) AS hit_columns"),
        )
    )
    sort_cols = ["lowest_first", "dataset"]
    return with_preceding_sums(
        dataset_hits_df, sort_cols, ["search_text"], ahead=F.lit(1)
    ).selectExpr(
        "search_text",
        "dataset",
        "int(ahead + 1) AS rank",
        "ordinal",
        "-lowest_first AS score",
        "hit_columns",
    )
