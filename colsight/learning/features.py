"""Extract features from values, column names and whole columns into a `traits` array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.functions.text import ALPHANUMERIC, fold, char_ngrams, shape, tokenize
from colsight.operators.joins import lookup_join
from colsight.workspace import num_tasks_for_frame

# Hashing features into this many buckets bounds the size of a model and of a column's features.
NUM_HASH_BUCKETS = 2**14
# A feature shared by all of a column's values is repeated this many times, rarer ones less often.
_MAX_FEATURE_REPEATS = 8
# Columns with more values than this are chunked so that multiple tasks count their features.
VALUES_PER_PIECE = 100_000


def with_value_features(values_df: DataFrame, with_grams: bool = True) -> DataFrame:
    """Add format, size, token and optional trigram features for each non-empty `cell_value`."""
    normalised_text = F.translate(fold("cell_value"), "012345678", "9" * 9)
    tokenized_df = values_df.select("*", normalised_text.alias("text")).select(
        "*", tokenize("text").alias("words"), shape("text").alias("format")
    )
    base_features = """array(
        'format ' || format,
        'case ' || (upper(cell_value) = cell_value),
        'size ' || least(size(words), 6) || ' ' || int(3 * log2(1 + length(text))),
        'first ' || coalesce(get(words, 0), ''),
        'last ' || coalesce(get(words, size(words) - 1), ''),
        'ending ' || right(text, 3))"""
    ngram_features = (
        [char_ngrams(F.expr("'^' || text || '$'"), 3)] if with_grams else []
    )
    features = F.concat(
        F.expr(base_features), F.array_distinct("words"), *ngram_features
    )
    return tokenized_df.select(*values_df.columns, features.alias("traits"))


def with_name_features(columns_df: DataFrame) -> DataFrame:
    """Add character n-gram features for each `column_name`, ignoring case and separators.

    Suffixes get extra weight, since a name's last word usually indicates what the column holds.
    """
    normalised_name = F.regexp_replace(
        F.upper("column_name"), f"[^{ALPHANUMERIC}]+", ""
    )
    suffixes = F.expr("transform(sequence(2, 12), n -> right(letters, n) || '$')")
    features = F.concat(char_ngrams("letters", 3), char_ngrams("letters", 5), suffixes)
    return columns_df.withColumn("letters", normalised_name).select(
        *columns_df.columns, features.alias("traits")
    )


def build_column_features(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate value features per column, repeated in proportion to sqrt(relative frequency)."""
    filled_df = values_df.withColumn("cell_value", F.coalesce("cell_value", F.lit("")))
    if (num_tasks := num_tasks_for_frame(values_df)) > 1:
        chunked_df = _with_column_chunks(filled_df, keys).repartition(
            num_tasks, *keys, "piece"
        )
        partial_counts_df = _count_feature_buckets(
            chunked_df, [*keys, "piece"]
        ).repartition(num_tasks, *keys)
        bucket_counts_df = partial_counts_df.groupBy(*keys, "slot").agg(
            F.expr("sum(count) AS count")
        )
    else:
        bucket_counts_df = _count_feature_buckets(filled_df, keys)
    columns_df = bucket_counts_df.groupBy(*keys).agg(
        F.expr("collect_list(struct(slot, count)) AS slots"),
        F.expr("max(count) AS most"),
    )
    num_repeats = f"int(round({_MAX_FEATURE_REPEATS} * sqrt(entry.count / most)))"
    features = f"flatten(transform(slots, entry -> array_repeat(string(entry.slot), {num_repeats})))"
    return columns_df.selectExpr(*keys, f"{features} AS traits")


def _count_feature_buckets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    features_df = with_value_features(values_df, with_grams=False)
    extra_features = "array('value', 'count ' || int(log10(freq)))"
    exploded_df = features_df.selectExpr(
        *keys, f"explode(concat(traits, {extra_features})) AS trait"
    )
    return exploded_df.groupBy(*keys, _feature_bucket("trait")).count()


def _with_column_chunks(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash-based salt, `piece`, to split large columns into chunks; most have one chunk."""
    chunk_counts_df = values_df.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {VALUES_PER_PIECE}) AS pieces")
    )
    joined_df = lookup_join(
        values_df, chunk_counts_df.filter("pieces > 1"), keys, "left"
    )
    salt = "pmod(xxhash64(cell_value), coalesce(pieces, 1)) AS piece"
    return joined_df.select(*values_df.columns, F.expr(salt))


def _feature_bucket(feature_col: str) -> Column:
    return F.expr(f"pmod(hash({feature_col}), {NUM_HASH_BUCKETS}) AS slot")
