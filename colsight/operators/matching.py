"""Exact, token, fuzzy and substring joins between values and dictionaries.

`values` has distinct rows with a `cell_value`, and `terms` has distinct (dict_name, term) rows.
Each join returns the matching rows once per dictionary, so frequencies are never counted twice.
If `values` has a `dict_name` column, each row is matched against that dictionary only.
All four are equi-joins, which avoids comparing each value with a whole dictionary.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.functions.similarity import (
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    lcs_length_sql,
    segment_key_sql,
    fuzzy_match_sql,
)
from colsight.functions.text import fold, char_ngrams, squash, tokenize
from colsight.operators.dictionaries import SQUASHED_DICTIONARY
from colsight.operators.joins import lookup_join
from colsight.workspace import Measured, materialize_with_stats

MIN_FRAGMENT_LENGTH = 5


def match_exact(
    values: DataFrame, terms: DataFrame, normalize: Callable[[Column], Column] = fold
) -> DataFrame:
    """Return rows whose normalized value is a term, also applying `squash` for `SQUASHED_DICTIONARY`."""
    text = normalize(F.col("cell_value"))
    probes = values.select(
        "*", F.posexplode(F.array(text, squash(text))).alias("squashed", "key")
    )
    index = terms.selectExpr(
        "dict_name",
        f"int(dict_name = '{SQUASHED_DICTIONARY}') AS squashed",
        "term AS key",
    )
    matches = lookup_join(probes, index, ["squashed", *_get_join_keys(values)])
    return matches.select(*_get_match_columns(values))


def match_tokens(values: DataFrame, terms: DataFrame) -> DataFrame:
    """Return rows where any uppercased token is a term. `all_known` is true if all tokens match."""
    tokenized = values.withColumn(
        "words", F.array_distinct(tokenize(F.upper("cell_value")))
    )
    with_counts = tokenized.selectExpr("*", "size(words) AS word_count")
    probes = with_counts.selectExpr(
        *values.columns, "word_count", "explode_outer(words) AS key"
    )
    matches = lookup_join(
        probes, terms.selectExpr("dict_name", "term AS key"), _get_join_keys(values)
    )
    return matches.groupBy(*_get_match_columns(values)).agg(
        F.expr("count(*) = max(word_count) AS all_known")
    )


def match_fuzzy(
    values: DataFrame, terms: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return rows that fuzzy-match a term, with the `best_term` and its rounded `score`.

    Ties between terms are broken by code-point order.
    """
    index = materialize_index(build_segment_index(terms, config))
    probes = (
        _filter_by_length(values, index, config.min_length, config.band)
        .selectExpr(
            "*", "length(cell_value) AS m", f"{config.piece_count('m')} AS pieces"
        )
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr(
            "*", f"{segment_key_sql('cell_value', 'm', 'pieces', 'piece')} AS key"
        )
    )
    match_args = ("cell_value", "term", "slack")
    matches = lookup_join(probes, index, _get_join_keys(values)).filter(
        fuzzy_match_sql(*match_args)
    )
    scored = matches.selectExpr(
        "*", f"200D * {lcs_length_sql(*match_args)} / (m + length(term)) AS score"
    )
    columns = _get_match_columns(values)
    best_matches = scored.groupBy(*columns).agg(
        F.expr("min(struct(-score AS deficit, term)) AS best")
    )
    return best_matches.selectExpr(
        *columns, "best.term AS best_term", "int(round(-best.deficit)) AS score"
    )


def match_fragments(
    values: DataFrame, terms: DataFrame, min_length: int = MIN_FRAGMENT_LENGTH
) -> DataFrame:
    """Return rows whose value is a substring of a term, with `term_count` and `shortest_term`."""
    index = materialize_index(build_ngram_index(terms, min_length))
    key = f"{first_ngram_sql('cell_value', min_length)} AS key"
    probes = _filter_by_length(values, index, min_length).selectExpr("*", key)
    candidates = lookup_join(probes, index, _get_join_keys(values))
    return (
        candidates.filter("contains(term, cell_value)")
        .groupBy(*_get_match_columns(values))
        .agg(
            F.expr("count(*) AS term_count"),
            F.expr("min(struct(length(term), term)).term AS shortest_term"),
        )
    )


def flag_matches(values: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row of `values` exactly once, with `matched` set if it appears in `matches`."""
    flags = matches.select(
        F.struct(*values.columns).alias("row"), F.lit(True).alias("matched")
    )
    keyed = values.withColumn("row", F.struct(*values.columns))
    return (
        keyed.join(flags.distinct(), "row", "left")
        .drop("row")
        .fillna({"matched": False})
    )


def build_segment_index(
    terms: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Index each term by the `key` of every segment that a misspelling could leave unchanged.

    `n` is the term length, `m` the misspelling's length and `shift` the segment offset due to edits.
    """
    shifted_term = "IF(shift < 0, space(-shift) || term, substring(term, shift + 1))"
    key = segment_key_sql(shifted_term, "m", "pieces", "piece")
    return (
        terms.selectExpr("dict_name", "term", "length(term) AS n")
        .selectExpr(
            "*", f"explode(sequence(n - {config.band}, n + {config.band})) AS m"
        )
        .withColumn("pieces", F.expr(config.piece_count("m")))
        .withColumn("slack", F.expr(config.slack("m", "n")))
        .filter(f"m >= {config.min_length} AND slack >= greatest(0, m - n)")
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr("*", "explode(sequence(-slack, slack + n - m)) AS shift")
        # Safe to prune: at least one unchanged segment has no more edits than segments on each side.
        .filter("abs(shift) <= piece AND abs(n - m - shift) < pieces - piece")
        .selectExpr("dict_name", "term", f"{key} AS key", "slack")
    )


def build_ngram_index(terms: DataFrame, length: int = MIN_FRAGMENT_LENGTH) -> DataFrame:
    """Build an inverted index of terms, keyed by character n-grams of the given `length`."""
    return terms.select(
        "dict_name", "term", F.explode(char_ngrams("term", length)).alias("key")
    )


def first_ngram_sql(value: str, length: int = MIN_FRAGMENT_LENGTH) -> str:
    """Return SQL for the first n-gram, a `build_ngram_index` key of every term containing `value`."""
    return f"substring({value}, 1, {length})"


def materialize_index(index: DataFrame) -> Measured:
    """Materialize an index and record its `longest` term length, used to prune candidate values."""
    return materialize_with_stats(
        index, longest=F.expr("coalesce(max(length(term)), 0)")
    )


def _filter_by_length(
    values: DataFrame, index: Measured, min_length: int, tolerance: int = 0
) -> DataFrame:
    """Drop values that are too short or too long to match any term in the index."""
    max_length = index.figures["longest"] + tolerance
    return values.filter(f"length(cell_value) BETWEEN {min_length} AND {max_length}")


def _get_join_keys(values: DataFrame) -> list[str]:
    return ["dict_name", "key"] if "dict_name" in values.columns else ["key"]


def _get_match_columns(values: DataFrame) -> list[str]:
    return list(dict.fromkeys([*values.columns, "dict_name"]))
