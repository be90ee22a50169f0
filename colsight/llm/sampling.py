"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.operators.joins import lookup_join
from colsight.workspace import materialize_with_stats

# Texts are sampled per distinct label value, so a continuous label would give an unbounded sample.
MAX_GRADES = 256
_SAMPLING_HASH_RANGE = 2**40


def stratified_sample(
    df: DataFrame,
    label_col: str,
    rows_per_class: int,
    sample_key: Column,
    max_classes: int | None = None,
) -> tuple[DataFrame, dict]:
    """Return about `rows_per_class` rows per non-null label, and each label's total row count.

    Smaller classes are kept in full. Rows are selected by hashing `sample_key`, so the sample is
    independent of partitioning and needs no shuffle. Rows with the same key are selected together;
    the caller must deduplicate them if they would exceed the size bound. Raises `ValueError` if
    `max_classes` is set and the number of classes exceeds it.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    class_sizes = labelled.groupBy(label_col).count().orderBy(label_col)
    counts = dict(
        class_sizes.collect()
        if max_classes is None
        else class_sizes.take(max_classes + 1)
    )
    if max_classes is not None and len(counts) > max_classes:
        raise ValueError(f"{label_col} has more than {max_classes} distinct values.")
    fraction_entries = [
        F.lit(item)
        for value, count in counts.items()
        if count > rows_per_class
        for item in (value, rows_per_class / count)
    ]
    if not fraction_entries:
        return labelled, counts
    fraction = F.coalesce(
        F.try_element_at(F.create_map(*fraction_entries), F.col(label_col)), F.lit(1.0)
    )
    return (
        labelled.filter(
            F.pmod(F.xxhash64(sample_key), F.lit(_SAMPLING_HASH_RANGE))
            < fraction * _SAMPLING_HASH_RANGE
        ),
        counts,
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int
) -> tuple[DataFrame, dict]:
    """Return about `rows_per_class` distinct (`label`, `text`) rows per label, and label counts.

    Labels are sampled before the join to the documents on `doc_id`, so only sampled texts are
    shuffled. Null labels and ids are ignored; a text with two labels appears under both.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL"
    )
    sampled_labels, counts = stratified_sample(
        doc_labels, "label", rows_per_class, F.col("doc_id"), MAX_GRADES
    )
    joined = lookup_join(
        docs.select("doc_id", "text"), sampled_labels.distinct(), ["doc_id"]
    )
    texts = materialize_with_stats(
        joined.select("label", "text").distinct(), as_table=True
    )
    if texts.rows <= rows_per_class:
        return texts.frame, counts
    # Sample again, since one `doc_id` can match any number of texts.
    return (
        stratified_sample(texts.frame, "label", rows_per_class, F.col("text"))[0],
        counts,
    )
