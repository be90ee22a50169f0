"""Jobs that update stored results incrementally, without a full recompute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.literals import sql_array
from colsight.functions.routing import SEMANTIC_TYPES
from colsight.operators.cells import BY_POSITION, count_collection_values
from colsight.operators.classify import route_columns
from colsight.operators.detectors import DETECTORS
from colsight.operators.dictionaries import CODE_LIST
from colsight.operators.semantic import build_semantic_profiles
from colsight.sinks.keyed_table import KeyedTable
from colsight.workspace import Measured, checkpoint

VALUE_KEYS = (*BY_POSITION, "cell_value")


def merge_delivery(
    table: KeyedTable, headers: DataFrame, records: DataFrame, delivery_id: str
) -> bool:
    """Add a new delivery's value counts to a table keyed by `VALUE_KEYS`.

    Reads only the buckets of the delivered datasets and upserts only the delivered values.
    The merge is idempotent: a previously merged `delivery_id` is skipped, so retries are safe.
    Returns whether the delivery was merged.
    """
    if table.has(delivery_id):
        return False
    incoming = count_collection_values(headers, records, BY_POSITION)
    counts = incoming.withColumn("added", F.col("freq"))
    if table.exists():
        counts = checkpoint(counts)
        existing = table.matching(counts, VALUE_KEYS).selectExpr(
            *VALUE_KEYS, "freq", "0L AS added"
        )
        counts = (
            counts.unionByName(existing)
            .groupBy(*VALUE_KEYS)
            .agg(F.expr("sum(freq) AS freq"), F.expr("sum(added) AS added"))
        )
    table.upsert(counts.withColumn("delivery", F.lit(delivery_id)), delivery_id)
    return True


def get_delivery_outcomes(table: KeyedTable, delivery_id: str) -> DataFrame:
    """Return the stored counts with the latest delivery's `added` count and merge `outcome`."""
    added = F.when(F.col("delivery") == delivery_id, F.col("added")).otherwise(0)
    outcome = "CASE added WHEN 0 THEN 'UNCHANGED' WHEN freq THEN 'INSERTED' ELSE 'UPDATED' END"
    counts = table.read().withColumn("added", added)
    return counts.selectExpr(*VALUE_KEYS, "freq", "added", f"{outcome} AS outcome")


def store_semantic_profiles(
    table: KeyedTable, values: DataFrame, lexicon: Measured, revision: str
) -> None:
    """Overwrite a name-keyed table with all column profiles and the dictionary `revision`."""
    profiles = build_semantic_profiles(values, lexicon)
    table.replace(profiles.withColumn("revision", F.lit(revision)), revision)


def refresh_semantic_profiles(
    table: KeyedTable,
    values: DataFrame,
    lexicon: Measured,
    revision: str,
    changed: Sequence[str],
) -> None:
    """Re-profile only the columns with a candidate type that depends on a `changed` dictionary."""
    affected_types = [
        name
        for name in SEMANTIC_TYPES
        if set(changed) & set(DETECTORS[name].dictionaries)
        or (CODE_LIST in changed and DETECTORS[name].uses_codes)
    ]
    affected_values = route_columns(values).filter(
        f"arrays_overlap(candidates, {sql_array(affected_types)})"
    )
    profiles = build_semantic_profiles(affected_values, lexicon)
    table.upsert(profiles.withColumn("revision", F.lit(revision)), revision)
