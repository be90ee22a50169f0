"""Build duplicate groups from edges between equivalence classes of identical rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.operators.graph import connected_components
from colsight.operators.joins import lookup_join
from colsight.workspace import save


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `component` and its minimum id, `component_id`, for each `node` with duplicates.

    `nodes` has one row per `node`, with its number of `copies` and their minimum id, `first_id`.
    `edges` are (node, neighbor) pairs. Nodes with a single copy and no edges are excluded, which
    keeps the result small enough for a cheap lookup join.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    duplicates = joined.filter("copies > 1 OR component IS NOT NULL")
    members = save(
        duplicates.selectExpr(
            "node", "first_id", "coalesce(component, node) AS component"
        )
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(members, min_ids, ["component"]).select(
        "node", "component", "component_id"
    )
