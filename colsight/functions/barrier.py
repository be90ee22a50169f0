"""An optimizer barrier that prevents repeated evaluation of an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown.

    Pushing down a filter on a regular column inlines the column's expression. It is then
    re-evaluated for every reference and, below an aggregation, for every input row.
    """
    return F.explode(F.array(expr))
