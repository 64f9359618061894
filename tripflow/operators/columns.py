"""Control where Spark evaluates expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPUTED = "computed_once"


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters reference them.

    After ``withColumns``, predicate pushdown inlines a column's full expression into every filter
    that uses it. A generator that yields exactly one row acts as an optimization barrier and
    prevents this. Filters on other columns are still pushed down to the scan.
    """
    # Project first: unlike a generator, a projection evaluates a common subexpression once, in its own codegen method.
    projected = df.withColumn(
        _COMPUTED, F.struct(*[column.alias(name) for name, column in columns.items()])
    )
    return projected.select("*", F.inline(F.array(_COMPUTED))).drop(_COMPUTED)
