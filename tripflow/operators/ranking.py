"""Select the top-k rows of a DataFrame or of each group, with their rank in the ``place`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.common import ColumnOrName
from tripflow.operators.joins import size_aware_join, partition_salt, salt_count
from tripflow.sources.workspace import checkpoint


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task emits only its local top ``k``, which avoids a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` rows of each group; ties in ``order_by`` are broken arbitrarily.

    Spark applies the limit before the shuffle too, for ``k`` up to its
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a group receives ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_per_group_with_ties(
    df: DataFrame, group_cols: Sequence[str], value: str, k: int = 1
) -> DataFrame:
    """Return the rows ranked in the top ``k`` of their group by descending ``value``; ties share a rank.

    A single rank window would send every tied row of a group to one task, and ties are unbounded. Rows
    are therefore ranked within salted subgroups. The remaining candidates determine the top values, and a join
    selects the rows that have them. Null keys form their own group; rows with a null ``value`` are excluded.
    """
    salted = df.filter(F.isnotnull(value)).withColumn(
        "salt", partition_salt(salt_count(df.sparkSession))
    )
    local_rank = F.rank().over(
        Window.partitionBy(*group_cols, "salt").orderBy(F.desc(value))
    )
    candidates = checkpoint(
        salted.withColumn("place", local_rank)
        .filter(F.col("place") <= k)
        .select(*df.columns)
    )
    top_candidates = top_per_group(candidates, group_cols, [F.desc(value)], k)
    top_values = top_candidates.groupBy(*group_cols, value).agg(
        F.min("place").alias("place")
    )
    return size_aware_join(
        candidates, top_values, [*group_cols, value], null_safe=True
    ).select(*df.columns, "place")
