"""Column profiling: missing and distinct value counts, skew, range and standard deviation.

Null, NaN and infinite values count as missing and are excluded from other statistics. Empty strings are not missing.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, TimestampNTZType

from tripflow.functions.common import is_finite
from tripflow.sources.tables import load_table


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count, min and max, plus mean and population stddev for numeric columns."""
    normalized = _normalize_columns(df)
    stat_exprs = []
    for field in normalized.schema:
        numeric_expr = f"double({field.name if isinstance(field.dataType, NumericType) else 'NULL'})"
        timestamp_expr = f"CAST({field.name if field.dataType == TimestampNTZType() else 'NULL'} AS timestamp_ntz)"
        stat_exprs.append(f"""struct(
                count(*) AS row_count, count(*) - count({field.name}) AS missing_values,
                min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number,
                avg({numeric_expr}) AS mean_number, stddev_pop({numeric_expr}) AS stddev_number,
                min({timestamp_expr}) AS min_time, max({timestamp_expr}) AS max_time
            )""")
    stats = normalized.agg(
        F.expr(f"array({', '.join(stat_exprs)})").alias("all")
    ).select(F.posexplode("all"))
    column_name, column_type = (
        F.lit(list(values))[F.col("pos")] for values in zip(*df.dtypes)
    )
    return stats.select(
        column_name.alias("column_name"), column_type.alias("column_type"), "col.*"
    )


def count_values(df: DataFrame) -> DataFrame:
    """Return each column's distinct count and top value frequency, omitting columns with only missing values.

    All columns are counted in one scan and one shuffle, using one grouping column per data type.
    """
    normalized = _normalize_columns(df)
    distinct_dtypes = list(dict.fromkeys(dtype for _, dtype in normalized.dtypes))
    row_exprs = [
        f"{index}, "
        + ", ".join(
            name if dtype == col_dtype else f"CAST(NULL AS {dtype})"
            for dtype in distinct_dtypes
        )
        for index, (name, col_dtype) in enumerate(normalized.dtypes)
    ]
    stacked = normalized.selectExpr(f"stack({len(row_exprs)}, {', '.join(row_exprs)})")
    name = F.lit(df.columns)[stacked[0]].alias("column_name")
    counts = (
        stacked.dropna(how="all", subset=stacked.columns[1:])
        .groupBy(*stacked.columns)
        .count()
    )
    return counts.groupBy(name).agg(
        F.count("*").alias("distinct_values"), F.max("count").alias("top_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Join the results of ``describe_columns`` and ``count_values`` into one row per column."""
    stats = describe_columns(df).drop("column_type")
    count_columns = [
        F.zeroifnull(name).alias(name) for name in ("distinct_values", "top_count")
    ]
    joined = stats.join(count_values(df), "column_name", "left")
    return joined.select(*stats.columns[:3], *count_columns, *stats.columns[3:])


def _normalize_columns(df: DataFrame) -> DataFrame:
    """Give columns SQL-safe positional names and replace NaN and infinite values with null."""
    renamed = df.toDF(*[f"value_{index}" for index in range(len(df.columns))])
    float_columns = [
        field.name
        for field in renamed.schema
        if field.dataType in (DoubleType(), FloatType())
    ]
    return renamed.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in float_columns}
    )


def run_profile_table_columns(spark: SparkSession, source_path: str) -> DataFrame:
    """Profile every column of a Parquet table."""
    return profile_columns(spark.read.parquet(source_path))


def profile_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the ``trips``, ``trips_gps`` and ``zones`` tables."""
    profiles = [
        profile_columns(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("trips", "trips_gps", "zones")
    ]
    return reduce(DataFrame.unionByName, profiles)
