"""Join a large DataFrame with potentially skewed keys to a smaller one."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tripflow.functions.common import sum_columns, all_of
from tripflow.sources.workspace import checkpoint

JoinStrategy = Literal["auto", "broadcast", "merge", "shuffle_hash"]
JOIN_STRATEGIES = get_args(JoinStrategy)

BROADCAST_LIMIT_SETTING = "spark.tripflow.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_BYTES_PER_VALUE = 16
_SALTS_PER_TASK = 8
_KEY_HASH = "join_key_hash"
_PARTS = "join_parts"
_SALT = "join_salt"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: JoinStrategy = "auto",
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table. All strategies return the same rows.

    ``auto`` defers to Spark, which broadcasts only below its size threshold and otherwise splits
    skewed partitions at runtime. ``broadcast`` checks the lookup's size first; see
    ``size_aware_join``. ``merge`` and ``shuffle_hash`` shuffle both sides on salted join keys.
    """
    validate_strategy(strategy)
    if strategy == "auto":
        return rows.join(lookup, list(keys), how)
    if strategy == "broadcast":
        return size_aware_join(rows, lookup, keys, how)
    rows, lookup = _salt_join_inputs(rows, lookup, F.lit(salt_count(rows.sparkSession)))
    return rows.join(lookup.hint(strategy), [*keys, _SALT], how).drop(_SALT)


def validate_strategy(strategy: str) -> None:
    """Raise ``ValueError`` unless ``strategy`` is one of ``JOIN_STRATEGIES``."""
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"unknown join strategy {strategy!r}; choose from {', '.join(JOIN_STRATEGIES)}"
        )


def size_aware_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to a table that is usually small but grows with the data.

    ``summary`` is checkpointed so it is computed only once. If it fits within the broadcast limit,
    it is broadcast to avoid shuffling ``rows``. Otherwise this falls back to ``skewed_join``.
    """
    summary = checkpoint(summary)
    if measure_bytes(summary) <= broadcast_limit(rows.sparkSession):
        return join_on(rows, F.broadcast(summary), keys, how, null_safe)
    return skewed_join(rows, summary, keys, how, null_safe)


def skewed_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting any hot keys in ``rows`` that could overload a task.

    Detecting hot keys takes an extra pass over the key columns, unless ``counted_in`` names a
    column of ``other`` holding the row count per key. Only rows that match a hot key are replicated,
    so ``other`` may be large as long as it has few rows per key.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    count_source, row_count = (
        (other, F.max(counted_in)) if counted_in else (rows, F.count("*"))
    )
    hot_keys = F.broadcast(
        _compute_hot_key_salts(
            count_source.groupBy(key_hash.alias(_KEY_HASH)).agg(row_count.alias("rows"))
        )
    )
    rows, other = [
        side.join(hot_keys, key_hash == F.col(_KEY_HASH), "left")
        for side in (rows, other)
    ]
    rows, other = [
        side.drop(_KEY_HASH, _PARTS)
        for side in _salt_join_inputs(rows, other, F.coalesce(_PARTS, F.lit(1)))
    ]
    return join_on(rows, other.hint("merge"), [*keys, _SALT], how, null_safe).drop(
        _SALT
    )


def _compute_hot_key_salts(key_counts: DataFrame) -> DataFrame:
    """Compute the number of salts per hot key so that no salted key exceeds ``1 / max_salts`` of all rows.

    At most ``max_salts`` keys can be that large, which bounds the result size.
    """
    max_salts = _SALTS_PER_TASK * salt_count(key_counts.sparkSession)
    top_keys = key_counts.orderBy(F.desc("rows"), _KEY_HASH).limit(max_salts)
    num_salts = F.ceil(
        F.col("rows") / F.sum("rows").over(Window.partitionBy()) * max_salts
    )
    return checkpoint(
        top_keys.select(_KEY_HASH, num_salts.cast("int").alias(_PARTS)).filter(
            F.col(_PARTS) > 1
        )
    )


def may_be_busy(rows: DataFrame, key: str) -> Column:
    """Build a predicate that matches every hot value of ``key``, including null.

    A value is hot if its row count exceeds a quarter of the average per task. Rows are counted by
    hash bucket, so the data collected to the driver grows only with the number of tasks. Values that
    share a bucket with a hot value therefore match as false positives.
    """
    num_tasks = salt_count(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(key), F.lit(_SALTS_PER_TASK * num_tasks))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(bucket_counts.values()) / num_tasks / 4
    return bucket.isin(
        [bucket_id for bucket_id, count in bucket_counts.items() if count > threshold]
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` rows fit within the broadcast limit. Assumes fixed-width columns."""
    estimated_bytes = row_count * len(df.columns) * _BYTES_PER_VALUE
    return (
        F.broadcast(df) if estimated_bytes <= broadcast_limit(df.sparkSession) else df
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, that this package asks Spark to broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def measure_bytes(df: DataFrame) -> int:
    """Scan a DataFrame with a flat schema to estimate its in-memory size in bytes."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if field.dataType in (StringType(), BinaryType())
    ]
    fixed_bytes = F.lit(len(df.columns) * _BYTES_PER_VALUE)
    row_bytes = sum_columns(
        [
            fixed_bytes,
            *[F.zeroifnull(F.octet_length(name)) for name in variable_width_cols],
        ]
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts for a hot key: one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_salt(num_salts: int) -> Column:
    """Derive a salt from the input partition id.

    Unlike a row hash it spreads out duplicate rows, and unlike ``rand`` it is stable across task retries.
    """
    return F.spark_partition_id() % num_salts


def _salt_join_inputs(
    rows: DataFrame, other: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a salt to ``rows`` and replicate ``other`` once per salt value.

    The salt hashes column values to spread distinct rows and the input partition id to spread
    duplicates. Both are stable across task retries.
    """
    atomic_cols = [
        rows[i]
        for i, field in enumerate(rows.schema)
        if isinstance(field.dataType, AtomicType)
    ]
    salt = F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), num_salts)
    ).otherwise(0)
    return rows.withColumn(_SALT, salt), other.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left join on identically named key columns. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return rows.join(other, list(keys), how)
    key_aliases = {key: f"other_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
