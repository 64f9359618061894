"""Apply user-defined Python rules to timestamp columns with vectorized Arrow UDFs.

All executor-side code is in closures, which Spark serializes by value, so executors need pandas and
pyarrow but not this package.
"""

from collections.abc import Callable
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.common import ColumnOrName

# Maps a Series of non-null wall-clock timestamps to an integer Series of the same length.
TimeRule = Callable[[pd.Series], pd.Series]


def apply_time_rule(rule: TimeRule, timestamp: ColumnOrName) -> Column:
    """Map each timestamp to an integer using ``rule``. Nulls stay null and are never passed to the rule."""

    @F.arrow_udf("int")
    def time_rule(batch: pa.Array) -> pa.Array:
        # Convert via NumPy to keep microsecond resolution; nanosecond timestamps overflow for distant years.
        timestamps = pd.Series(batch.to_numpy(zero_copy_only=False))
        not_null_mask = timestamps.notna()
        buckets = pd.Series(pd.NA, index=timestamps.index, dtype="Int32")
        if not_null_mask.any():
            buckets[not_null_mask] = pd.array(
                rule(timestamps[not_null_mask]), dtype="Int32"
            )
        return pa.array(buckets, pa.int32())

    return time_rule(timestamp)


def vectorize_time_rule(rule: Callable[[datetime], int | None]) -> TimeRule:
    """Wrap a scalar ``datetime`` rule in a ``TimeRule`` that calls it once per distinct timestamp."""

    def apply_to_series(timestamps: pd.Series) -> pd.Series:
        codes, uniques = pd.factorize(timestamps)
        return pd.Series(
            [rule(timestamp) for timestamp in uniques.to_pydatetime()], dtype="Int32"
        ).take(codes)

    return apply_to_series
