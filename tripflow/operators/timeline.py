"""Time-series operators: interval overlap, as-of joins and sessionization.

None of them sorts all the rows of a day or a key in one partition. They bucket time into short slots,
process each slot separately, and combine the results through one summary row per slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_date, seconds_interval, wall_clock_seconds
from tripflow.sources.workspace import stage

_UP_TO_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_DAY_SECONDS = 86_400
_SLOT_SECONDS = (600, _DAY_SECONDS)


def _time_slot(time_col: str, seconds: int) -> Column:
    return F.floor(wall_clock_seconds(time_col) / seconds)


def daily_peak_overlap(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the maximum number of concurrent intervals (``peak``) and its earliest ``time``, per ``date``.

    Intervals are start-inclusive and end-exclusive. The running count is computed within each minute,
    and then across the minutes of a day.
    """
    deltas = (
        _daily_delta_events(intervals, start_col, end_col)
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
    )
    minute_window = (
        Window.partitionBy("minute").orderBy("time").rowsBetween(*_UP_TO_CURRENT)
    )
    minute_peaks = (
        deltas.withColumn("minute", _time_slot("time", 60))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(F.sum("change").alias("change"), *_earliest_peak())
    )
    preceding_window = (
        Window.partitionBy("date").orderBy("minute").rowsBetween(*_BEFORE_CURRENT)
    )
    return (
        minute_peaks.withColumn("date", calendar_date("time"))
        .withColumn(
            "level",
            F.col("level") + F.zeroifnull(F.sum("change").over(preceding_window)),
        )
        .groupBy("date")
        .agg(*_earliest_peak())
        .withColumnRenamed("level", "peak")
    )


def _daily_delta_events(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Convert intervals to +1 and -1 events. An interval reopens at each midnight it spans, so days are independent."""
    days = intervals.filter(F.col(start_col) < F.col(end_col)).select(
        start_col,
        end_col,
        F.explode(F.sequence(calendar_date(start_col), calendar_date(end_col))).alias(
            "date"
        ),
    )
    start_time = F.greatest(start_col, F.col("date").cast("timestamp_ntz"))
    end_time = F.when(calendar_date(end_col) == F.col("date"), F.col(end_col))
    events = F.array(
        F.struct(start_time.alias("time"), F.lit(1).alias("change")),
        F.struct(end_time.alias("time"), F.lit(-1).alias("change")),
    )
    return (
        days.filter(start_time < F.col(end_col))
        .select(F.inline(events))
        .filter(F.isnotnull("time"))
    )


def _earliest_peak() -> tuple[Column, Column]:
    peak = F.min(F.struct((-F.col("level")).alias("depth"), "time"))
    return (-peak["depth"]).alias("level"), peak["time"].alias("time")


def asof_join_next_event(df: DataFrame, key: str) -> DataFrame:
    """Match arrivals to events with a forward as-of join, given rows of ``key``, ``time`` and ``is_event``.

    For each key and time with arrivals, return their count (``arrivals``) and the time of that key's earliest
    strictly later event (``next_time``, or null). The input must not contain nulls and is scanned once.
    """
    aggregated = df.groupBy(key, "time").agg(
        F.count_if(~F.col("is_event")).alias("arrivals"),
        F.when(F.bool_or("is_event"), F.col("time")).alias("event"),
    )
    matched = _with_next_time(stage(aggregated, "moments"), key, _SLOT_SECONDS)
    return matched.filter(F.col("arrivals") > 0).select(
        key, "time", "arrivals", "next_time"
    )


def _with_next_time(df: DataFrame, key: str, slot_seconds: Sequence[int]) -> DataFrame:
    """Add ``next_time``: the minimum ``event`` among rows with the same key and a later ``time``.

    Each slot is matched independently, using a boundary row that holds the first event after it.
    Boundary rows are computed recursively, with one row per slot and the next larger slot size.
    """
    df = df.withColumn(
        "slot", _time_slot("time", slot_seconds[0]) if slot_seconds else F.lit(0)
    )
    if slot_seconds:
        slots = df.groupBy(key, "slot").agg(
            F.min("time").alias("time"), F.min("event").alias("event")
        )
        boundary_rows = _with_next_time(slots, key, slot_seconds[1:]).select(
            key,
            _time_slot("time", slot_seconds[0]).alias("slot"),
            F.col("next_time").alias("event"),
        )
        df = df.unionByName(boundary_rows, allowMissingColumns=True)
    lookahead_window = (
        Window.partitionBy(key, "slot")
        .orderBy(F.desc_nulls_first("time"))
        .rowsBetween(*_BEFORE_CURRENT)
    )
    return df.withColumn("next_time", F.min("event").over(lookahead_window)).filter(
        F.isnotnull("time")
    )


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into one partial session (``first``, ``last``, ``events``) per key, day and gap-sized slot.

    Events in the same slot cannot be more than the gap apart. Pass the result to ``merge_sessions_within_days``.
    """
    return (
        events.groupBy(
            key,
            _time_slot(time_col, _DAY_SECONDS).alias("day"),
            _time_slot(time_col, gap_seconds).alias("slot"),
        )
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("events"),
        )
        .drop("day", "slot")
    )


def merge_sessions_within_days(
    sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge the sessions of each key and day that overlap or are at most the gap apart. None may span midnight."""
    return _merge_sessions(
        sessions.withColumn("day", calendar_date("first")), [key, "day"], gap_seconds
    ).drop("day")


def merge_sessions_across_days(
    sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge ``merge_sessions_within_days`` output across midnight. Only a day's first and last session can merge."""
    gap = seconds_interval(gap_seconds)
    near_midnight = calendar_date(F.col("first") - gap) != calendar_date(
        F.col("last") + gap
    )
    return sessions.filter(~near_midnight).unionByName(
        _merge_sessions(sessions.filter(near_midnight), [key], gap_seconds)
    )


def _merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(window.rowsBetween(*_BEFORE_CURRENT))
    return (
        sessions.withColumn(
            "after_break",
            F.col("first") > max_previous_end + seconds_interval(gap_seconds),
        )
        .withColumn("spell", F.count_if("after_break").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("spell")
    )
