"""Billing checks: total reconciliation, refund matching and per-route fare outlier detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.codes import STANDARD_RATE
from tripflow.functions.common import sum_columns, all_not_null
from tripflow.functions.money import sum_cents, to_cents
from tripflow.functions.times import month_label, month_start
from tripflow.functions.trips import pickup_time, route_keys, total_trips, vendor_id
from tripflow.operators.joins import size_aware_join, may_be_busy, salt_count
from tripflow.operators.quantiles import lower_median
from tripflow.schemas import DROPOFF_TIME, MONEY_TOTAL, PICKUP_TIME, ROUTE_KEYS
from tripflow.sources.tables import load_table

# The charges that make up total_amount.
_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
# Keys that, with the amount, match a refund to its charge. Pickup time is first as it resolves most sort comparisons.
_TRIP_KEYS = (PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS, "vendorid")


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Count and sum discrepancies between the total and the sum of its components, per vendor and month.

    Null or absent components are treated as 0. A one-cent difference counts as a discrepancy.
    """
    component_sum = sum_columns(
        F.zeroifnull(to_cents(name)) for name in _COMPONENTS if name in trips.columns
    )
    differences = trips.filter(all_not_null("total_amount")).select(
        vendor_id(),
        month_start(PICKUP_TIME).alias("pickup_month"),
        (to_cents("total_amount") - component_sum).alias("gap"),
    )
    monthly_summary = differences.groupBy("vendor_id", "pickup_month").agg(
        total_trips(),
        F.count_if(F.col("gap") > 0).alias("over_trips"),
        F.count_if(F.col("gap") < 0).alias("under_trips"),
        sum_cents("gap").alias("net_gap"),
        sum_cents(F.abs("gap")).alias("absolute_gap"),
    )
    return monthly_summary.withColumn("pickup_month", month_label("pickup_month"))


def cancel_refunds(trips: DataFrame) -> DataFrame:
    """Compute net trips and revenue per vendor after deduplicating and offsetting refunds against charges.

    A refund matches a charge of the opposite amount with the same vendor, times and zones. All
    candidate matches are interchangeable, so pairs are counted without joining individual rows.

    An initial pass over the pickup times detects hot keys: trips that may have too many records for one task.
    """
    records = trips.filter(F.col("total_amount") != 0)
    is_hot = may_be_busy(records, PICKUP_TIME)
    counts = _count_by_trip(records.filter(~is_hot)).unionByName(
        _count_by_trip_skew_safe(records.filter(is_hot))
    )
    matched_pairs = F.least("charges", "refunds")
    net_charges = F.col("charges") - matched_pairs
    return counts.groupBy("vendor_id").agg(
        F.sum(matched_pairs).alias("cancelled_pairs"),
        F.sum(F.col("refunds") - matched_pairs).alias("open_refunds"),
        F.sum(net_charges).alias("net_trips"),
        F.sum(net_charges * F.col("amount")).cast(MONEY_TOTAL).alias("net_revenue"),
    )


def _count_by_trip(records: DataFrame) -> DataFrame:
    """Count distinct charges and refunds per trip and amount using one shuffle and one sort.

    Refunds sort before charges and duplicates share a dense rank, so the rank of the last refund
    is the distinct refund count and the rank of the last row is the distinct record count.
    """
    total = F.col("total_amount")
    other_columns = [
        name for name in records.columns if name not in (*_TRIP_KEYS, "total_amount")
    ]
    window = Window.partitionBy(*_TRIP_KEYS, "unsigned_total")
    ordered_window = window.orderBy(total, *other_columns)
    # Each task both sorts and aggregates, so use twice the usual partition count to halve its input.
    repartitioned = records.repartition(
        2 * salt_count(records.sparkSession), *_TRIP_KEYS
    )
    ranked = repartitioned.withColumn("unsigned_total", F.abs(total)).select(
        *_TRIP_KEYS,
        "unsigned_total",
        (total < 0).alias("is_refund"),
        F.dense_rank().over(ordered_window).alias("rank"),
        F.isnull(F.lead(total).over(ordered_window)).alias("is_last"),
    )
    return (
        ranked.withColumn(
            "refunds",
            F.max(F.when(F.col("is_refund"), F.col("rank")).otherwise(0)).over(window),
        )
        .filter("is_last")
        .select(
            vendor_id(),
            F.col("unsigned_total").alias("amount"),
            (F.col("rank") - F.col("refunds")).alias("charges"),
            "refunds",
        )
    )


def _count_by_trip_skew_safe(records: DataFrame) -> DataFrame:
    """Compute the ``_count_by_trip`` counts in two shuffles, without sending all of a trip's records to one task."""
    total = F.col("total_amount")
    return (
        records.distinct()
        .groupBy(*_TRIP_KEYS, F.abs(total).alias("amount"))
        .agg(
            F.count_if(total > 0).alias("charges"),
            F.count_if(total < 0).alias("refunds"),
        )
        .select(vendor_id(), "amount", "charges", "refunds")
    )


def find_fare_outliers(trips: DataFrame, factor: float = 2) -> DataFrame:
    """Return standard-rate trips whose fare exceeds ``factor`` times their route's lower median fare."""
    is_standard = (F.col("ratecodeid") == STANDARD_RATE) & (F.col("fare_amount") > 0)
    standard_trips = trips.filter(is_standard & all_not_null(*ROUTE_KEYS))
    medians = lower_median(standard_trips, ROUTE_KEYS, "fare_amount")
    is_outlier = to_cents("fare_amount") / to_cents("median") > factor
    return (
        size_aware_join(standard_trips, medians, ROUTE_KEYS)
        .filter(is_outlier)
        .select(
            vendor_id(),
            pickup_time(),
            *route_keys(),
            "fare_amount",
            F.col("median").alias("median_fare"),
            F.col("row_count").alias("route_trips"),
        )
    )


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charged totals against the sum of their components, per vendor and month."""
    return reconcile_totals(load_table(spark, data_dir, "trips"))


def net_trips_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net trips and revenue per vendor, excluding duplicates and refunded charges."""
    return cancel_refunds(load_table(spark, data_dir, "trips"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible overcharges: standard-rate trips that cost more than twice their route's median fare."""
    return find_fare_outliers(load_table(spark, data_dir, "trips"))
