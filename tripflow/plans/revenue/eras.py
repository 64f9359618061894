"""Monthly comparison of the older GPS trips with the newer zone-coded trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.codes import CARD_PAYMENT
from tripflow.functions.money import sum_money
from tripflow.plans.reports.calendar_counts import filter_metered_trips
from tripflow.sources.tables import load_tables


def compare_months(trips_gps: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare the count, mean distance, mean fare and card share of both tables' metered trips by month of year.

    If a table has no trips in a month, its count is 0 and its other metrics are null.
    """
    joined = _summarize_era(trips_gps, "gps").join(
        _summarize_era(trips, "zoned"), "month_of_year", "full"
    )
    metric_cols = [
        f"{era}_{name}"
        for name in ("avg_distance", "avg_fare", "card_share")
        for era in ("gps", "zoned")
    ]
    return joined.fillna(0, ["gps_trips", "zoned_trips"]).select(
        "month_of_year",
        "gps_trips",
        "zoned_trips",
        F.try_divide("zoned_trips", "gps_trips").alias("trips_ratio"),
        *metric_cols,
    )


def _summarize_era(trips: DataFrame, era: str) -> DataFrame:
    by_month = filter_metered_trips(trips).groupBy("month_of_year")
    return by_month.agg(
        F.count("*").alias(f"{era}_trips"),
        F.avg("trip_distance").alias(f"{era}_avg_distance"),
        F.try_divide(
            sum_money("fare_amount").cast("double"), F.count("fare_amount")
        ).alias(f"{era}_avg_fare"),
        (F.count_if(F.col("payment_type") == CARD_PAYMENT) / F.count("*")).alias(
            f"{era}_card_share"
        ),
    )


def compare_trip_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, distance, fare and card usage between the two trip datasets by month."""
    return compare_months(*load_tables(spark, data_dir, "trips_gps", "trips"))
