"""Revenue and tips, broken down by location and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.money import coalesce_zero, sum_money, sum_totals
from tripflow.functions.trips import (
    has_recorded_tip,
    is_known_borough,
    pickup_hour,
    sum_aggregates,
    total_revenue,
    total_trips,
)
from tripflow.operators.zones import attach_route, attach_zone
from tripflow.schemas import PICKUP_KEY, ROUTE_KEYS
from tripflow.sources.tables import load_tables


def flows_between_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per directed pair of known boroughs, with each pair's share of its origin's trips."""
    routes = attach_route(
        trips.groupBy(*ROUTE_KEYS).agg(total_trips(), total_revenue()), zones
    )
    flows = (
        routes.filter(
            is_known_borough("pickup_borough") & is_known_borough("dropoff_borough")
        )
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            *sum_aggregates("total_trips"),
            sum_totals("total_revenue").alias("total_revenue"),
        )
    )
    origin_total = F.sum("total_trips").over(Window.partitionBy("pickup_borough"))
    return flows.withColumn("share", F.col("total_trips") / origin_total)


def roll_up_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts, fares, tips and revenue by pickup zone, borough and city.

    Only zones in the lookup are included. ``grain`` identifies the aggregation level, which
    distinguishes a null borough from the city total.
    """
    charges = {
        "fare": "fare_amount",
        "tips": "tip_amount",
        "total_revenue": "total_amount",
    }
    charge_sums = [
        coalesce_zero(sum_money(charge)).alias(name) for name, charge in charges.items()
    ]
    grain = F.when(F.grouping("borough") == 1, "city").when(
        F.grouping("location_id") == 1, "borough"
    )
    return (
        attach_zone(trips.groupBy(PICKUP_KEY).agg(total_trips(), *charge_sums), zones)
        .withColumnsRenamed({"pickup_borough": "borough", PICKUP_KEY: "location_id"})
        .rollup("borough", "location_id")
        .agg(
            grain.otherwise("zone").alias("grain"),
            *sum_aggregates("total_trips"),
            *[sum_totals(name).alias(name) for name in charges],
        )
        .select("grain", "borough", "location_id", "total_trips", *charges)
    )


def tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute card trips, tipped trips and tip rate (total tips / total fares) per pickup borough and hour."""
    zone_totals = (
        trips.filter(has_recorded_tip())
        .groupBy(PICKUP_KEY, pickup_hour())
        .agg(
            F.count("*").alias("card_trips"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            sum_money("tip_amount").alias("tips"),
            sum_money("fare_amount").alias("fares"),
        )
    )
    tip_rate = F.sum("tips").cast("double") / F.sum("fares").cast("double")
    return (
        attach_zone(zone_totals, zones)
        .groupBy(F.col("pickup_borough").alias("borough"), "hour_of_day")
        .agg(*sum_aggregates("card_trips", "tipped_trips"), tip_rate.alias("tip_rate"))
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough origin-destination matrix, with revenue and each destination's share of trips."""
    return flows_between_boroughs(*load_tables(spark, data_dir, "trips", "zones"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue at the city, borough and pickup zone levels in one report."""
    return roll_up_revenue(*load_tables(spark, data_dir, "trips", "zones"))


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rates for card payments by pickup borough and hour."""
    return tip_rates(*load_tables(spark, data_dir, "trips", "zones"))
