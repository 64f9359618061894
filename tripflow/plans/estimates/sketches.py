"""Single-pass summaries of routes and amounts. Tasks shuffle partial aggregates, never raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.common import all_not_null
from tripflow.functions.geo import cell_id, unpack_cell_id
from tripflow.functions.times import month_label, month_start
from tripflow.functions.trips import (
    sum_aggregates,
    total_trips,
    has_valid_endpoints,
    vendor_id,
)
from tripflow.operators.ranking import top_rows
from tripflow.operators.zones import attach_zone
from tripflow.schemas import DROPOFF_POINT, PICKUP_POINT, PICKUP_TIME, ROUTE_KEYS
from tripflow.sources.tables import load_table, load_tables

ALL_MONTHS = "all"
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_route_counts(trips: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count trips and estimate distinct routes per vendor, for each month and for ``all`` months.

    The overall estimate merges the monthly HyperLogLog sketches. At 14 bits the standard error is 0.8%.
    """
    monthly_sketches = (
        trips.filter(all_not_null(PICKUP_TIME, *ROUTE_KEYS))
        .groupBy(vendor_id(), month_start(PICKUP_TIME).alias("month"))
        .agg(
            total_trips(),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), precision_bits).alias("routes"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit(ALL_MONTHS)))
        )
        .groupBy("vendor_id", "period")
        .agg(
            *sum_aggregates("total_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes")
        )
    )


def estimate_amount_quantiles(
    trips: DataFrame, zones: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the positive amounts charged, per pickup borough.

    Each estimate is an observed amount, with a relative rank error of at most ``1 / accuracy`` in its borough.
    """
    quantiles = F.percentile_approx("total_amount", list(_QUANTILES.values()), accuracy)
    return (
        attach_zone(trips.filter(F.col("total_amount") > 0), zones)
        .groupBy(F.col("pickup_borough").alias("borough"))
        .agg(
            total_trips(),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)]
        )
    )


def top_cell_routes(
    trips_gps: DataFrame, k: int = 20, cells_per_degree: int = 100
) -> DataFrame:
    """Return the top ``k`` origin-destination pairs of grid cells by trip count.

    At this resolution a city has so few cell pairs that counting them all is cheaper than maintaining a
    frequency sketch, so ``approx_trips`` is in fact exact.
    """
    origin = cell_id(*PICKUP_POINT, cells_per_degree).alias("origin")
    destination = cell_id(*DROPOFF_POINT, cells_per_degree).alias("destination")
    routes = (
        trips_gps.filter(has_valid_endpoints())
        .groupBy(origin, destination)
        .agg(F.count("*").alias("approx_trips"))
    )
    return top_rows(
        routes, [F.desc("approx_trips"), "origin", "destination"], k
    ).select(
        "place",
        *unpack_cell_id("origin", "pickup"),
        *unpack_cell_id("destination", "dropoff"),
        "approx_trips"
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes each vendor serves, per month and overall."""
    return estimate_route_counts(load_table(spark, data_dir, "trips"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the amount charged, per pickup borough."""
    return estimate_amount_quantiles(*load_tables(spark, data_dir, "trips", "zones"))


def approx_heavy_cell_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twenty most frequent origin-destination pairs of grid cells."""
    return top_cell_routes(load_table(spark, data_dir, "trips_gps"))
