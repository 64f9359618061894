"""Estimate trips and revenue per borough from a random sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.money import coalesce_zero, sum_totals
from tripflow.functions.trips import total_revenue, total_trips
from tripflow.schemas import PICKUP_KEY
from tripflow.sources.tables import load_tables


def estimate_borough_totals(
    trips: DataFrame, zones: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate trips and revenue for every borough in the lookup from a ``1 / scale_factor`` sample.

    Uses row-level Bernoulli sampling, so duplicate rows are sampled independently.
    """
    sample = trips.select(PICKUP_KEY, "total_amount").sample(
        fraction=1 / scale_factor, seed=seed
    )
    by_zone = sample.groupBy(F.col(PICKUP_KEY).alias("locationid")).agg(
        total_trips(), total_revenue()
    )
    sampled_count = F.zeroifnull(F.sum("total_trips"))
    by_borough = zones.join(by_zone, "locationid", "left").groupBy("borough")
    return by_borough.agg(
        sampled_count.alias("sampled_trips"),
        (sampled_count * scale_factor).alias("estimated_trips"),
        coalesce_zero(sum_totals(F.col("total_revenue") * scale_factor)).alias(
            "estimated_revenue"
        ),
    )


def sampled_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trips and revenue per pickup borough from a 10% random sample."""
    return estimate_borough_totals(*load_tables(spark, data_dir, "trips", "zones"))
