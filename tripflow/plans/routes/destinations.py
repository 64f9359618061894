"""Most frequent destinations per pickup zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.trips import route_keys
from tripflow.operators.ranking import top_per_group
from tripflow.operators.zones import count_routes
from tripflow.schemas import DROPOFF_KEY, PICKUP_KEY
from tripflow.sources.tables import load_tables


def top_destinations(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Return each zone's top ``k`` destinations by trip count, with their share of its outbound trips.

    Intra-zone trips and zones missing from the lookup are excluded.
    """
    outbound_routes = count_routes(trips, zones).filter(
        F.col(PICKUP_KEY) != F.col(DROPOFF_KEY)
    )
    origin_total = F.sum("total_trips").over(Window.partitionBy(PICKUP_KEY))
    route_shares = outbound_routes.withColumn(
        "share", F.col("total_trips") / origin_total
    )
    origin, destination = route_keys()
    return top_per_group(
        route_shares, [PICKUP_KEY], [F.desc("total_trips"), DROPOFF_KEY], k
    ).select(origin, "place", destination, "dropoff_zone", "total_trips", "share")


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return top_destinations(*load_tables(spark, data_dir, "trips", "zones"))
