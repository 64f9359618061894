"""Zone graph weighted by trip count. It has at most one edge per ordered pair of known zones at any data volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.communities import modularity_communities
from tripflow.operators.graphs import pagerank
from tripflow.operators.zones import count_routes, distinct_zone_keys
from tripflow.schemas import DROPOFF_KEY, PICKUP_KEY
from tripflow.sources.tables import load_tables


def build_zone_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one edge per ordered pair of distinct zones in the lookup, with the trip count as ``weight``."""
    routes = count_routes(trips, zones).filter(F.col(PICKUP_KEY) != F.col(DROPOFF_KEY))
    return routes.select(PICKUP_KEY, DROPOFF_KEY, "total_trips").toDF(
        "source", "target", "weight"
    )


def rank_zones(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank. Zones score higher when they receive trips from other high-scoring zones."""
    scores = pagerank(
        distinct_zone_keys(zones, "node"), build_zone_edges(trips, zones), damping
    )
    return scores.withColumnRenamed("node", "location_id")


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones that have inter-zone trips into communities, with modularity no lower than grouping by borough."""
    borough_label = F.min("locationid").over(Window.partitionBy("borough"))
    baseline_labels = zones.select(
        F.col("locationid").alias("node"), borough_label.alias("label")
    ).dropna()
    communities = modularity_communities(
        build_zone_edges(trips, zones), baseline_labels
    )
    return communities.withColumnsRenamed(
        {"node": "location_id", "community": "community_id", "degree": "linked_trips"}
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their PageRank in the trip graph."""
    return rank_zones(*load_tables(spark, data_dir, "trips", "zones"))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: communities of zones whose trips mostly stay within the community."""
    return detect_zone_communities(*load_tables(spark, data_dir, "trips", "zones"))
