"""Look up the pickup and dropoff zones of a trip.

Reports aggregate by zone key first and attach names to the totals, so the join processes one row per
zone or route instead of one per trip.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import total_trips
from tripflow.operators.joins import JoinStrategy, lookup_join
from tripflow.schemas import DROPOFF_KEY, PICKUP_KEY, ROUTE_KEYS

TripEnd = Literal["pickup", "dropoff"]
ZONE_KEYS = {"pickup": PICKUP_KEY, "dropoff": DROPOFF_KEY}


def distinct_zone_keys(zones: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct non-null zone keys as ``output_col``. The source lookup may have duplicate or null keys."""
    return zones.select(F.col("locationid").alias(output_col)).dropna().distinct()


def attach_zone(
    trips: DataFrame,
    zones: DataFrame,
    endpoint: TripEnd = "pickup",
    how: str = "inner",
    strategy: JoinStrategy = "auto",
) -> DataFrame:
    """Add ``<endpoint>_borough``, ``<endpoint>_zone`` and ``<endpoint>_service_zone``.

    An inner join drops rows with a null or unmatched key. Duplicate lookup keys produce one row per match.
    """
    lookup = zones.select(
        F.col("locationid").alias(ZONE_KEYS[endpoint]),
        F.col("borough").alias(f"{endpoint}_borough"),
        F.col("zone_name").alias(f"{endpoint}_zone"),
        F.col("service_zone").alias(f"{endpoint}_service_zone"),
    )
    return lookup_join(trips, lookup, [ZONE_KEYS[endpoint]], how, strategy)


def attach_route(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "inner",
    strategy: JoinStrategy = "auto",
) -> DataFrame:
    """Apply ``attach_zone`` for both pickup and dropoff."""
    return attach_zone(
        attach_zone(trips, zones, "pickup", how, strategy),
        zones,
        "dropoff",
        how,
        strategy,
    )


def count_routes(
    trips: DataFrame, zones: DataFrame, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Count ``total_trips`` per directed pair of zone keys found in the lookup, with both zones' names."""
    return attach_route(
        trips.groupBy(*ROUTE_KEYS).agg(total_trips()), zones, strategy=strategy
    )
