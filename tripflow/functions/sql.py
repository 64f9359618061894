"""Register the trip functions for use in Spark SQL.

They are SQL UDFs, which Spark inlines into the query, so they need no Python worker.
"""

from pyspark.sql import SparkSession

from tripflow.functions.geo import EARTH_RADIUS_KM
from tripflow.functions.times import CALENDAR_START_SQL

_DEFINITIONS = (
    """
    has_position(longitude DOUBLE, latitude DOUBLE) RETURNS BOOLEAN
    RETURN longitude != 0 AND latitude != 0 AND greatest(abs(longitude), abs(latitude)) < double('inf')
    """,
    f"""
    haversine(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE
    RETURN CASE
        WHEN abs(lon1) < double('inf') AND abs(lat1) < double('inf')
         AND abs(lon2) < double('inf') AND abs(lat2) < double('inf')
        THEN {2 * EARTH_RADIUS_KM}D * asin(sqrt(least(1D, greatest(0D,
            pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)
        ))))
    END
    """,
    f"""
    minutes_between(start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ) RETURNS DOUBLE
    RETURN (bigint(end_time - {CALENDAR_START_SQL}) - bigint(start_time - {CALENDAR_START_SQL})) / 60
    """,
)


def register_functions(spark: SparkSession) -> None:
    """Register ``haversine`` (km, longitude first), ``minutes_between`` and ``has_position`` in the session."""
    for definition in _DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
