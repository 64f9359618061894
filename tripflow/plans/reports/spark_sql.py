"""The standard reports as Spark SQL over the views ``trips``, ``trips_gps`` and ``zones``.

The queries return the same rows as the DataFrame implementations and are a starting point for ad hoc SQL.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.codes import PLACEHOLDER_BOROUGHS
from tripflow.functions.sql import register_functions
from tripflow.functions.times import NIGHT_END_HOUR, NIGHT_START_HOUR
from tripflow.functions.trips import MAX_TRIP_KM, MAX_TRIP_MINUTES
from tripflow.operators.joins import JoinStrategy, validate_strategy, salt_count
from tripflow.schemas import TRIPS_GPS_LAYOUT, TRIPS_LAYOUT, ZONES_LAYOUT, CsvLayout
from tripflow.session import derive_session
from tripflow.sources.filesystem import join_path
from tripflow.sources.lines import (
    is_parquet_source,
    read_numbered_lines,
    write_text_files,
)
from tripflow.sources.sinks import write_csv_report, get_run_folder
from tripflow.sources.tables import (
    load_table,
    read_by_header,
    read_gps_trips,
    read_trips,
    read_zones,
    table_path,
)
from tripflow.sources.workspace import create_scratch_folder

LONGEST_TRIP_BOUNDED = f"""
    WITH measured AS (
        SELECT
            vendorid,
            haversine(pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS km,
            minutes_between(tpep_pickup_datetime, tpep_dropoff_datetime) AS minutes
        FROM trips_gps
        WHERE has_position(pickup_longitude, pickup_latitude)
          AND has_position(dropoff_longitude, dropoff_latitude)
    )
    SELECT vendorid AS vendor_id, max(km) AS distance_km, min_by(minutes, (-km, minutes)) AS duration_min
    FROM measured
    WHERE km > 0 AND km < {MAX_TRIP_KM} AND minutes > 0 AND minutes < {MAX_TRIP_MINUTES}
    GROUP BY vendorid
    ORDER BY vendor_id
"""

INTRA_BOROUGH_TRIPS = f"""
    WITH routes AS (
        SELECT pulocationid, dolocationid, count(*) AS trips FROM trips GROUP BY ALL
    )
    SELECT origin.borough, sum(routes.trips) AS total_trips
    FROM routes
    JOIN zones AS origin ON origin.locationid = routes.pulocationid
    JOIN zones AS destination ON destination.locationid = routes.dolocationid
    WHERE origin.borough = destination.borough AND origin.borough NOT IN {PLACEHOLDER_BOROUGHS}
    GROUP BY ALL
    ORDER BY total_trips DESC, borough
"""

NIGHT_TRIPS = f"""
    SELECT vendorid AS vendor_id, count(*) AS night_trips
    FROM trips
    WHERE hour(tpep_pickup_datetime) NOT BETWEEN {NIGHT_END_HOUR} AND {NIGHT_START_HOUR - 1}
    GROUP BY ALL
"""

STANDARD_REPORTS = {
    "night": NIGHT_TRIPS,
    "intra_borough": INTRA_BOROUGH_TRIPS,
    "longest": LONGEST_TRIP_BOUNDED,
}


def build_limited_lookup_sql(
    n: int = 50, strategy: JoinStrategy = "auto", num_salts: int = 1
) -> str:
    """Build SQL that joins trips by pickup zone to the ``n`` zones with the lowest IDs, keeping all columns.

    Shuffle-based strategies salt the join key, splitting each zone's trips into ``num_salts`` buckets.
    """
    validate_strategy(strategy)
    lookup = "first_zones"
    join_condition = "locationid = pulocationid"
    if strategy in ("merge", "shuffle_hash"):
        lookup = f"(SELECT *, explode(sequence(0, {num_salts - 1:d})) AS salt FROM first_zones)"
        join_condition += f" AND salt = pmod(hash(tpep_pickup_datetime, tpep_dropoff_datetime), {num_salts:d})"
    hint = "" if strategy == "auto" else f"/*+ {strategy}(lookup) */"
    return f"""
        WITH first_zones AS (SELECT * FROM zones WHERE locationid IS NOT NULL ORDER BY locationid LIMIT {n:d})
        SELECT {hint} trips.*, locationid, borough, zone_name, service_zone
        FROM trips JOIN {lookup} AS lookup ON {join_condition}
    """


STATEMENTS = {
    "longest_trip_bounded": LONGEST_TRIP_BOUNDED,
    "intra_borough_trips": INTRA_BOROUGH_TRIPS,
    "night_trips": NIGHT_TRIPS,
    "limited_lookup_join": build_limited_lookup_sql(),
}


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    statement: str,
    trips_path: str | None = None,
    trips_gps_path: str | None = None,
    zones_path: str | None = None,
) -> DataFrame:
    """Run a SQL statement, or a report named in ``STATEMENTS``, over views of the given Parquet or CSV sources."""
    sources = {
        "trips": (read_trips, trips_path),
        "trips_gps": (read_gps_trips, trips_gps_path),
        "zones": (read_zones, zones_path),
    }
    register_views(
        **{
            name: reader(spark, path)
            for name, (reader, path) in sources.items()
            if path
        }
    )
    register_functions(spark)
    return spark.sql(STATEMENTS.get(statement, statement))


def run_sql_reports_on_csv(
    spark: SparkSession,
    trips_path: str,
    trips_gps_path: str,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
    statements: Mapping[str, str] = STANDARD_REPORTS,
) -> DataFrame:
    """Run named SQL statements over CSV-backed views and write each result to CSV. Overwrites the run directories.

    Columns are resolved from each file's header, and missing columns are null. A raw line table is
    first exported to text files. Returns the union of all results: each row has its report name in
    ``report`` and its values in a struct column named after that report.
    """
    if not statements:
        raise ValueError("there is no statement to run")
    session = _create_isolated_session(spark)
    sources = [
        (TRIPS_LAYOUT, trips_path),
        (TRIPS_GPS_LAYOUT, trips_gps_path),
        (ZONES_LAYOUT, zones_path),
    ]
    register_views(
        **{
            layout.name: _read_csv_source(session, path, layout)
            for layout, path in sources
        }
    )
    reports = []
    for name, statement in statements.items():
        report = write_csv_report(
            session.sql(statement),
            get_run_folder(spark, output_dir, name, run_id),
            [],
            overwrite=True,
        )
        reports.append(
            report.select(F.lit(name).alias("report"), F.struct("*").alias(name))
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def _read_csv_source(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    if not is_parquet_source(spark, path):
        return read_by_header(spark, path, layout)
    staging_dir = join_path(create_scratch_folder(spark, "text"), layout.name)
    write_text_files(read_numbered_lines(spark, path), staging_dir)
    return read_by_header(spark, staging_dir, layout, line_end="\n")


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the trip SQL functions registered and temporary views isolated from the caller's."""
    session = derive_session(spark, {})
    register_functions(session)
    return session


def _run_query(
    spark: SparkSession, data_dir: str, statement: str, *table_names: str
) -> DataFrame:
    session = _create_isolated_session(spark)
    register_views(
        **{name: load_table(session, data_dir, name) for name in table_names}
    )
    return session.sql(statement)


def sql_reports_on_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the night, intra-borough and longest-trip SQL reports directly on the raw CSV files."""
    source_paths = [
        table_path(data_dir, name)
        for name in ("trips_csv", "trips_gps_csv", "zones_csv")
    ]
    vendor = F.coalesce("night.vendor_id", "longest.vendor_id").cast("string")
    return run_sql_reports_on_csv(
        spark, *source_paths, create_scratch_folder(spark, "reports")
    ).select(
        "report",
        F.coalesce("intra_borough.borough", vendor).alias("label"),
        F.coalesce("night.night_trips", "intra_borough.total_trips").alias(
            "total_trips"
        ),
        "longest.distance_km",
        "longest.duration_min",
    )


def sql_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL equivalent of ``longest_trip_bounded``, using the registered ``haversine`` function."""
    return _run_query(spark, data_dir, LONGEST_TRIP_BOUNDED, "trips_gps")


def sql_intra_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL equivalent of ``intra_borough_trips``."""
    return _run_query(spark, data_dir, INTRA_BOROUGH_TRIPS, "trips", "zones")


def sql_night_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL equivalent of ``night_trips``."""
    return _run_query(spark, data_dir, NIGHT_TRIPS, "trips")


def sql_limited_lookup_join(
    spark: SparkSession, data_dir: str, n: int = 50, strategy: JoinStrategy = "auto"
) -> DataFrame:
    """Run the SQL equivalent of ``limited_lookup_join``."""
    return _run_query(
        spark,
        data_dir,
        build_limited_lookup_sql(n, strategy, salt_count(spark)),
        "trips",
        "zones",
    )
