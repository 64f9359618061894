"""Benchmark the zone jobs with Spark's default join strategy and with a forced alternative."""

import re
import time
from collections.abc import Callable
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import JoinStrategy, salt_count
from tripflow.operators.zones import ZONE_KEYS
from tripflow.plans.reports.spark_sql import build_limited_lookup_sql, register_views
from tripflow.plans.reports.zone_traffic import count_within_boroughs, count_zone_pairs
from tripflow.session import derive_session
from tripflow.sources.filesystem import join_path, exists, write_file_atomically
from tripflow.sources.sinks import write_csv_report, get_run_folder
from tripflow.sources.tables import read_trips, read_zones, table_path
from tripflow.sources.workspace import checkpoint, create_scratch_folder

Alternative = Literal["merge", "shuffle_hash", "broadcast"]

# Maps Spark's physical join operators to strategy names.
_STRATEGY_BY_OPERATOR = {
    "BroadcastHashJoin": "broadcast",
    "SortMergeJoin": "merge",
    "ShuffledHashJoin": "shuffle_hash",
}


def parse_join_strategy(plan: str, join_key: str) -> str | None:
    """Extract the strategy of the join on ``join_key`` from a physical plan string.

    AQE lists the final plan first, so the initial plan is matched only if an empty input eliminated the join.
    """
    match = re.search(rf"({'|'.join(_STRATEGY_BY_OPERATOR)})\b.*\b{join_key}#", plan)
    return _STRATEGY_BY_OPERATOR[match[1]] if match else None


def run_join_strategy_study(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
    n: int = 50,
    alternative: Alternative = "merge",
) -> DataFrame:
    """Run three zone jobs with Spark's default join strategy and an alternative. Fails if the run folder exists.

    Writes executed plans to the ``plans`` subfolder and the returned strategies, counts and timings to
    ``runs`` as CSV. If Spark already picks ``alternative`` by default, a different strategy is used.
    """
    if n < 1:
        raise ValueError("a join needs at least one zone")
    run_folder = get_run_folder(spark, output_dir, "join_strategy_study", run_id)
    if exists(spark, run_folder):
        raise FileExistsError(run_folder)
    session = derive_session(spark, {})
    trips = read_trips(session, trips_path)
    zones = read_zones(session, zones_path)
    register_views(trips=trips, zones=zones)
    jobs: dict[str, Callable[[JoinStrategy], DataFrame]] = {
        "limited_lookup": lambda strategy: session.sql(
            build_limited_lookup_sql(n, strategy, salt_count(session))
        ),
        "intra_borough": lambda strategy: count_within_boroughs(trips, zones, strategy),
        "zone_pairs": lambda strategy: count_zone_pairs(trips, zones, strategy),
    }

    def benchmark_job(job: str, setting: str, strategy: JoinStrategy) -> dict:
        start_time = time.perf_counter()
        query = jobs[job](strategy)
        # Unlike a write, a checkpoint uses the query's own QueryExecution, so executedPlan shows what actually ran.
        result = checkpoint(query)
        elapsed_seconds = time.perf_counter() - start_time
        plan = query._jdf.queryExecution().executedPlan().toString()
        write_file_atomically(
            spark, join_path(run_folder, "plans"), f"{job}_{setting}.txt", plan.encode()
        )
        trip_count = (
            F.sum("total_trips") if "total_trips" in result.columns else F.count("*")
        )
        counts = result.agg(
            F.count("*").alias("result_rows"),
            F.zeroifnull(trip_count).alias("total_trips"),
        ).first()
        strategies = {
            f"{endpoint}_strategy": parse_join_strategy(plan, key)
            for endpoint, key in ZONE_KEYS.items()
        }
        return {
            "job": job,
            "setting": setting,
            **strategies,
            **counts.asDict(),
            "seconds": elapsed_seconds,
        }

    runs = []
    for job in jobs:
        baseline = benchmark_job(job, "default", "auto")
        override = next(
            name
            for name in (alternative, "merge", "shuffle_hash")
            if name != baseline["pickup_strategy"]
        )
        runs += [baseline, benchmark_job(job, "alternative", override)]
    return write_csv_report(
        spark.createDataFrame(pa.Table.from_pylist(runs)),
        join_path(run_folder, "runs"),
        [],
    )


def join_strategy_study(
    spark: SparkSession, data_dir: str, n: int = 50, alternative: Alternative = "merge"
) -> DataFrame:
    """Report each zone job's default and forced pickup join strategies, with result counts for comparison."""
    paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    runs = run_join_strategy_study(
        spark,
        *paths,
        create_scratch_folder(spark, "study"),
        n=n,
        alternative=alternative,
    )
    return runs.select(
        "job",
        "setting",
        F.col("pickup_strategy").alias("strategy"),
        "result_rows",
        "total_trips",
    )
