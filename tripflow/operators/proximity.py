"""Find unmatched rides: those with no other ride close in time, origin and destination.

A ride is a point in seven dimensions: its time, and x, y and z of each endpoint. Rides are indexed by
grid block, and each probes only the blocks within its reach. That replicates a ride about ten times,
so rides are partitioned by time slot, and replicated only inside the task that searches the slot.

A skewed slot, too large for one task, is partitioned by block instead. Pairwise comparison in dense
blocks would be quadratic, but there a cheaper prefilter finds a match for nearly every ride.
The exact search then runs on a sparse, evenly spaced remainder. No candidate is ever skipped.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.common import all_of, all_not_null
from tripflow.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from tripflow.functions.times import seconds_interval, wall_clock_seconds
from tripflow.operators.columns import compute_once
from tripflow.operators.joins import size_aware_join, salt_count, skewed_join
from tripflow.schemas import (
    DROPOFF_POINT,
    COORDINATE_COLUMNS,
    PICKUP_POINT,
    PICKUP_TIME,
)
from tripflow.sources.workspace import stage

RIDE_COLUMNS = [PICKUP_TIME, *COORDINATE_COLUMNS]

# Block side lengths, in multiples of the reach. Wider search blocks mean less replication but more comparisons.
_SEARCH_BLOCK_SIDE = 5
_NEIGHBOUR_BLOCK_SIDE = 3
# Tolerance for floating-point error at block and cell boundaries.
_SAFETY_FACTOR = 1.001
# Slot length, in multiples of the time limit. A slot also receives the rides within that limit on either side.
_SLOT_WIDTH = 12
# Once replicated, this many rides take about 50 MB to sort.
_MAX_RIDES_PER_SLOT = 65_536


@dataclass(frozen=True)
class Reach:
    """Maximum time difference and distances between two matching rides. All three limits are inclusive."""

    seconds: int = 300
    pickup_km: float = 0.2
    dropoff_km: float = 0.5

    def __post_init__(self) -> None:
        if not (
            self.seconds > 0
            and 0 < self.pickup_km <= 500
            and 0 < self.dropoff_km <= 500
        ):
            raise ValueError(
                "a reach must be positive, and its distances at most 500 km"
            )

    def ends(self) -> list[tuple[tuple[str, str], float]]:
        """Return the coordinate columns and distance limit of each endpoint."""
        return [(PICKUP_POINT, self.pickup_km), (DROPOFF_POINT, self.dropoff_km)]


def find_unmatched_rides(
    rides: DataFrame, reach: Reach, slot_rides: int = _MAX_RIDES_PER_SLOT
) -> DataFrame:
    """Return the rides that have no other ride within reach.

    ``rides`` must have distinct rows of valid ``RIDE_COLUMNS`` values. It is scanned repeatedly, so materialize it.
    A slot with more than ``slot_rides`` rides is distributed across all tasks; this does not affect the result.
    """
    slots_in_reach = F.sequence(
        _time_slot(reach, -reach.seconds), _time_slot(reach, reach.seconds)
    )
    slotted = rides.select(*RIDE_COLUMNS, F.explode(slots_in_reach).alias("slot"))
    skewed_slots = (
        slotted.groupBy("slot")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > slot_rides)
    )
    slotted = size_aware_join(slotted, skewed_slots, ["slot"], "left")
    # Partitions are only half full on average, which leaves headroom for those that get the rush hours.
    num_partitions = max(
        salt_count(rides.sparkSession), math.ceil(2 * rides.count() / slot_rides)
    )
    unskewed_unmatched = _search_by_slot(
        slotted.filter(F.isnull("crowd")), reach, num_partitions
    )
    return _search_by_block(slotted.filter(all_not_null("crowd")), reach).unionByName(
        unskewed_unmatched
    )


def _search_by_slot(slotted: DataFrame, reach: Reach, num_partitions: int) -> DataFrame:
    """Return the unmatched rides in the given slots, partitioning by slot.

    Slots are assigned to partitions round-robin. Since ``task`` is a join key, both sides reuse one shuffle.
    """
    assigned = slotted.withColumn(
        "task", F.pmod("slot", F.lit(num_partitions)).cast("int")
    )
    # Without this filter, Spark infers the null checks on one join side only, which prevents shuffle reuse.
    partitioned = assigned.filter(all_not_null("task", *RIDE_COLUMNS)).repartitionById(
        num_partitions, "task"
    )
    indexed = _index_by_block(partitioned, reach, _SEARCH_BLOCK_SIDE, "task", "slot")
    probe_keys = {key: f"sought_{key}" for key in ("block", "slot", "task")}
    probes = _explode_to_nearby_blocks(
        partitioned, reach, _SEARCH_BLOCK_SIDE, "task", "slot"
    ).withColumnsRenamed(probe_keys)
    same_block = all_of(F.col(key) == F.col(name) for key, name in probe_keys.items())
    # Matching is symmetric, so a ride that no probe matches has no match of its own.
    not_found = indexed.join(
        probes.hint("merge"), same_block & _match_condition(reach), "left_anti"
    )
    unmatched = stage(
        not_found.select(
            "slot", *[F.col(f"other_{name}").alias(name) for name in RIDE_COLUMNS]
        ),
        "lone-rides",
    )
    return unmatched.filter(F.col("slot") == _time_slot(reach)).select(*RIDE_COLUMNS)


def _search_by_block(slotted: DataFrame, reach: Reach) -> DataFrame:
    """Return the unmatched rides in the given slots, handling skew in both slots and blocks."""
    candidates = stage(
        _prefilter_unmatched(slotted.filter(F.col("slot") == _time_slot(reach)), reach),
        "unsettled-rides",
    )
    probes = _explode_to_nearby_blocks(candidates, reach, _SEARCH_BLOCK_SIDE)
    pairs = skewed_join(
        _index_by_block(slotted, reach, _SEARCH_BLOCK_SIDE), probes, ["block"]
    )
    return candidates.join(
        pairs.filter(_match_condition(reach)).select(*RIDE_COLUMNS).distinct(),
        RIDE_COLUMNS,
        "left_anti",
    )


def _prefilter_unmatched(rides: DataFrame, reach: Reach) -> DataFrame:
    """Return the rides still unmatched after two cheap checks. The input rides must be distinct.

    Rides that share a cell whose diagonal is within the reach match without being compared.
    That leaves at most one ride per cell, and so a bounded number per block. These are compared
    within their own block only, stopping at the first match.
    """
    time_axis, *spatial_axes = _scaled_coordinates(reach)
    cell_keys = [
        F.floor(time_axis),
        *[F.floor(axis * (math.sqrt(3) * _SAFETY_FACTOR)) for axis in spatial_axes],
    ]
    singletons = (
        rides.groupBy(*cell_keys)
        .agg(
            F.count("*").alias("rides"),
            *[F.min(name).alias(name) for name in RIDE_COLUMNS],
        )
        .filter(F.col("rides") == 1)
        .select(*RIDE_COLUMNS, _block_key(reach, _NEIGHBOUR_BLOCK_SIDE).alias("block"))
        .repartition("block")
    )
    others = singletons.select(
        *[F.col(name).alias(f"other_{name}") for name in singletons.columns],
        *_time_bounds(reach),
    )
    same_block = F.col("block") == F.col("other_block")
    return singletons.join(
        others.hint("merge"), same_block & _match_condition(reach), "left_anti"
    ).select(*RIDE_COLUMNS)


def _scaled_coordinates(reach: Reach) -> list[Column]:
    """Return a ride's seven coordinates, scaled so that matching rides differ by at most 1 on each."""
    spatial_axes = [
        axis / km for point, km in reach.ends() for axis in cartesian_km(*point)
    ]
    return [wall_clock_seconds(PICKUP_TIME) / reach.seconds, *spatial_axes]


def _time_slot(reach: Reach, offset_seconds: int = 0) -> Column:
    """Return the slot of the pickup time shifted by ``offset_seconds``."""
    return F.floor(
        (wall_clock_seconds(PICKUP_TIME) + offset_seconds)
        / (reach.seconds * _SLOT_WIDTH)
    )


def _block_key(reach: Reach, side: int) -> Column:
    """Hash a ride's block coordinates. Collisions only add candidates, which the match condition rejects."""
    return F.xxhash64(*[F.floor(axis / side) for axis in _scaled_coordinates(reach)])


def _index_by_block(rides: DataFrame, reach: Reach, side: int, *kept: str) -> DataFrame:
    """Return one candidate row per ride, keyed by the block that contains it."""
    other_cols = [F.col(name).alias(f"other_{name}") for name in RIDE_COLUMNS]
    return rides.select(
        _block_key(reach, side).alias("block"), *other_cols, *_time_bounds(reach), *kept
    )


def _explode_to_nearby_blocks(
    rides: DataFrame, reach: Reach, side: int, *kept: str
) -> DataFrame:
    """Explode each ride into one row per block within its reach."""
    axes = {f"axis_{i}": axis for i, axis in enumerate(_scaled_coordinates(reach))}
    exploded = compute_once(rides.select(*RIDE_COLUMNS, *kept), **axes)
    for name in axes:
        first, last = (
            F.floor((F.col(name) + offset) / side)
            for offset in (-_SAFETY_FACTOR, _SAFETY_FACTOR)
        )
        exploded = exploded.withColumn(name, F.explode(F.sequence(first, last)))
    return exploded.select(F.xxhash64(*axes).alias("block"), *RIDE_COLUMNS, *kept)


def _time_bounds(reach: Reach) -> tuple[Column, Column]:
    time = F.col(PICKUP_TIME)
    margin = seconds_interval(reach.seconds)
    return (time - margin).alias("earliest"), (time + margin).alias("latest")


def _match_condition(reach: Reach) -> Column:
    """Build the exact match predicate, with the cheap comparisons ahead of the haversine distances."""
    conditions = [F.col(PICKUP_TIME).between(F.col("earliest"), F.col("latest"))]
    for (_, latitude), km in reach.ends():
        degrees = math.degrees(km / EARTH_RADIUS_KM) * _SAFETY_FACTOR
        conditions.append(
            F.abs(F.col(latitude) - F.col(f"other_{latitude}")) <= degrees
        )
    conditions.append(
        ~all_of(F.col(name) == F.col(f"other_{name}") for name in RIDE_COLUMNS)
    )
    for point, km in reach.ends():
        conditions.append(
            haversine_km(*point, *[f"other_{name}" for name in point]) <= km
        )
    return all_of(conditions)
