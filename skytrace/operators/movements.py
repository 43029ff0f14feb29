"""Detect takeoffs and landings, and derive turnaround times and traffic flows from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import distance_km, grid_index, is_valid_position
from skytrace.functions.times import seconds_between
from skytrace.operators.medians import exact_medians
from skytrace.operators.stored import (
    FIX_ORDER,
    SESSION_KEY,
    build_event_timeline,
    select_session_keys,
    session_rows,
)
from skytrace.operators.timeline import Timeline, following, latest, previous, upcoming
from skytrace.scratch import materialize

FLOW_CELLS_PER_DEGREE = 10


def detect_movements(flat: DataFrame) -> DataFrame:
    """Detect on-ground state changes per session, located at the position fix nearest in time."""
    rows = session_rows(flat).filter(F.isnotnull("gnd") | is_valid_position())
    timeline = build_event_timeline(
        rows,
        F.bool_or(F.col("gnd") != 0).alias("grounded"),
        F.min(F.when(is_valid_position(), F.struct(*FIX_ORDER))).alias("fix"),
        census=select_session_keys(flat),
    )
    states = timeline.annotate(
        was_grounded=previous(F.col("grounded")),
        earlier=latest(F.col("fix")),
        later=upcoming(F.col("fix")),
    )
    since_fix_s = seconds_between("earlier.event_time", "event_time")
    until_fix_s = seconds_between("event_time", "later.event_time")
    nearest_fix = F.when(until_fix_s < since_fix_s, F.col("later")).otherwise(
        F.coalesce("earlier", "later")
    )
    return states.rows.filter(F.col("grounded") != F.col("was_grounded")).select(
        *SESSION_KEY,
        "event_time",
        F.when(F.col("grounded"), "landing").otherwise("takeoff").alias("movement"),
        nearest_fix["lat"].alias("lat"),
        nearest_fix["lng"].alias("lng"),
    )


def _pair_consecutive_movements(
    movements: DataFrame, first_type: str, next_type: str
) -> DataFrame:
    """Return ``first_type`` movements whose aircraft's ``next`` movement is of ``next_type``.

    The two movements may belong to different sessions.
    """
    details = F.struct("sessionid", "event_time", "movement", "lat", "lng")
    by_aircraft = Timeline.of(
        materialize(movements), ["hex"], ["event_time", "sessionid"]
    )
    paired = by_aircraft.annotate(next=following(details)).rows
    return paired.filter(
        (F.col("movement") == first_type) & (F.col("next.movement") == next_type)
    )


def compute_turnarounds(movements: DataFrame) -> DataFrame:
    """Compute the ground time from each landing to the aircraft's next takeoff.

    Takes the output of :func:`detect_movements`. A large ``moved_km`` indicates an unobserved
    flight in between.
    """
    return _pair_consecutive_movements(movements, "landing", "takeoff").select(
        "hex",
        F.col("sessionid").alias("landing_sessionid"),
        F.col("event_time").alias("landed"),
        F.col("next.sessionid").alias("takeoff_sessionid"),
        F.col("next.event_time").alias("took_off"),
        seconds_between("event_time", "next.event_time").alias("ground_s"),
        distance_km("lat", "lng", "next.lat", "next.lng").alias("moved_km"),
    )


def aggregate_flows(
    movements: DataFrame, cells_per_degree: int = FLOW_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute flight count, aircraft count and median duration per origin-destination cell pair.

    Takes the output of :func:`detect_movements`.
    """
    endpoint_cols = {
        "from_lat": "lat",
        "from_lng": "lng",
        "to_lat": "next.lat",
        "to_lng": "next.lng",
    }
    route = F.struct(
        *(
            grid_index(c, cells_per_degree).alias(name)
            for name, c in endpoint_cols.items()
        )
    )
    flights = _pair_consecutive_movements(movements, "takeoff", "landing")
    legs = materialize(
        flights.filter(F.isnotnull("lat") & F.isnotnull("next.lat")).select(
            "hex",
            route.alias("route"),
            seconds_between("event_time", "next.event_time").alias("s"),
        )
    )
    counts = legs.groupBy("route").agg(
        F.count("*").alias("legs"), F.count_distinct("hex").alias("aircraft")
    )
    route_stats = counts.join(exact_medians(legs, ["route"], "s"), "route")
    return route_stats.select(
        "route.*", "legs", "aircraft", F.col("median").alias("median_s")
    )
