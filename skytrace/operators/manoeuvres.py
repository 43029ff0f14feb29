"""Detect flight phases, circling, geofence visits and emergency episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.fields import EMERGENCY_SQUAWKS, is_flag_set
from skytrace.functions.geo import Circle
from skytrace.functions.times import MINUTE_S, floor_time, seconds_between
from skytrace.operators.chains import build_session_buckets
from skytrace.operators.sessions import GAP_S
from skytrace.operators.stored import (
    SESSION_KEY,
    build_fix_timeline,
    session_rows,
    get_timestamped_rows,
)
from skytrace.operators.timeline import Timeline, previous, running_sum

LEVEL_BAND_FT = 300
FULL_CIRCLE_DEGREES = 360


def flight_phases(flat: DataFrame, level_band_ft: float = LEVEL_BAND_FT) -> DataFrame:
    """Group consecutive minutes into ``climb``, ``level`` or ``descent`` phases by median altitude.

    The window processes only one row per session and minute, regardless of the message rate.
    """
    median_altitudes = (
        session_rows(flat)
        .filter(F.isnotnull("alt"))
        .groupBy(*SESSION_KEY, floor_time("event_time", MINUTE_S).alias("minute"))
        .agg(F.median("alt").alias("height"))
    )
    window = Window.partitionBy(*SESSION_KEY).orderBy("minute")
    is_consecutive = seconds_between(F.lag("minute").over(window), "minute") == MINUTE_S
    change = F.col("change")
    phase = (
        F.when(change > level_band_ft, "climb")
        .when(change < -level_band_ft, "descent")
        .when(change.isNotNull(), "level")
    )
    is_phase_start = ~F.col("phase").eqNullSafe(F.lag("phase").over(window))
    altitude_delta = F.col("height") - F.lag("height").over(window)
    minutes = (
        median_altitudes.withColumn("change", F.when(is_consecutive, altitude_delta))
        .withColumn("phase", phase)
        .withColumn("opening", F.when(is_phase_start, F.col("minute")))
        .withColumn("first_minute", F.max("opening").over(window))
    )
    return (
        minutes.filter(F.isnotnull("phase"))
        .groupBy(*SESSION_KEY, "first_minute", "phase")
        .agg(F.count("*").alias("minutes"), F.sum("change").alias("change_ft"))
    )


def circling_sessions(
    flat: DataFrame, min_sweep: int = FULL_CIRCLE_DEGREES
) -> DataFrame:
    """Find sessions whose airborne track swept at least ``min_sweep`` degrees, with their net turn."""
    headings = session_rows(flat).filter(
        F.col("trk").between(0, 359) & ~is_flag_set("gnd")
    )
    turn = F.zeroifnull(
        F.pmod(F.col("trk") - F.col("before") + 180, FULL_CIRCLE_DEGREES) - 180
    )
    turns = (
        Timeline.of(headings, SESSION_KEY, ["event_time", "trk"])
        .merged()
        .annotate(before=previous(F.col("trk")))
        .annotate(turned=running_sum(turn))
    )
    sessions = turns.rows.groupBy(*SESSION_KEY).agg(
        (F.max("turned") - F.min("turned")).alias("sweep"),
        F.sum(turn).alias("net_turn"),
    )
    return sessions.filter(F.col("sweep") >= min_sweep)


def geofence_visits(flat: DataFrame, geofence: Circle) -> DataFrame:
    """Return each run of a session's consecutive fixes inside ``geofence``, numbered by ``visit``."""
    is_outside = geofence.distance() > geofence.radius_km

    def aggregate_visits(fixes: DataFrame) -> DataFrame:
        # The running count of outside fixes is constant within a visit, so it serves as a group key.
        return (
            fixes.filter(~is_outside)
            .groupBy(*SESSION_KEY, "fixes_outside")
            .agg(
                F.min("event_time").alias("entered"),
                F.max("event_time").alias("last_inside"),
                F.sum("copies").alias("fixes"),
                F.min("alt").alias("lowest"),
                F.min(geofence.distance()).alias("closest_km"),
            )
        )

    numbered_visits = (
        build_fix_timeline(session_rows(flat), F.min("alt").alias("alt"))
        .annotate(fixes_outside=running_sum(is_outside.cast("int")))
        .transform(aggregate_visits)
        .ordered_by("entered", "fixes_outside")
        .annotate(visit=running_sum(F.lit(1)))
    )
    return numbered_visits.rows.select(
        *SESSION_KEY, "visit", "entered", "last_inside", "fixes", "lowest", "closest_km"
    )


def emergency_episodes(flat: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Find periods in which an aircraft squawked an emergency code or set the emergency flag."""
    is_emergency_squawk = F.col("sq").isin(*EMERGENCY_SQUAWKS)
    signals = get_timestamped_rows(
        flat.filter(is_emergency_squawk | (F.col("emer") != 0))
    )
    ranked_squawk = F.when(
        is_emergency_squawk, F.struct("event_time", (-F.col("sq")).alias("rank"), "sq")
    )
    buckets = build_session_buckets(
        signals,
        ["hex"],
        "event_time",
        gap_s,
        F.min(ranked_squawk).alias("code"),
        F.min("alt").alias("alt"),
    )
    return buckets.groupBy("hex", "started").agg(
        F.max("last").alias("ended"),
        F.sum("events").alias("signals"),
        F.min("code")["sq"].alias("squawk"),
        F.min("alt").alias("lowest"),
    )
