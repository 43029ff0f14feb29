"""Track analysis: session summaries, distances, state vectors and position anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.fields import callsign, is_flag_set, nulls_last
from skytrace.functions.geo import (
    distance_km,
    has_position,
    is_valid_position,
    wrap_degrees,
)
from skytrace.functions.times import MICROS_PER_SECOND, floor_time, seconds_between
from skytrace.operators.rows import mode_by_key
from skytrace.operators.sessions import GAP_S
from skytrace.operators.stored import (
    FIX_ORDER,
    SESSION_KEY,
    build_fix_timeline,
    build_event_timeline,
    select_session_keys,
    session_rows,
    get_timestamped_rows,
)
from skytrace.operators.timeline import Timeline, greatest_so_far, latest, previous
from skytrace.scratch import materialize

STATE_FIELDS = ("cs", "alt", "gs", "trk", "vr", "sq")
RESAMPLE_INTERVAL_S = 10

# Limits on plausible movement: a position error margin plus an upper bound on aircraft speed.
POSITION_TOLERANCE_KM = 1.0
MAX_SPEED_KM_S = 0.5
# After a longer reception gap, an airborne aircraft may have landed or left the area.
MAX_DROPOUT_S = 900


def summarize_sessions(flat: DataFrame) -> DataFrame:
    """Summarize each session's time range, counts, callsign, altitude range and top speed."""
    df = session_rows(flat)
    stats = df.groupBy(*SESSION_KEY).agg(
        F.min("event_time").alias("started"),
        F.max("event_time").alias("ended"),
        F.count("*").alias("messages"),
        F.count_if(has_position()).alias("positions"),
        F.count_distinct("sid").alias("receivers"),
        F.min("alt").alias("lowest"),
        F.max("alt").alias("highest"),
        F.max("gs").alias("top_speed"),
    )
    return stats.join(
        mode_by_key(df, SESSION_KEY, callsign(), "callsign"), [*SESSION_KEY], "left"
    )


def pair_consecutive_fixes(
    df: DataFrame, keys: Sequence[str] = SESSION_KEY
) -> Timeline:
    """Return distinct fixes per key, with the previous fix as ``before`` (null for the first)."""
    return build_fix_timeline(df, keys=keys).annotate(
        before=previous(F.struct(*FIX_ORDER))
    )


def step_km() -> Column:
    return distance_km("before.lat", "before.lng", "lat", "lng")


def step_s() -> Column:
    return seconds_between("before.event_time", "event_time")


def max_plausible_distance_km(elapsed_s: Column | float) -> Column | float:
    """Return the maximum distance an aircraft can plausibly move in ``elapsed_s`` seconds."""
    return POSITION_TOLERANCE_KM + MAX_SPEED_KM_S * elapsed_s


def compute_session_distances(flat: DataFrame) -> DataFrame:
    """Compute each session's path length (including position jumps) and start-to-end distance."""
    fix = F.struct(*FIX_ORDER)
    sessions = (
        pair_consecutive_fixes(session_rows(flat))
        .rows.groupBy(*SESSION_KEY)
        .agg(
            F.sum("copies").alias("fixes"),
            F.coalesce(F.sum(step_km()), F.lit(0.0)).alias("flown_km"),
            F.min(fix).alias("first"),
            F.max(fix).alias("last"),
        )
    )
    direct_km = distance_km("first.lat", "first.lng", "last.lat", "last.lng")
    return sessions.withColumn("direct_km", direct_km).drop("first", "last")


def position_jumps(flat: DataFrame) -> DataFrame:
    """Find fixes implausibly far from the same address's previous fix, across sessions and days."""
    steps = pair_consecutive_fixes(
        get_timestamped_rows(flat), keys=["hex"]
    ).rows.select(
        "hex",
        "event_time",
        "lat",
        "lng",
        step_s().alias("elapsed_s"),
        step_km().alias("distance_km"),
    )
    return steps.filter(
        F.col("distance_km") > max_plausible_distance_km(F.col("elapsed_s"))
    )


def stitch_flights(flat: DataFrame, max_dropout_s: float = MAX_DROPOUT_S) -> DataFrame:
    """Assign each session with a fix a ``flight_id``, the ID of its flight's first session.

    A session continues its aircraft's previous one if both are airborne at the gap, and the gap is
    plausible in time and distance. This stops poor reception from splitting one flight into many.
    """
    fix = F.struct(*FIX_ORDER, is_flag_set("gnd").alias("grounded"))
    endpoints = (
        session_rows(flat)
        .filter(is_valid_position())
        .groupBy(*SESSION_KEY)
        .agg(F.min(fix).alias("first"), F.max(fix).alias("last"))
    )
    is_continuation = (
        F.expr("NOT grounded AND NOT before.grounded")
        & step_s().between(0, max_dropout_s)
        & (step_km() <= max_plausible_distance_km(step_s()))
    )
    sessions = materialize(endpoints.select(*SESSION_KEY, "first.*", "last"))
    flights = (
        Timeline.of(sessions, ["hex"], ["event_time", "sessionid"])
        .annotate(before=previous(F.col("last")))
        .annotate(
            flight_id=latest(
                F.when(is_continuation, None).otherwise(F.col("sessionid"))
            )
        )
    )
    first_fix = F.col("event_time")
    last_fix = F.col("last.event_time")
    return flights.rows.select(
        *SESSION_KEY,
        "flight_id",
        first_fix.alias("first_fix"),
        last_fix.alias("last_fix"),
    )


def state_vectors(flat: DataFrame) -> DataFrame:
    """Return every fix with ``STATE_FIELDS`` forward-filled within its session.

    If several values share a timestamp, the maximum is used.
    """
    fix = F.when(is_valid_position(), F.struct("lat", "lng")).alias("fix")
    timeline = Timeline.of(
        session_rows(flat),
        SESSION_KEY,
        ["event_time"],
        census=select_session_keys(flat),
    )
    deduplicated = timeline.merged(
        *(F.max(name).alias(name) for name in STATE_FIELDS), by=[fix]
    )
    forward_filled = deduplicated.annotate(
        **{
            name: greatest_so_far(
                F.when(F.isnotnull(name), F.struct("event_time", name))
            )
            for name in STATE_FIELDS
        }
    )
    fixes = (
        forward_filled.transform(lambda df: df.filter(F.isnotnull("fix")))
        .repeated()
        .rows
    )
    return fixes.select(
        *SESSION_KEY, "event_time", "fix.*", *(f"{n}.{n}" for n in STATE_FIELDS)
    )


def resample(
    flat: DataFrame, interval_s: float = RESAMPLE_INTERVAL_S, max_gap_s: float = GAP_S
) -> DataFrame:
    """Resample positions at a fixed interval, interpolating gaps shorter than ``max_gap_s``.

    Longitude follows the shorter arc. If several fixes share a timestamp, the minimum is used.
    """
    min_fix = F.min(F.struct("lng", "lat", *nulls_last("alt")))
    coordinates = (
        min_fix[name].cast("double").alias(name) for name in ("lat", "lng", "alt")
    )
    segments = build_event_timeline(
        session_rows(flat).filter(is_valid_position()), *coordinates
    ).annotate(before=previous(F.struct("event_time", "lat", "lng", "alt")))

    interval_us = round(interval_s * MICROS_PER_SECOND)
    curr_us = F.unix_micros("event_time")
    prev_us = F.unix_micros("before.event_time")
    exclusive_start = F.timestamp_micros(
        F.when(step_s() < max_gap_s, prev_us).otherwise(curr_us - 1)
    )
    samples = (
        segments.rows.withColumn(
            "first_tick",
            F.unix_micros(floor_time(exclusive_start, interval_s)) + interval_us,
        )
        .filter(F.col("first_tick") <= curr_us)
        .withColumn("eastward", wrap_degrees(F.col("lng") - F.col("before.lng")))
        .withColumn(
            "tick", F.explode(F.sequence("first_tick", curr_us, F.lit(interval_us)))
        )
        .withColumn(
            "share",
            F.when(
                F.col("tick") < curr_us, (F.col("tick") - prev_us) / (curr_us - prev_us)
            ),
        )
        .withColumn("unwrapped", F.expr("before.lng + share * eastward"))
    )
    return samples.select(
        *SESSION_KEY,
        F.timestamp_micros("tick").alias("tick"),
        F.expr(
            "if(share IS NULL, lat, before.lat + share * (lat - before.lat)) AS lat"
        ),
        F.coalesce(wrap_degrees("unwrapped"), "lng").alias("lng"),
        F.expr(
            "if(share IS NULL, alt, before.alt + share * (alt - before.alt)) AS alt"
        ),
    )
