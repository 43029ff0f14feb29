"""Streaming jobs that process each aircraft's messages in event-time order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.fields import EMERGENCY_SQUAWKS, icao24
from skytrace.functions.geo import has_position
from skytrace.functions.times import seconds_between, utc_day
from skytrace.operators.paths import CEILING_FT, session_segments
from skytrace.operators.registry import lookup
from skytrace.operators.sessions import GAP_S
from skytrace.operators.timeline import Timeline, greatest_so_far, previous
from skytrace.scratch import materialize
from skytrace.sources import layouts
from skytrace.sources.tables import LOAD_ID, Table, collect_epoch_days
from skytrace.streaming.holdback import write_closed_sessions, write_in_event_time_order
from skytrace.streaming.ingest import parse_on_time_messages
from skytrace.streaming.runner import MicroBatch, StreamJob, StreamOptions

ALERT_SILENCE_S = 600
VELOCITY_AGE_S = 30

_DELIVERY_COLUMNS = ("message_id", "publish_time", "hex", "mg")


def alert_emergencies(
    feed: DataFrame,
    table: Table,
    options: StreamOptions,
    registry: DataFrame,
    silence_s: float = ALERT_SILENCE_S,
) -> StreamJob:
    """Append one alert, enriched with the operator, when an aircraft starts squawking an emergency.

    The same code alerts again only after a different code or ``silence_s`` without any squawk.
    Redeliveries never alert, however late they arrive. The operator lookup is materialized at
    startup, so the registry can be overwritten while the job runs.
    """
    operators_df = materialize(lookup(registry, "operator"))
    is_emergency = F.col("sq").isin(*EMERGENCY_SQUAWKS)
    dedup_table = Table.open(
        table.spark, f"{options.checkpoint}/emergencies", layouts.EMERGENCY_MESSAGES
    )

    def drop_redeliveries(batch: MicroBatch, squawks_df: DataFrame) -> DataFrame:
        emergencies_df = squawks_df.filter(is_emergency)
        if not (days := collect_epoch_days(emergencies_df, utc_day("mg"))):
            return squawks_df
        dedup_table.append(emergencies_df, batch.load_id)
        seen_df = dedup_table.scan_days(days).filter(F.col(LOAD_ID) != batch.load_id)
        return squawks_df.join(seen_df, "message_id", "left_anti")

    def build_alerts(squawks_df: DataFrame) -> DataFrame:
        ordered_df = (
            Timeline.of(squawks_df, ["hex"], ["mg", "message_id", "sq"])
            .merged(F.bool_and("due").alias("due"))
            .annotate(before=previous(F.struct("mg", "sq")))
            .rows
        )
        is_ongoing = F.col("before.sq").eqNullSafe(F.col("sq")) & (
            seconds_between("before.mg", "mg") < silence_s
        )
        onsets_df = ordered_df.filter(F.col("due") & is_emergency & ~is_ongoing)
        return onsets_df.select("*", icao24()).join(operators_df, "icao24", "left")

    squawks_df = (
        parse_on_time_messages(feed)
        .filter(F.isnotnull("sq"))
        .select(*_DELIVERY_COLUMNS, "sq")
    )
    return write_in_event_time_order(
        squawks_df, build_alerts, table, options, silence_s, drop_redeliveries
    )


def pair_velocities(
    feed: DataFrame,
    table: Table,
    options: StreamOptions,
    max_age_s: float = VELOCITY_AGE_S,
) -> StreamJob:
    """Append each position with the aircraft's latest velocity report from the preceding ``max_age_s``.

    Reports are forward-filled per aircraft, which avoids a range join.
    """
    has_velocity = F.isnotnull("gs")

    def attach_velocity(df: DataFrame) -> DataFrame:
        report = F.when(has_velocity, F.struct("mg", "message_id", "gs", "trk", "vr"))
        due_position = F.when(
            F.col("due") & has_position(), F.struct("message_id", "lat", "lng")
        )
        timeline = (
            Timeline.of(df, ["hex"], ["mg"])
            .merged(by=[due_position.alias("position"), report.alias("report")])
            .annotate(report=greatest_so_far(F.col("report")))
            .transform(lambda filled_df: filled_df.filter(F.isnotnull("position")))
            .repeated()
        )
        recent_report = F.when(
            seconds_between("report.mg", "mg") <= max_age_s, F.col("report")
        )
        velocity_columns = (
            recent_report[name].alias(name) for name in ("gs", "trk", "vr")
        )
        return timeline.rows.select(
            "hex",
            "mg",
            "position.*",
            *velocity_columns,
            recent_report["mg"].alias("velocity_time"),
        )

    messages_df = parse_on_time_messages(feed).filter(has_position() | has_velocity)
    reports_df = messages_df.select(*_DELIVERY_COLUMNS, "lat", "lng", "gs", "trk", "vr")
    return write_in_event_time_order(
        reports_df, attach_velocity, table, options, lookback_s=max_age_s
    )


def draw_low_flying(
    feed: DataFrame, table: Table, options: StreamOptions, ceiling_ft: int = CEILING_FT
) -> StreamJob:
    """Append the low-altitude segments of each session when it closes."""
    messages_df = parse_on_time_messages(feed).select(
        *_DELIVERY_COLUMNS, "alt", "lat", "lng"
    )
    build_segments = partial(session_segments, ceiling_ft=ceiling_ft)
    return write_closed_sessions(
        messages_df, lambda df, _: build_segments(df), table, options, GAP_S
    )
