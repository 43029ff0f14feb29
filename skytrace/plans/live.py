"""Streaming jobs run to completion over the retained feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.plans import shared_sql as sql
from skytrace.scratch import new_scratch_path
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table, stream_table
from skytrace.sources.tables import TableLayout, Table
from skytrace.streaming import ingest, monitors, tracks
from skytrace.streaming.runner import StreamJob, StreamOptions


def run_stream_over_feed(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame, Table, StreamOptions], StreamJob],
    layout: TableLayout,
) -> DataFrame:
    """Stream the dataset's feed through a job into a scratch table and return its rows.

    The source has no rate limit, so the storage order of the messages does not matter.
    """
    table = Table.scratch(spark, layout)
    options = StreamOptions(new_scratch_path(spark, "checkpoint"))
    start_job(stream_table(spark, data_dir, "feed_messages"), table, options).finish()
    return table.read()


def stream_flat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream on-time messages into the flat table, tagged with their session IDs."""
    return run_stream_over_feed(spark, data_dir, ingest.ingest_flat, layouts.FLAT)


STREAM_FLAT_SESSIONS_SQL = (
    f"WITH {sql.FEED_CTE} SELECT {sql.FLAT_COLUMNS} FROM streamed"
)


def stream_nested_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the nested table, with one row per session."""
    return run_stream_over_feed(spark, data_dir, ingest.ingest_nested, layouts.NESTED)


STREAM_NESTED_SESSIONS_SQL = f"WITH {sql.FEED_CTE} {sql.nested('streamed')}"


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages that streaming ingestion excludes as ``late`` or ``ahead``."""
    captured_df = run_stream_over_feed(
        spark, data_dir, ingest.capture_late, layouts.LATE_MESSAGES
    )
    return captured_df.select("message_id", "hex", "sid", "mg", "delay_s", "reason")


STREAM_LATE_MESSAGES_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT message_id, hex, sid, mg, delay_s, if(delay_s > 0, 'late', 'ahead') AS reason
    FROM messages WHERE abs(delay_s) >= 60"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed, deduplicating by ``message_id``."""
    deduplicated_df = run_stream_over_feed(
        spark, data_dir, ingest.land_once, layouts.RAW_FEED
    )
    payload_size = F.octet_length("payload").cast("long")
    return deduplicated_df.withColumn("payload_bytes", payload_size).drop("payload")


STREAM_DROP_REDELIVERIES_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT DISTINCT message_id, publish_time, octet_length(payload) AS payload_bytes FROM decoded"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute feed volume, rejection and delay metrics."""
    return run_stream_over_feed(
        spark, data_dir, monitors.monitor_feed, layouts.FEED_HEALTH
    )


STREAM_FEED_HEALTH_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT date_trunc('minute', publish_time) AS minute_start, count(*) AS deliveries,
        sum(octet_length(payload))::BIGINT AS payload_bytes, count(reason) AS rejected,
        count(*) FILTER (delay >= 60) AS late, count(*) FILTER (delay <= -60) AS ahead,
        count(*) FILTER (abs(delay) < 60) AS on_time, max(delay) AS worst_delay_s
    FROM (SELECT *, if(reason IS NULL, {sql.seconds("mg", "publish_time")}, NULL) AS delay
        FROM inspected)
    GROUP BY ALL"""


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per receiver over five-minute windows that slide every minute."""
    counts_df = run_stream_over_feed(
        spark, data_dir, monitors.count_traffic, layouts.WINDOW_TRAFFIC
    )
    return monitors.aggregate_receiver_traffic(counts_df)


STREAM_TRAFFIC_WINDOWS_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT date_trunc('minute', mg) - to_minutes(back) AS window_start, sid, count(*) AS messages,
        count(DISTINCT hex) AS aircraft, min(alt) AS lowest
    FROM (SELECT *, unnest(range(5)) AS back FROM on_time) GROUP BY ALL"""


def stream_live_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each aircraft's last known position, altitude, velocity, callsign and squawk."""
    return run_stream_over_feed(
        spark, data_dir, monitors.track_aircraft, layouts.LIVE_AIRCRAFT
    )


STREAM_LIVE_AIRCRAFT_SQL = f"""
    WITH {sql.FEED_CTE},
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY mg, message_id) AS n,
            if(lat IS NOT NULL AND lng IS NOT NULL, n, NULL) AS placed
        FROM messages WHERE delay_s > -60)
    SELECT hex, max(mg) AS last_seen, arg_max(cs, n) AS cs, arg_max(alt, n) AS alt,
        arg_max(gs, n) AS gs, arg_max(trk, n) AS trk, arg_max(sq, n) AS sq,
        arg_max(lat, placed) AS lat, arg_max(lng, placed) AS lng,
        arg_max(mg, placed) AS position_time
    FROM ranked GROUP BY hex"""


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert at the start of each emergency squawk, enriched with the operator."""
    registry_df = read_table(spark, data_dir, "aircraft_database")
    start_job = partial(tracks.alert_emergencies, registry=registry_df)
    return run_stream_over_feed(spark, data_dir, start_job, layouts.EMERGENCY_ALERTS)


STREAM_EMERGENCY_ALERTS_SQL = f"""
    WITH {sql.FEED_CTE}, {sql.OPERATORS_CTE},
    squawks AS (
        SELECT *, lag(sq) OVER w = sq AND lag(mg) OVER w > mg - INTERVAL 10 MINUTE AS ongoing
        FROM (SELECT DISTINCT message_id, hex, mg, sq FROM on_time WHERE sq IS NOT NULL)
        WINDOW w AS (PARTITION BY hex ORDER BY mg, message_id))
    SELECT message_id, hex, mg, sq, operator
    FROM squawks LEFT JOIN operators ON icao24 = lower(hex)
    WHERE sq IN (7500, 7600, 7700) AND ongoing IS NOT TRUE"""


def stream_position_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed position to its aircraft's latest velocity in the preceding 30 seconds."""
    return run_stream_over_feed(
        spark, data_dir, tracks.pair_velocities, layouts.POSITION_VELOCITY
    )


STREAM_POSITION_VELOCITY_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT p.message_id, p.hex, p.mg, p.lat, p.lng, v.gs, v.trk, v.vr, v.mg AS velocity_time
    FROM on_time p LEFT JOIN LATERAL (
        SELECT * FROM on_time r
        WHERE r.hex = p.hex AND r.gs IS NOT NULL AND r.mg BETWEEN p.mg - INTERVAL 30 SECOND AND p.mg
        ORDER BY r.mg DESC, r.message_id DESC LIMIT 1) v ON true
    WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL"""


def stream_low_altitude_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the low-altitude map layer directly from the streaming feed."""
    return run_stream_over_feed(
        spark, data_dir, tracks.draw_low_flying, layouts.LOW_SEGMENTS
    )


STREAM_LOW_ALTITUDE_SEGMENTS_SQL = f"""
    WITH {sql.FEED_CTE},
    pairs AS (
        SELECT *, {sql.VERTEX} AS vertex,
            lag({sql.VERTEX}) OVER (PARTITION BY sessionid ORDER BY mg, lng, lat, alt) AS previous
        FROM (SELECT * REPLACE ({sql.WRAPPED_LNG} AS lng) FROM streamed
            WHERE alt < 6500 AND {sql.IS_DRAWABLE}))
    SELECT sessionid, mg AS event_time, alt, {sql.SEGMENT} AS line
    FROM pairs WHERE previous IS NOT NULL"""
