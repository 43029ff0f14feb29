"""Pipeline stages that sessionize messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions import fields, times
from skytrace.jobs.replay import sessionize_payloads
from skytrace.operators import nesting, sessions
from skytrace.plans import shared_sql as sql
from skytrace.plans.ingest import parse_messages
from skytrace.plans.live import run_stream_over_feed
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.streaming import ingest


def _sessionized(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize_payloads(read_table(spark, data_dir, "feed_messages"))


def key_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per aircraft address, the grouping key for sessionization."""
    return (
        parse_messages(spark, data_dir)
        .groupBy("hex")
        .agg(F.count("*").alias("messages"))
    )


KEY_BY_AIRCRAFT_SQL = (
    f"WITH {sql.FEED_CTE} SELECT hex, count(*) AS messages FROM messages GROUP BY hex"
)


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start time, end time and message count of each session in the feed."""
    return sessions.compute_session_bounds(parse_messages(spark, data_dir))


_SESSION_BOUNDS_SELECT = (
    "SELECT sessionid, hex, started, max(mg) AS ended, count(*) AS messages"
)
SESSION_WINDOW_SQL = (
    f"WITH {sql.FEED_CTE} {_SESSION_BOUNDS_SELECT} FROM replayed GROUP BY ALL"
)


def session_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and session start time."""
    return _sessionized(spark, data_dir).select("hex", "mg", "started")


SESSION_START_SQL = f"WITH {sql.FEED_CTE} SELECT hex, mg, started FROM replayed"


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each session's start time as the UTC string used in its session ID."""
    formatted_start = times.format_utc_timestamp("started").alias("started_text")
    return session_window(spark, data_dir).select("hex", "started", formatted_start)


FORMAT_TIMESTAMP_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT DISTINCT hex, started, strftime(started, '%Y-%m-%d %H:%M:%S.%f') AS started_text
    FROM replayed"""


def session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flat table's session ID for each row of the nested table."""
    nested_df = read_table(spark, data_dir, "transponder_v2").select(
        "hex", "window_start"
    )
    return nested_df.withColumn("sessionid", fields.session_id("window_start"))


SESSION_ID_SQL = f"""
    WITH {sql.ELEMENTS_CTE}
    SELECT hex, window_start, {sql.session_id("window_start")} AS sessionid FROM nested_rows"""


def nest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sessionized feed to nested rows without writing them."""
    return nesting.to_nested(_sessionized(spark, data_dir))


NEST_MESSAGES_SQL = f"WITH {sql.FEED_CTE} {sql.nested('replayed')}"


def group_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each session's event times into a sorted array."""
    grouped = _sessionized(spark, data_dir).groupBy(
        "hex", F.col("started").alias("window_start")
    )
    return grouped.agg(F.sort_array(F.collect_list("mg")).alias("event_times"))


GROUP_SESSIONS_SQL = f"""
    SELECT hex, window_start, [m.mg FOR m IN transponder] AS event_times
    FROM ({NEST_MESSAGES_SQL})"""


def session_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields of each session's latest message."""
    return nesting.build_session_headers(_sessionized(spark, data_dir))


SESSION_HEADER_SQL = f"SELECT * EXCLUDE (transponder) FROM ({NEST_MESSAGES_SQL})"


def flat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sessionized feed to flat rows without writing them."""
    return sessions.to_flat(_sessionized(spark, data_dir))


FLAT_SESSIONS_SQL = f"WITH {sql.FEED_CTE} SELECT {sql.FLAT_COLUMNS} FROM replayed"


def label_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per session ID and day. Sessions that span midnight keep the same ID."""
    flat_df = flat_sessions(spark, data_dir)
    return flat_df.groupBy("sessionid", "dmg").agg(F.count("*").alias("messages"))


LABEL_SESSIONS_SQL = f"""
    WITH {sql.FEED_CTE} SELECT sessionid, dmg, count(*) AS messages FROM replayed GROUP BY ALL"""


def explode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode nested sessions into one row per message, including the session ID."""
    flat_df = nesting.unnest(nesting.to_nested(_sessionized(spark, data_dir)))
    return flat_df.drop("mt", "sid", "aid", "fid")


EXPLODE_SESSIONS_SQL = (
    f"SELECT * EXCLUDE (mt, sid, aid, fid) FROM ({FLAT_SESSIONS_SQL})"
)


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep messages published within a minute of their event time, as streaming ingestion does."""
    return ingest.parse_on_time_messages(read_table(spark, data_dir, "feed_messages"))


DROP_LATE_SQL = f"WITH {sql.FEED_CTE} SELECT * EXCLUDE (delay_s) FROM on_time"


def emit_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the log of sessions closed by the watermark."""
    return run_stream_over_feed(
        spark, data_dir, ingest.log_sessions, layouts.SESSION_LOG
    )


EMIT_CLOSED_SESSIONS_SQL = f"""
    WITH {sql.FEED_CTE} {_SESSION_BOUNDS_SELECT} FROM streamed GROUP BY ALL
    HAVING ended + INTERVAL 60 SECOND <= (SELECT max(mg) - INTERVAL 720 SECOND FROM on_time)"""
