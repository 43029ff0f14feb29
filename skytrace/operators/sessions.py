"""Sessionization of aircraft messages by inactivity gap, and conversion to the flat schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.fields import is_flag_set, session_id
from skytrace.functions.times import (
    MICROS_PER_SECOND,
    to_timestamp_or_null,
    format_utc_time,
    utc_day,
)
from skytrace.operators.chains import build_session_buckets, join_buckets

GAP_S = 60


def sessionize(messages: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Add ``started``, the earliest ``mg`` of each message's session.

    The input is read twice, so cache or materialize it if it is expensive to compute.
    """
    session_starts = build_session_buckets(messages, ["hex"], "mg", gap_s).select(
        "hex", "bucket", "started"
    )
    return join_buckets(messages, session_starts, ["hex"], "mg", gap_s)


def compute_session_bounds(messages: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Return each session's ID, start, end and message count from a batch or watermarked stream."""
    if messages.isStreaming:
        # Spark merges adjacent windows. Subtract a microsecond so a gap of exactly gap_s splits them.
        window = F.session_window(
            "mg", f"{round(gap_s * MICROS_PER_SECOND) - 1} microseconds"
        )
        windows = messages.groupBy("hex", window).agg(
            F.max("mg").alias("ended"), F.count("*").alias("messages")
        )
        bounds = windows.withColumn("started", F.col("session_window.start"))
    else:
        buckets_by_session = build_session_buckets(
            messages, ["hex"], "mg", gap_s
        ).groupBy("hex", "started")
        bounds = buckets_by_session.agg(
            F.max("last").alias("ended"), F.sum("events").alias("messages")
        )
    with_ids = bounds.withColumn("sessionid", session_id("started"))
    return with_ids.select("sessionid", "hex", "started", "ended", "messages")


def _date_and_time_columns() -> dict[str, Column]:
    return {
        "dmg": utc_day("mg"),
        "tmg": format_utc_time("mg"),
        "dml": utc_day("ml"),
        "tml": format_utc_time("ml"),
    }


def to_flat_messages(messages: DataFrame) -> DataFrame:
    """Convert messages to the 22-field flat message schema, which has no session ID."""
    return messages.withColumns(_date_and_time_columns()).select(
        *schemas.FLAT_MESSAGE.names
    )


def to_flat(sessionized: DataFrame) -> DataFrame:
    """Return one flat row per message, including its session ID."""
    columns = {"sessionid": session_id("started"), **_date_and_time_columns()}
    return sessionized.withColumns(columns).select(*schemas.FLAT.names)


def resessionize(flat: DataFrame, gap_s: float) -> DataFrame:
    """Recompute session IDs with a new gap, keeping the original ID as ``old_sessionid``.

    Addresses are matched case-insensitively. Rows without an address or valid time get a null ID.
    """
    normalized = flat.withColumns(
        {"aircraft": F.upper("hex"), "mg": to_timestamp_or_null("dmg", "tmg")}
    )
    buckets = build_session_buckets(
        normalized.dropna(subset=["aircraft", "mg"]), ["aircraft"], "mg", gap_s
    )
    session_ids = buckets.withColumn("hex", F.col("aircraft")).select(
        "aircraft", "bucket", session_id("started").alias("sessionid")
    )
    renamed = normalized.withColumnRenamed("sessionid", "old_sessionid")
    resessionized = join_buckets(renamed, session_ids, ["aircraft"], "mg", gap_s)
    return resessionized.select(*schemas.FLAT.names, "old_sessionid")


def summarize_recovery(sessionized: DataFrame) -> DataFrame:
    """Return per-session statistics on messages ``recovered`` by the signed-value rules."""
    sessions = sessionized.groupBy("hex", "started").agg(
        F.count("*").alias("messages"),
        F.count_if("recovered").alias("recovered"),
        F.count_if(F.col("vr") < 0).alias("descending"),
        F.count_if(is_flag_set("gnd")).alias("on_ground"),
        F.min("alt").alias("lowest"),
        F.min("vr").alias("steepest"),
    )
    return sessions.select(session_id("started").alias("sessionid"), "*").drop(
        "started"
    )
