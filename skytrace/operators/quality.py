"""Data quality checks and cleanup for the stored message tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.fields import nulls_last, session_id
from skytrace.functions.geo import is_finite
from skytrace.functions.times import to_timestamp_or_null, seconds_between
from skytrace.operators.chains import build_session_buckets, sessionize_buckets
from skytrace.operators.sessions import GAP_S
from skytrace.operators.stored import SESSION_KEY, session_rows, get_timestamped_rows
from skytrace.operators.timeline import Timeline, greatest_before
from skytrace.scratch import materialize

CANDIDATE_GAPS_S = (15, 30, 60, 120, 300, 900)
NUMERIC_READINGS = [name for name in schemas.READINGS.names if name != "cs"]


def deduplicate(flat: DataFrame) -> DataFrame:
    """Keep each transmission's first-logged row, counting ``copies`` and distinct ``receivers``."""
    transmission_key = ["dmg", "tmg", "tt", *schemas.READINGS.names]
    reception = F.struct(
        *nulls_last("dml", "tml", "sid", "aid", "fid", "mt", "sessionid", "hex")
    )
    # The set of receivers is bounded by the network's size and, unlike a distinct count, avoids a
    # second shuffle of these wide rows.
    deduplicated = flat.groupBy(
        F.upper("hex").alias("aircraft"), *transmission_key
    ).agg(
        F.min(reception).alias("first"),
        F.count("*").alias("copies"),
        F.size(F.collect_set("sid")).cast("long").alias("receivers"),
    )
    return deduplicated.select("*", "first.*").select(
        *schemas.FLAT.names, "copies", "receivers"
    )


def reconcile(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Count the messages in each table and their one-to-one matches, per session ID."""
    message_cols = ("mg", "tt", "cs", "alt", "lat", "lng")
    flat_side = (
        flat.filter(F.isnotnull("sessionid"))
        .withColumn("mg", to_timestamp_or_null("dmg", "tmg"))
        .select("sessionid", *message_cols, F.lit(1).alias("flat_rows"))
    )
    # The outer explode keeps sessions that have no messages, with a count of 0.
    exploded = nested.select(
        session_id("window_start").alias("sessionid"),
        F.posexplode_outer("transponder").alias("index", "element"),
    )
    nested_side = exploded.select(
        "sessionid",
        *(f"element.{name}" for name in message_cols),
        F.isnotnull("index").cast("int").alias("nested_rows"),
    )
    counts = [F.sum(side).alias(side) for side in ("flat_rows", "nested_rows")]
    matched_count = F.sum(
        F.least(F.zeroifnull("flat_rows"), F.zeroifnull("nested_rows"))
    )
    sessions = (
        flat_side.unionByName(nested_side, allowMissingColumns=True)
        .groupBy("sessionid", *message_cols)
        .agg(*counts)
        .groupBy("sessionid")
        .agg(*counts, matched_count.alias("matched"))
    )
    status = (
        F.when(F.isnull("nested_rows"), "flat_only")
        .when(F.isnull("flat_rows"), "nested_only")
        .when(F.greatest("flat_rows", "nested_rows") == F.col("matched"), "same")
        .otherwise("different")
    )
    return sessions.withColumn("status", status).fillna(0)


def audit_sessions(flat: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Find stored sessions with an incorrect ID, an internal gap, or no gap before their start."""
    sessions = (
        build_session_buckets(session_rows(flat), SESSION_KEY, "event_time", gap_s)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("first").alias("started"),
            F.max("last").alias("ended"),
            F.sum("events").alias("messages"),
            (F.max("started") > F.min("first")).alias("inner_gap"),
        )
    )
    by_aircraft = Timeline.of(materialize(sessions), ["hex"], ["started", "sessionid"])
    ordered = by_aircraft.annotate(heard_before=greatest_before(F.col("ended"))).rows
    is_continuation = F.coalesce(
        seconds_between("heard_before", "started") < gap_s, F.lit(False)
    )
    return ordered.select(
        *SESSION_KEY,
        "started",
        "ended",
        "messages",
        (F.col("sessionid") != session_id("started")).alias("bad_id"),
        "inner_gap",
        is_continuation.alias("continues_earlier"),
    ).filter("bad_id OR inner_gap OR continues_earlier")


def compute_gap_sensitivity(
    flat: DataFrame, gaps_s: Sequence[int] = CANDIDATE_GAPS_S
) -> DataFrame:
    """Compute session counts and sizes for each candidate gap in a single pass over the input.

    Rows are sessionized with the shortest gap, and those sessions are merged for the longer gaps.
    """
    buckets = build_session_buckets(
        get_timestamped_rows(flat), ["hex"], "event_time", min(gaps_s)
    )
    base_sessions = buckets.groupBy("hex", F.col("started").alias("first")).agg(
        F.max("last").alias("last"), F.sum("events").alias("events")
    )
    with_gaps = base_sessions.withColumn(
        "gap_s", F.explode(F.lit(sorted(set(gaps_s))).cast("array<long>"))
    )
    sessions = (
        sessionize_buckets(with_gaps, ["hex", "gap_s"], F.col("gap_s"))
        .groupBy("hex", "gap_s", "started")
        .agg(F.sum("events").alias("messages"), F.max("last").alias("ended"))
    )
    return sessions.groupBy("gap_s").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("messages") == 1).alias("single_message"),
        F.max("messages").alias("largest"),
        F.avg(seconds_between("started", "ended")).alias("mean_duration_s"),
    )


def profile_fields(flat: DataFrame) -> DataFrame:
    """Compute non-null counts and finite min/max per day, transmission type and numeric field."""

    def profile_field(name: str) -> Column:
        value = F.col(name).cast("double")
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("messages"),
            F.count(name).alias("filled"),
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
        )

    profiles = F.array(*map(profile_field, NUMERIC_READINGS)).alias("profiles")
    return (
        flat.groupBy("dmg", "tt")
        .agg(profiles)
        .select("dmg", "tt", F.inline("profiles"))
    )


def summarize_aircraft_days(flat: DataFrame) -> DataFrame:
    """Fingerprint a flat table by row count, session count and time range per day and aircraft."""
    return flat.groupBy("dmg", "hex").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sessionid").alias("sessions"),
        F.min("tmg").alias("first_tmg"),
        F.max("tmg").alias("last_tmg"),
    )
