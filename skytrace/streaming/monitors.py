"""Streaming aggregates for the feed, receivers and aircraft.

Counts need no state or watermark: each micro-batch appends partial aggregates, which are merged on
read. Every delivery is counted however late or early it is, and open minutes and windows are
visible as they update. The last known values of each aircraft are kept in Spark's state store.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import has_position
from skytrace.functions.times import MINUTE_S, floor_time
from skytrace.operators import messages
from skytrace.sources.tables import ROW_VERSION, Table
from skytrace.streaming.ingest import parse_on_time_messages
from skytrace.streaming.runner import (
    MicroBatch,
    StreamJob,
    StreamOptions,
    cached,
    start_query,
)

LIVE_FIELDS = ("cs", "alt", "gs", "trk", "sq")
SNAPSHOT_INTERVAL_BATCHES = 30


def append_partial_aggregates(
    df: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    table: Table,
    options: StreamOptions,
) -> StreamJob:
    """Aggregate each micro-batch with ``agg_fn`` and append it to a table that merges on read."""
    query = start_query(
        df, lambda batch: batch.append_to(table, agg_fn(batch.rows)), options
    )
    return StreamJob(query)


def upsert_with_snapshots(
    state_df: DataFrame, table: Table, options: StreamOptions, snapshot_every: int
) -> StreamJob:
    """Upsert a streaming aggregate, whose keys are updated indefinitely, into a keyed table.

    Every ``snapshot_every`` batches, a full snapshot is written instead of only the changed rows. It
    supersedes earlier loads, so their IDs can be reused and the number of loads stays bounded.
    """

    def upsert(batch: MicroBatch, df: DataFrame) -> None:
        versioned_df = df.withColumn(ROW_VERSION, F.lit(batch.number).cast("long"))
        batch.append_to(
            table, versioned_df, f"slot-{batch.number % (snapshot_every + 1)}"
        )

    def write_batch(batch: MicroBatch) -> None:
        if batch.number == 0 or batch.number % snapshot_every:
            upsert(batch, batch.rows)
            return
        with cached(batch.rows) as changed_df:
            unchanged_df = table.read().join(
                changed_df, list(table.layout.key), "left_anti"
            )
            upsert(batch, unchanged_df.unionByName(changed_df))

    return StreamJob(start_query(state_df, write_batch, options, mode="update"))


def monitor_feed(feed: DataFrame, table: Table, options: StreamOptions) -> StreamJob:
    """Track volume, rejects and delay per minute of ``publish_time``."""
    is_valid = F.isnull("reason")

    def aggregate_by_minute(df: DataFrame) -> DataFrame:
        return df.groupBy(
            floor_time("publish_time", MINUTE_S).alias("minute_start")
        ).agg(
            F.count("*").alias("deliveries"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.count("reason").alias("rejected"),
            F.count_if(is_valid & messages.is_late()).alias("late"),
            F.count_if(is_valid & messages.is_ahead()).alias("ahead"),
            F.count_if(is_valid & messages.is_on_time()).alias("on_time"),
            F.max(F.when(is_valid, messages.delay_s())).alias("worst_delay_s"),
        )

    validated_df = messages.validate_payloads(feed).select(
        "publish_time", "payload", "mg", "reason"
    )
    return append_partial_aggregates(validated_df, aggregate_by_minute, table, options)


def count_traffic(
    feed: DataFrame,
    table: Table,
    options: StreamOptions,
    length: str = "5 minutes",
    refresh: str = "1 minute",
) -> StreamJob:
    """Count messages per sliding window, receiver and aircraft.

    Read the results with :func:`aggregate_receiver_traffic`. Including the aircraft in the key keeps
    distinct counts exact without storing sets, and spreads a high-volume receiver across tasks.
    """

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(F.window("mg", length, refresh), "sid", "hex")
        counts_df = grouped.agg(
            F.count("*").alias("messages"), F.min("alt").alias("lowest")
        )
        return counts_df.withColumn("window_start", F.col("window.start"))

    on_time_df = parse_on_time_messages(feed).select("mg", "sid", "hex", "alt")
    return append_partial_aggregates(on_time_df, aggregate_by_window, table, options)


def aggregate_receiver_traffic(traffic_df: DataFrame) -> DataFrame:
    """Return the message count, aircraft count and minimum altitude per window and receiver."""
    return traffic_df.groupBy("window_start", "sid").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("aircraft"),
        F.min("lowest").alias("lowest"),
    )


def _latest_struct_where(condition: Column, *fields: str) -> Column:
    return F.max(F.when(condition, F.struct("mg", "message_id", *fields)))


def track_aircraft(
    feed: DataFrame,
    table: Table,
    options: StreamOptions,
    snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
) -> StreamJob:
    """Track the last known values of each aircraft; a late message never overwrites a newer value.

    State never expires, which is safe because there are only 2**24 addresses. Future-dated
    messages are ignored, since they would mask subsequent updates.
    """
    latest_position = _latest_struct_where(has_position(), "lat", "lng")
    state_df = (
        messages.parse_messages(feed)
        .filter(~messages.is_ahead())
        .groupBy("hex")
        .agg(
            F.max("mg").alias("last_seen"),
            *(
                _latest_struct_where(F.isnotnull(name), name)[name].alias(name)
                for name in LIVE_FIELDS
            ),
            latest_position["lat"].alias("lat"),
            latest_position["lng"].alias("lng"),
            latest_position["mg"].alias("position_time"),
        )
    )
    return upsert_with_snapshots(state_df, table, options, snapshot_every)
