"""Streaming ingestion. Each job takes a stream of deliveries and the table to append to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.times import utc_day
from skytrace.jobs import corrections
from skytrace.operators import messages, nesting, sessions
from skytrace.sources.tables import LOAD_ID, Table
from skytrace.streaming.holdback import write_closed_sessions
from skytrace.streaming.runner import (
    MicroBatch,
    StreamJob,
    StreamOptions,
    cached,
    start_query,
)


def parse_on_time_messages(feed: DataFrame, allow_signed: bool = False) -> DataFrame:
    return messages.parse_messages(feed, allow_signed).filter(messages.is_on_time())


def with_event_watermark(on_time_df: DataFrame, options: StreamOptions) -> DataFrame:
    """Add a watermark on ``mg`` that drops no on-time message delivered within ``disorder_s``.

    The tolerance applies twice: the latest event can lead the broker's clock and the next can lag it.
    """
    return on_time_df.withWatermark(
        "mg", f"{options.disorder_s + 2 * messages.TOLERANCE_S} seconds"
    )


def ingest_flat(
    feed: DataFrame,
    table: Table,
    options: StreamOptions,
    gap_s: float = sessions.GAP_S,
    allow_signed: bool = False,
) -> StreamJob:
    """Append each closed session's messages to a flat table, tagged with the session ID."""
    on_time_df = parse_on_time_messages(feed, allow_signed)
    merge_sessions = corrections.join_flat_sessions
    return write_closed_sessions(
        on_time_df,
        lambda closed_df, _: sessions.to_flat(closed_df),
        table,
        options,
        gap_s,
        merge_sessions,
    )


def ingest_nested(
    feed: DataFrame,
    table: Table,
    options: StreamOptions,
    gap_s: float = sessions.GAP_S,
    allow_signed: bool = False,
) -> StreamJob:
    """Append each closed session to a nested table as a single row."""
    on_time_df = parse_on_time_messages(feed, allow_signed)
    merge_sessions = corrections.join_nested_sessions

    def nest_sessions(closed_df: DataFrame, message_count: int | None) -> DataFrame:
        return nesting.to_nested(closed_df, count=message_count)

    return write_closed_sessions(
        on_time_df, nest_sessions, table, options, gap_s, merge_sessions
    )


def append_stream(df: DataFrame, table: Table, options: StreamOptions) -> StreamJob:
    """Append every row of a stream to ``table`` exactly once."""
    return StreamJob(
        start_query(df, lambda batch: batch.append_to(table, batch.rows), options)
    )


def capture_late(feed: DataFrame, table: Table, options: StreamOptions) -> StreamJob:
    """Append the valid late or future-dated messages that session ingestion skips, to merge later."""
    late_or_ahead_df = messages.parse_messages(feed).filter(~messages.is_on_time())
    reason = F.when(messages.is_late(), "late").otherwise("ahead")
    output_df = late_or_ahead_df.withColumns(
        {"delay_s": messages.delay_s(), "reason": reason}
    )
    return append_stream(output_df, table, options)


def capture_rejects(feed: DataFrame, table: Table, options: StreamOptions) -> StreamJob:
    """Append deliveries with invalid payloads, along with the rejection reason."""
    return append_stream(messages.get_rejected_payloads(feed), table, options)


def land_once(feed: DataFrame, table: Table, options: StreamOptions) -> StreamJob:
    """Append deliveries deduplicated by ``message_id``, however late a redelivery arrives.

    Each batch is anti-joined against the landing table, so no state grows or expires. A redelivery
    keeps its ``publish_time``, so only the batch's day partitions and ID range are scanned.
    """

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as deliveries_df:
            days, min_id, max_id = deliveries_df.agg(
                F.collect_set(F.unix_date(utc_day("publish_time"))),
                F.min("message_id"),
                F.max("message_id"),
            ).first()
            existing_df = table.scan_days(days).filter(
                F.col("message_id").between(min_id, max_id)
                & (F.col(LOAD_ID) != batch.load_id)
            )
            batch.append_to(
                table, deliveries_df.join(existing_df, "message_id", "left_anti")
            )

    return StreamJob(start_query(feed, write_batch, options))


def log_sessions(
    feed: DataFrame, table: Table, options: StreamOptions, gap_s: float = sessions.GAP_S
) -> StreamJob:
    """Append one row per session once the watermark has passed it; open sessions stay in state."""
    watermarked_df = with_event_watermark(parse_on_time_messages(feed), options)
    return append_stream(
        sessions.compute_session_bounds(watermarked_df, gap_s), table, options
    )
