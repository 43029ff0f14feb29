"""Merge session fragments that a stream wrote separately because of late-arriving messages.

Both jobs take a table, the stream's load ID prefix, the days to scan and the session gap. The days
must fully cover the fragments. Only rows written by this stream are updated, even if they have
since been compacted with other rows, and only their load partitions are rewritten. Both jobs are
idempotent and return the duration in seconds of the longest merged session.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.fields import session_id
from skytrace.functions.times import to_timestamp_or_null, seconds_between
from skytrace.operators import nesting
from skytrace.operators.chains import sessionize_buckets
from skytrace.scratch import materialize
from skytrace.sources.tables import (
    LOAD_ID,
    FIRST_LOAD_ID,
    LoadPartition,
    Table,
    format_day_partition,
    format_epoch_days,
)


def join_flat_sessions(
    table: Table, prefix: str, days: Collection[int], gap_s: float
) -> float:
    """Assign the first fragment's session ID to every row of a fragmented session."""
    key_cols = ["hex", "sessionid"]

    def get_fragment_spans(df: DataFrame) -> DataFrame:
        event_time = to_timestamp_or_null("dmg", "tmg")
        return df.groupBy(*key_cols).agg(
            F.min(event_time).alias("first"), F.max(event_time).alias("last")
        )

    def reassign_session_ids(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "sessionid", F.coalesce(session_id("started"), "sessionid")
        )

    return _merge_session_fragments(
        table, prefix, days, gap_s, key_cols, get_fragment_spans, reassign_session_ids
    )


def join_nested_sessions(
    table: Table, prefix: str, days: Collection[int], gap_s: float
) -> float:
    """Merge all fragments of a session into a single row.

    Messages that tie on event and logged time are ordered by their fragments' header fields.
    """
    key_cols = ["hex", "window_start"]

    def get_fragment_spans(df: DataFrame) -> DataFrame:
        last_event_time = F.array_max("transponder.mg").alias("last")
        return df.select(
            *key_cols, F.col("window_start").alias("first"), last_event_time
        )

    def merge_fragments(df: DataFrame) -> DataFrame:
        fragments = df.filter(F.isnotnull("started")).withColumn(
            "window_start", F.col("started")
        )
        sessions = nesting.to_nested(
            nesting.explode_messages(fragments), session="window_start"
        )
        merged = sessions.withColumn(FIRST_LOAD_ID, F.lit(prefix))
        return df.filter(F.isnull("started")).select(*merged.columns).union(merged)

    return _merge_session_fragments(
        table, prefix, days, gap_s, key_cols, get_fragment_spans, merge_fragments
    )


def _merge_session_fragments(
    table: Table,
    prefix: str,
    days: Collection[int],
    gap_s: float,
    key_cols: list[str],
    get_fragment_spans: Callable[[DataFrame], DataFrame],
    merge_fragments: Callable[[DataFrame], DataFrame],
) -> float:
    """Find fragmented sessions and rewrite their load partitions with ``merge_fragments``.

    The callback receives all rows in those partitions. ``started`` holds the merged session's start
    time for fragment rows and is null for the rest.
    """

    def scan_loads(loads: list[LoadPartition]) -> DataFrame:
        return table.scan_loads(loads).withColumn(
            "is_own", F.col(FIRST_LOAD_ID).startswith(prefix)
        )

    stream_rows = scan_loads(table.loads(format_epoch_days(days))).filter("is_own")
    sessionized = sessionize_buckets(
        get_fragment_spans(stream_rows), ["hex"], gap_s
    ).withColumn("pieces", F.count("*").over(Window.partitionBy("hex", "started")))
    fragments = materialize(sessionized.filter("pieces > 1"))
    (max_duration_s,) = fragments.agg(F.max(seconds_between("started", "last"))).first()
    if max_duration_s is None:
        return 0

    affected_partitions = stream_rows.join(fragments, key_cols, "left_semi").select(
        format_day_partition(table.layout.day), LOAD_ID
    )
    loads = [LoadPartition(*row) for row in affected_partitions.distinct().collect()]
    session_starts = fragments.select(
        *key_cols, F.lit(True).alias("is_own"), "started"
    ).distinct()
    table.replace_loads(
        loads,
        merge_fragments(
            scan_loads(loads).join(session_starts, [*key_cols, "is_own"], "left")
        ),
        prefix,
    )
    return max_duration_s
