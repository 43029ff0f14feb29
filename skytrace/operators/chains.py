"""Gap-based sessionization of events, used for sessions, episodes and outages.

Events are grouped into time buckets as wide as the inactivity gap. Two events in one bucket are
less than the gap apart, so a bucket never spans a session boundary and can be reduced to its first
and last timestamps with map-side partial aggregation. Only the buckets are sorted per key, and
there is at most one per gap-length interval regardless of the key's event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.times import floor_time, seconds_between


def aggregate_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_s: float,
    *aggregations: Column,
) -> DataFrame:
    """Compute ``first``, ``last``, ``events`` and ``aggregations`` per key and non-empty ``bucket``."""
    if gap_s <= 0:
        raise ValueError(f"the gap must be positive, not {gap_s}")
    return df.groupBy(*keys, floor_time(time_col, gap_s).alias("bucket")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
        *aggregations,
    )


def sessionize_buckets(
    buckets: DataFrame, keys: Sequence[str], gap_s: Column | float
) -> DataFrame:
    """Assign intervals (``first`` to ``last``) to sessions. None may span a session boundary.

    Adds ``heard_before``, the latest event time in the key's earlier intervals, and ``started``,
    the session start time. A gap of ``gap_s`` or more starts a new session.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = seconds_between("heard_before", "first") < gap_s
    start_marker = F.when(is_same_session, None).otherwise(F.col("first"))
    session_start = F.max(start_marker).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.withColumn("heard_before", previous_end).withColumn(
        "started", session_start
    )


def session_end_time(keys: Sequence[str]) -> Column:
    """Return the last event time of each sessionized bucket's session."""
    return F.max("last").over(Window.partitionBy(*keys, "started"))


def build_session_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_s: float,
    *aggregations: Column,
) -> DataFrame:
    """Sessionize :func:`aggregate_time_buckets` output. Group by ``started`` for whole sessions."""
    return sessionize_buckets(
        aggregate_time_buckets(df, keys, time_col, gap_s, *aggregations), keys, gap_s
    )


def join_buckets(
    df: DataFrame, buckets: DataFrame, keys: Sequence[str], time_col: str, gap_s: float
) -> DataFrame:
    """Left-join each row to its time bucket in ``buckets``.

    Including the bucket in the join key spreads a hot key across partitions, and adaptive query
    execution splits a single skewed bucket.
    """
    bucketed = df.withColumn("bucket", floor_time(time_col, gap_s))
    return bucketed.join(buckets, [*keys, "bucket"], "left").drop("bucket")
