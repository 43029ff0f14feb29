"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.timeline import Timeline, remaining_sum, running_sum

BUCKETS_PER_LOG_UNIT = 16


def log_bucket(value_col: str) -> Column:
    """Return an order-preserving log-scale bucket index, so any range needs few buckets."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each key's finite values.

    For an even count, this is the mean of the two middle values.

    Spark's built-in ``median`` holds a group's distinct values in one task's memory. This instead
    counts each distinct value and locates the median using cumulative counts over value buckets.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("value")).dropna(
        subset="value"
    )
    ranked = (
        Timeline.of(values, keys, ["value"], log_bucket("value"))
        .merged()
        .annotate(
            up_to=running_sum(F.col("copies")), from_here=remaining_sum(F.col("copies"))
        )
    )
    middle_values = ranked.rows.filter(
        "up_to - copies <= from_here AND from_here - copies <= up_to"
    )
    return middle_values.groupBy(*keys).agg(F.avg("value").alias("median"))
