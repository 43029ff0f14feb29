"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.fields import is_flag_set
from skytrace.functions.geo import position_to_cell, is_valid_position
from skytrace.functions.times import MINUTE_S, floor_time
from skytrace.operators.rows import shuffle_partitions
from skytrace.operators.stored import SESSION_KEY, session_rows

SEED = 7
MAX_SPEED_KT = 2000


def is_held_out() -> Column:
    """Return whether an aircraft is in the fixed 25% holdout set, by its address's last digit."""
    return F.substring("hex", -1, 1).isin("0", "1", "2", "3")


def is_velocity_report() -> Column:
    """Return whether a row's ground speed and track are within valid ranges."""
    return F.col("gs").between(0, MAX_SPEED_KT) & F.col("trk").between(0, 360)


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


def repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort within partitions by ``keys`` so seeded sampling is reproducible."""
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def compute_waypoints(flat_df: DataFrame, cells_per_degree: float) -> DataFrame:
    """Average the time and position of each session's fixes per ``minute`` and grid ``cell``.

    All fixes are used, but ``weight`` is normalized to sum to 1 per minute, so high-rate
    transponders are not overweighted. Speed and ``grounded`` are aggregated over the whole minute.
    Decoding errors inflate altitudes, so ``alt`` is the minimum over the waypoint's fixes, falling
    back to ``lowest``, the minimum over the whole minute.
    """
    minute = floor_time("event_time", MINUTE_S)
    cell = F.when(is_valid_position(), position_to_cell(cells_per_degree))
    visits = (
        session_rows(flat_df)
        .groupBy(*SESSION_KEY, minute.alias("minute"), cell.alias("cell"))
        .agg(
            F.count(cell).alias("fixes"),
            F.avg(F.unix_micros("event_time") - F.unix_micros(minute))
            .cast("long")
            .alias("micros"),
            *(F.avg(name).alias(name) for name in ("lat", "lng", "gs")),
            F.count("gs").alias("reports"),
            F.min("alt").cast("double").alias("alt"),
            F.bool_or(is_flag_set("gnd")).alias("grounded"),
        )
    )
    minute_window = Window.partitionBy(*SESSION_KEY, "minute")
    speed_sum = F.sum(F.col("gs") * F.col("reports")).over(minute_window)
    waypoints = visits.select(
        *SESSION_KEY,
        "minute",
        "cell",
        F.timestamp_micros(F.unix_micros("minute") + F.col("micros")).alias(
            "event_time"
        ),
        "lat",
        "lng",
        F.coalesce("alt", F.min("alt").over(minute_window)).alias("alt"),
        F.min("alt").over(minute_window).alias("lowest"),
        F.try_divide(speed_sum, F.sum("reports").over(minute_window)).alias("gs"),
        F.bool_or("grounded").over(minute_window).alias("grounded"),
        F.try_divide("fixes", F.sum("fixes").over(minute_window)).alias("weight"),
    )
    return waypoints.filter(F.isnotnull("cell"))
