"""Forecast a day's hourly aircraft counts per receiver from the preceding days.

Traffic is modelled as the product of the receiver's share of the network, the network's daily
seasonality and the weekday's volume. The receiver's own seasonality gains weight as its history
grows.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.times import utc_hour
from skytrace.operators.stored import get_timestamped_rows
from skytrace.scratch import materialize

# Expected historical count for an hour at which the observed count and the prior have equal weight.
PRIOR_AIRCRAFT = 30
# Relative weight, in the volume estimate, of past days on the same weekday as the forecast day.
SAME_WEEKDAY_WEIGHT = 20


def _volume_ratio(history: DataFrame, day: datetime.date) -> tuple[float, float]:
    """Return the total historical volume and the expected volume of ``day`` as a fraction of it."""
    daily_volumes = history.groupBy("dmg").agg(F.sum("aircraft").alias("volume"))
    weight = F.when(F.weekday("dmg") == day.weekday(), SAME_WEEKDAY_WEIGHT).otherwise(1)
    weighted_mean = F.sum(weight * F.col("volume")) / F.sum(weight)
    total, expected = daily_volumes.agg(F.sum("volume"), weighted_mean).first()
    return (total, expected / total) if total else (1, 0.0)


def forecast_traffic(flat_df: DataFrame, day: datetime.date) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts on ``day`` for receivers with history."""
    hourly_counts = materialize(
        get_timestamped_rows(flat_df.filter(F.isnotnull("sid") & (F.col("dmg") <= day)))
        .groupBy("sid", "dmg", utc_hour("event_time").alias("hour_of_day"))
        .agg(F.count_distinct("hex").alias("aircraft"))
    )
    history = hourly_counts.filter(F.col("dmg") < day)
    total, ratio = _volume_ratio(history, day)

    def sum_aircraft(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("aircraft").alias(output_col))

    join_keys = ["sid", "hour_of_day"]
    receiver_hours = (
        sum_aircraft(history, "by_receiver", "sid")
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(sum_aircraft(history, "by_hour", "hour_of_day"), "hour_of_day", "left")
        .join(sum_aircraft(history, "seen", *join_keys), join_keys, "left")
        .join(
            sum_aircraft(
                hourly_counts.filter(F.col("dmg") == day), "actual", *join_keys
            ),
            join_keys,
            "left",
        )
        .fillna(0)
    )
    baseline = F.col("by_receiver") * (F.col("by_hour") / total)
    adjusted = baseline * (F.col("seen") + PRIOR_AIRCRAFT) / (baseline + PRIOR_AIRCRAFT)
    return receiver_hours.select(
        *join_keys, "actual", (adjusted * ratio).alias("forecast")
    )
