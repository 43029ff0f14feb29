"""Traffic volume and concurrency metrics over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import has_position
from skytrace.functions.times import HOUR_S, floor_time, shift_time
from skytrace.operators.sessions import GAP_S
from skytrace.operators.stored import compute_session_spans, get_timestamped_rows
from skytrace.operators.timeline import Timeline, running_sum
from skytrace.scratch import materialize

# 2**14 registers give a standard error of 0.8% using at most 16 KB per day.
SKETCH_BITS = 14


def hourly_traffic(flat: DataFrame) -> DataFrame:
    """Compute exact traffic counts per clock hour, including the number of first-seen aircraft."""
    aircraft_hours = (
        get_timestamped_rows(flat)
        .groupBy(floor_time("event_time", HOUR_S).alias("hour_start"), "hex")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(has_position()).alias("positions"),
            F.count_distinct("sessionid").alias("sessions"),
        )
    )
    is_new = F.col("hour_start") == F.min("hour_start").over(Window.partitionBy("hex"))
    return (
        aircraft_hours.withColumn("is_new", is_new)
        .groupBy("hour_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("positions").alias("positions"),
            F.count("*").alias("aircraft"),
            F.sum("sessions").alias("sessions"),
            F.count_if("is_new").alias("new_aircraft"),
        )
    )


def compute_peak_concurrency(flat: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """For each hour with session starts, return their count and the peak concurrency at a start.

    A session stays open until ``gap_s`` after its last message, as it does during ingestion.
    """
    open_event = F.struct(F.col("started").alias("time"), F.lit(1).alias("change"))
    close_event = F.struct(
        shift_time("ended", gap_s).alias("time"), F.lit(-1).alias("change")
    )
    events = materialize(
        compute_session_spans(flat).select(F.inline(F.array(open_event, close_event)))
    )
    concurrency = (
        Timeline.of(events, [], ["time"])
        .merged(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .annotate(open=running_sum(F.col("change")))
    )
    hour = floor_time("time", HOUR_S).alias("hour_start")
    return (
        concurrency.rows.filter("starts > 0")
        .groupBy(hour)
        .agg(
            F.sum("starts").alias("starts"),
            F.max("open").alias("peak"),
            F.min_by("time", F.struct(-F.col("open"), "time")).alias("peak_at"),
        )
    )


def build_daily_sketches(flat: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of aircraft addresses per day."""
    # Hash first, because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(F.upper("hex")), SKETCH_BITS)
    return flat.dropna(subset=["hex", "dmg"]).groupBy("dmg").agg(sketch.alias("sketch"))


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct aircraft from one sketch per day."""
    by_day = Window.orderBy(F.unix_date("dmg"))
    frame_starts = {"day": 0, "week": -6, "total": Window.unboundedPreceding}
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(by_day.rangeBetween(start, 0))
        ).alias(f"{period}_aircraft")
        for period, start in frame_starts.items()
    )
    return sketches.select("dmg", *estimates)
