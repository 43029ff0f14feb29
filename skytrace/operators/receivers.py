"""Receiver network health metrics: outages, coverage gaps, range, delay and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.fields import is_flag_set
from skytrace.functions.geo import Circle, bearing, position_to_cell, is_valid_position
from skytrace.functions.times import (
    is_valid_time,
    seconds_between,
    to_timestamp_unchecked,
)
from skytrace.operators.chains import build_session_buckets
from skytrace.operators.sessions import GAP_S
from skytrace.operators.stored import get_timestamped_rows
from skytrace.operators.tracks import (
    MAX_DROPOUT_S,
    max_plausible_distance_km,
    step_km,
    step_s,
    pair_consecutive_fixes,
)

MIN_OUTAGE_S = 1800
SECTOR_DEGREES = 10
BAND_FT = 5000
DELAY_PERCENTILES = (50, 95, 99)
# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def detect_outages(flat: DataFrame, min_outage_s: float = MIN_OUTAGE_S) -> DataFrame:
    """Find gaps of at least ``min_outage_s`` between a receiver's consecutive logged times."""
    logged_times = flat.filter(F.isnotnull("sid") & is_valid_time("dml", "tml")).select(
        "sid", to_timestamp_unchecked("dml", "tml").alias("logged")
    )
    gaps = build_session_buckets(logged_times, ["sid"], "logged", min_outage_s).select(
        "sid",
        F.col("heard_before").alias("silent_from"),
        F.col("first").alias("silent_to"),
        seconds_between("heard_before", "first").alias("silent_s"),
    )
    return gaps.filter(F.col("silent_s") >= min_outage_s)


def find_coverage_gaps(
    flat: DataFrame, max_dropout_s: float = MAX_DROPOUT_S, cells_per_degree: int = 10
) -> DataFrame:
    """Compute the count and mean duration of in-flight signal dropouts per grid cell.

    A *dropout* is a gap long enough to end a session between two consecutive airborne fixes of an
    aircraft that are a plausible distance apart. It is assigned to the first fix's grid cell.
    """
    airborne_pairs = pair_consecutive_fixes(
        get_timestamped_rows(flat.filter(~is_flag_set("gnd"))), keys=["hex"]
    ).rows
    dropouts = airborne_pairs.filter(step_s().between(GAP_S, max_dropout_s)).filter(
        step_km() <= max_plausible_distance_km(step_s())
    )
    cell = position_to_cell(cells_per_degree, "before.lat", "before.lng").alias("cell")
    cell_stats = dropouts.groupBy(cell).agg(
        F.count("*").alias("dropouts"),
        F.count_distinct("hex").alias("aircraft"),
        F.avg(step_s()).alias("mean_silent_s"),
    )
    return cell_stats.select("cell.*", "dropouts", "aircraft", "mean_silent_s")


def compute_reception_range(flat: DataFrame, coverage: Circle) -> DataFrame:
    """Compute a receiver's reception range per compass sector and altitude band."""
    fixes = flat.filter(is_valid_position() & F.isnotnull("alt")).withColumn(
        "km", coverage.distance()
    )
    direction = bearing(coverage.lat, coverage.lng, "lat", "lng")
    sector = F.floor(direction / SECTOR_DEGREES) * SECTOR_DEGREES
    band = F.try_subtract("alt", F.pmod("alt", BAND_FT))
    return (
        fixes.filter((F.col("km") > 0) & (F.col("km") <= coverage.radius_km))
        .groupBy(sector.alias("sector"), band.alias("band"))
        .agg(
            F.count("*").alias("fixes"),
            F.max("km").alias("farthest_km"),
            F.avg("km").alias("mean_km"),
        )
    )


def estimate_logging_delay(flat: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from transmission to logging, per receiver and day."""
    sent_us, logged_us = (
        F.unix_micros(to_timestamp_unchecked(*c))
        for c in (("dmg", "tmg"), ("dml", "tml"))
    )
    quantiles = [percent / 100 for percent in DELAY_PERCENTILES]
    delays_ms = F.percentile_approx(
        (logged_us - sent_us) / 1000, quantiles, RANK_ACCURACY
    )
    return (
        flat.filter(is_valid_time("dmg", "tmg") & is_valid_time("dml", "tml"))
        .groupBy("sid", "dmg")
        .agg(
            F.count("*").alias("messages"),
            *(
                delays_ms[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    flat: DataFrame, min_share: float = 0.02, max_error: float = 0.0025
) -> DataFrame:
    """Find all aircraft that account for at least ``min_share`` of a receiver's messages.

    Uses a frequent-items sketch. Counts are accurate to within ``max_error`` times the receiver's
    total, so no aircraft below ``min_share - 2 * max_error`` is reported. Only one fixed-size
    sketch per receiver and task is shuffled.
    """
    # The sketch's error is at most 3.5 / capacity, and Spark allocates a capacity of more than 4/3
    # of the tracked item count.
    max_items_tracked = math.ceil(3 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    receivers = (
        flat.dropna(subset=["sid", "hex"])
        .groupBy("sid")
        .agg(
            F.count("*").alias("receiver_messages"),
            F.expr(
                f"approx_top_k(upper(hex), {top_k}, {max(max_items_tracked, top_k)})"
            ).alias("top"),
        )
    )
    top_aircraft = receivers.select(
        "sid", F.inline("top").alias("hex", "messages"), "receiver_messages"
    )
    return top_aircraft.filter(
        F.col("messages") >= (min_share - max_error) * F.col("receiver_messages")
    )
