"""Predict aircraft positions with a learned linear combination of dead-reckoning estimates.

Velocity is estimated from both the last two fixes and the last velocity report, and turn rate
from the last two reports. Each estimate gives an east and north displacement, weighted by a
regression. Both axes share the same weights, so the model applies anywhere on earth.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import (
    KM_PER_DEGREE,
    KM_PER_S_PER_KNOT,
    is_valid_position,
    wrap_degrees,
)
from skytrace.functions.times import seconds_between
from skytrace.models.features import clamp, is_held_out, is_velocity_report
from skytrace.operators.stored import (
    FIX_ORDER,
    SESSION_KEY,
    build_event_timeline,
    session_rows,
)
from skytrace.operators.timeline import greatest_from_here, previous
from skytrace.operators.tracks import MAX_SPEED_KM_S
from skytrace.scratch import materialize

LEAD_S = 30
# A velocity derived from fixes TRUSTED_BASELINE_S apart has the same weight as a fresh report.
# A report's weight is halved at an age of STALE_REPORT_S.
TRUSTED_BASELINE_S = 2.0
STALE_REPORT_S = 15.0
MAX_TURN_RADIANS = 1.0

_TERMS = ("tracked", "reported", "turning")
_DEAD_RECKONING_WEIGHTS = (1.0, 1.0, 0.0)


def build_forecast_examples(flat_df: DataFrame, lead_s: float = LEAD_S) -> DataFrame:
    """Build one example per session, with its last fix as ``target``.

    The inputs are the latest ``fix`` and ``report`` at least ``lead_s`` before the target, and
    their predecessors ``fix_before`` and ``report_before``. Sessions without fixes at two distinct
    timestamps by that cutoff are dropped.
    """
    is_report = is_velocity_report()
    timeline = build_event_timeline(
        session_rows(flat_df).filter(is_valid_position() | is_report),
        F.max(F.when(is_valid_position(), F.struct(*FIX_ORDER))).alias("fix"),
        F.max(F.when(is_report, F.struct("event_time", "gs", "trk"))).alias("report"),
    ).annotate(
        fix_before=previous(F.col("fix")),
        report_before=previous(F.col("report")),
        target=greatest_from_here(F.col("fix")),
    )
    history = timeline.rows.filter(
        seconds_between("event_time", "target.event_time") >= lead_s
    )
    latest_readings = history.groupBy(*SESSION_KEY, "target").agg(
        *(
            F.max(F.when(F.isnotnull(kind), F.struct(kind, f"{kind}_before"))).alias(
                f"last_{kind}"
            )
            for kind in ("fix", "report")
        )
    )
    target_time = F.col("target.event_time").alias("target_time")
    examples = latest_readings.select(
        *SESSION_KEY, "target", target_time, "last_fix.*", "last_report.*"
    )
    return examples.filter(F.isnotnull("fix_before"))


def _km_per_degree_east() -> Column:
    return KM_PER_DEGREE * F.greatest(F.cos(F.radians("fix.lat")), F.lit(1e-6))


def _offset_km(start: str, end: str) -> tuple[Column, Column]:
    east = (
        wrap_degrees(F.col(f"{end}.lng") - F.col(f"{start}.lng"))
        * _km_per_degree_east()
    )
    return east, (F.col(f"{end}.lat") - F.col(f"{start}.lat")) * KM_PER_DEGREE


def _with_terms(examples: DataFrame) -> DataFrame:
    """Add ``<term>_east`` and ``<term>_north`` displacements in km for each of ``_TERMS``."""
    fix_interval_s = seconds_between("fix_before.event_time", "fix.event_time")
    east, north = (km / fix_interval_s for km in _offset_km("fix_before", "fix"))
    report_age_s = F.abs(seconds_between("report.event_time", "fix.event_time"))
    track_change = F.radians(
        wrap_degrees(F.col("report.trk") - F.col("report_before.trk"))
    )
    speed = F.col("report.gs") * KM_PER_S_PER_KNOT
    track = F.radians("report.trk")
    motion = examples.withColumns(
        {
            "ahead_s": seconds_between("fix.event_time", "target_time"),
            "fix_east": east,
            "fix_north": north,
            "fix_trust": F.pow(fix_interval_s / TRUSTED_BASELINE_S, 2),
            "report_east": F.zeroifnull(speed * F.sin(track)),
            "report_north": F.zeroifnull(speed * F.cos(track)),
            "report_trust": F.zeroifnull(
                1 / (1 + F.pow(report_age_s / STALE_REPORT_S, 2))
            ),
            "turn_rate": F.zeroifnull(
                track_change
                / seconds_between("report_before.event_time", "report.event_time")
            ),
        }
    )
    is_plausible = F.hypot("fix_east", "fix_north") <= MAX_SPEED_KM_S
    motion = motion.withColumn(
        "fix_trust", F.when(is_plausible, F.col("fix_trust")).otherwise(0.0)
    )
    with_linear_terms = motion.withColumns(
        {
            f"{term}_{axis}": F.expr(
                f"{source}_{axis} * ahead_s * {source}_trust / (fix_trust + report_trust + 1e-9)"
            )
            for term, source in (("tracked", "fix"), ("reported", "report"))
            for axis in ("east", "north")
        }
    )
    deflection = clamp(
        F.expr("turn_rate * ahead_s / 2"), -MAX_TURN_RADIANS, MAX_TURN_RADIANS
    )
    return with_linear_terms.withColumns(
        {
            "turning_east": F.expr("tracked_north + reported_north") * deflection,
            "turning_north": F.expr("tracked_east + reported_east") * -deflection,
        }
    )


@dataclass(frozen=True)
class PositionModel:
    weights: tuple[float, ...] = _DEAD_RECKONING_WEIGHTS

    @classmethod
    def fit(cls, examples: DataFrame) -> "PositionModel":
        """Fit by weighted least squares, regularized towards dead reckoning for small samples.

        Examples with a large dead-reckoning error, such as faulty targets, get near-zero weight.
        Spark aggregates the normal equations; only the 3x3 system is solved on the driver.
        """
        true_east, true_north = _offset_km("fix", "target")
        baseline_east, baseline_north = cls().displacement()
        error_km = F.hypot(true_east - baseline_east, true_north - baseline_north)
        train_df = _with_terms(examples).withColumns(
            {
                "true_east": true_east,
                "true_north": true_north,
                "weight": F.pow(0.1 + error_km, -2),
            }
        )
        sums = train_df.agg(
            *(
                F.expr(
                    f"zeroifnull(sum(weight * ({a}_east * {b}_east + {a}_north * {b}_north)))"
                )
                for a in _TERMS
                for b in (*_TERMS, "true")
            )
        ).first()
        equations = np.reshape(sums, (len(_TERMS), -1))
        lhs = equations[:, :-1] + np.eye(len(_TERMS))
        rhs = equations[:, -1] + _DEAD_RECKONING_WEIGHTS
        return cls(tuple(np.linalg.solve(lhs, rhs).tolist()))

    def displacement(self) -> tuple[Column, Column]:
        east, north = (
            sum(
                F.col(f"{term}_{axis}") * weight
                for term, weight in zip(_TERMS, self.weights)
            )
            for axis in ("east", "north")
        )
        return east, north

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_lat`` and ``predicted_lng`` for each example's ``target_time``."""
        east, north = self.displacement()
        return _with_terms(examples).select(
            *examples.columns,
            clamp(F.col("fix.lat") + north / KM_PER_DEGREE, -90.0, 90.0).alias(
                "predicted_lat"
            ),
            wrap_degrees(F.col("fix.lng") + east / _km_per_degree_east()).alias(
                "predicted_lng"
            ),
        )


def predict_held_out(flat_df: DataFrame, lead_s: float = LEAD_S) -> DataFrame:
    """Return the actual and predicted last fix of each holdout session, training on the rest."""
    examples = materialize(build_forecast_examples(flat_df, lead_s))
    predictions = PositionModel.fit(examples.filter(~is_held_out())).predict(
        examples.filter(is_held_out())
    )
    return predictions.select(
        *SESSION_KEY,
        "target_time",
        "target.lat",
        "target.lng",
        "predicted_lat",
        "predicted_lng",
    )
