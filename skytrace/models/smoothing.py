"""Estimate position and velocity, with uncertainty, by Kalman filtering and smoothing.

The model is constant velocity with random acceleration, in earth-centred coordinates. All
measurements are used. Consistent measurements within a second are averaged into one step, so
high-rate transponders are not overweighted; conflicting ones become separate steps.
Sessions are split into overlapping ten-minute chunks, so the work per task does not grow with
session length. A measurement's influence decays within seconds, so the overlap prevents boundary
artefacts. Outliers are iteratively downweighted.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytrace import schemas
from skytrace.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_S_PER_KNOT,
    position_to_cell,
    is_valid_position,
    unit_vector,
    vector_position,
)
from skytrace.functions.times import epoch_seconds, floor_time, shift_time
from skytrace.models.features import is_velocity_report
from skytrace.operators.stored import FIX_ORDER, SESSION_KEY, session_rows
from skytrace.operators.tracks import max_plausible_distance_km

CHUNK_S = 600
OVERLAP_S = 120
# Fixes in the same grid cell (about 200 metres) are treated as consistent.
AGREEMENT_CELLS_PER_DEGREE = 500

_POSITION = ("x", "y", "z")
_VELOCITY = ("vx", "vy", "vz")
_ESTIMATE_FIELDS = (*_POSITION, *_VELOCITY, "position_var", "velocity_var")
# Diffuse prior: anywhere on earth, at up to about the speed of sound.
_PRIOR_VARIANCE = (1e7, 0.1)
_MAX_PASSES = 12
_OUTLIER_SIGMAS = 4


@dataclass(frozen=True)
class Noise:
    """Per-axis standard deviations of a fix, a velocity report and one second of process noise."""

    position_km: float = 0.03
    velocity_km_s: float = 0.003
    manoeuvre_km_s: float = 0.003

    @property
    def drift(self) -> float:
        """Process noise, as velocity variance added per second."""
        return self.manoeuvre_km_s**2


def smooth_series(
    times: np.ndarray,
    measurements: np.ndarray,
    variance: np.ndarray,
    lengths: np.ndarray,
    process_noise: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Rauch-Tung-Striebel means and covariances for concatenated series of ``lengths``.

    ``measurements[step, kind, axis]`` holds positions (kind 0) and velocities (kind 1), and
    ``variance[step, kind]`` is infinite for missing measurements. Vectorized across series.
    """
    dt = np.diff(times, prepend=times[:1])
    ones, zeros = np.ones_like(dt), np.zeros_like(dt)
    transition = np.moveaxis([[ones, dt], [zeros, ones]], -1, 0)
    half_dt_sq = dt**2 / 2
    process_cov = process_noise * np.moveaxis(
        [[dt**3 / 3, half_dt_sq], [half_dt_sq, dt]], -1, 0
    )
    mean = np.zeros_like(measurements)
    cov = np.tile(np.diag(_PRIOR_VARIANCE), (len(times), 1, 1))
    starts = np.cumsum(lengths) - lengths
    step_indices = [
        starts[lengths > step] + step for step in range(lengths.max(initial=0))
    ]

    def predict(idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            transition[idx] @ mean[idx - 1],
            transition[idx] @ cov[idx - 1] @ transition[idx].mT + process_cov[idx],
        )

    for step, idx in enumerate(step_indices):
        state, state_cov = predict(idx) if step else (mean[idx], cov[idx])
        for kind in (0, 1):
            innovation_var = state_cov[:, kind, kind] + variance[idx, kind]
            gain = state_cov[:, :, kind, None] / innovation_var[:, None, None]
            state = state + gain * (measurements[idx, kind] - state[:, kind])[:, None]
            state_cov = state_cov - gain * state_cov[:, None, kind]
        mean[idx], cov[idx] = state, state_cov

    for idx in reversed(step_indices[1:]):
        state, state_cov = predict(idx)
        gain = np.linalg.solve(state_cov, transition[idx] @ cov[idx - 1]).mT
        mean[idx - 1] += gain @ (mean[idx] - state)
        cov[idx - 1] += gain @ (cov[idx] - state_cov) @ gain.mT
    return mean, cov


def _flag_unreachable_fixes(
    times: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag fixes implausibly far from the fix closest to their series' median position."""
    series_ids = np.repeat(np.arange(len(lengths)), lengths)
    medians = pd.DataFrame(positions).groupby(series_ids).transform("median").to_numpy()
    distance_to_median = pd.Series(np.linalg.norm(positions - medians, axis=1)).fillna(
        np.inf
    )
    reference_idx = (
        distance_to_median.groupby(series_ids).idxmin().to_numpy()[series_ids]
    )
    distance_km = np.linalg.norm(positions - positions[reference_idx], axis=1)
    return distance_km > max_plausible_distance_km(np.abs(times - times[reference_idx]))


def smooth_robustly(
    times: np.ndarray, measurements: np.ndarray, lengths: np.ndarray, noise: Noise
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`smooth_series` on measurements with outliers and missing (NaN) values.

    Each series is smoothed repeatedly, downweighting measurements with large residuals, until the
    weights converge or ``_MAX_PASSES`` is reached.
    """
    nominal_var = np.square([noise.position_km, noise.velocity_km_s])
    nominal_var = np.where(np.isnan(measurements[..., 0]), np.inf, nominal_var)
    nominal_var[_flag_unreachable_fixes(times, measurements[:, 0], lengths), 0] = np.inf
    measurements = np.nan_to_num(measurements)
    mean = np.empty_like(measurements)
    cov = np.empty((len(times), 2, 2))
    var_scale = np.ones_like(nominal_var)
    unconverged = np.ones(len(lengths), dtype=bool)
    for _ in range(_MAX_PASSES):
        mask = np.repeat(unconverged, lengths)
        mean[mask], cov[mask] = smooth_series(
            times[mask],
            measurements[mask],
            (nominal_var * var_scale)[mask],
            lengths[unconverged],
            noise.drift,
        )
        outlier_ratio = np.square(measurements - mean).sum(axis=2) / (
            nominal_var * _OUTLIER_SIGMAS**2
        )
        prev_var_scale = var_scale
        var_scale = np.maximum(outlier_ratio, 1)
        changed = np.abs(np.log2(var_scale / prev_var_scale)).max(axis=1) > 0.5
        unconverged = np.logical_or.reduceat(changed, np.cumsum(lengths) - lengths)
        if not unconverged.any():
            break
    return mean, cov


def _estimate_states(steps: Column, noise: Noise) -> Column:
    @F.arrow_udf(
        ArrayType(
            schemas.build_schema(**dict.fromkeys(_ESTIMATE_FIELDS, schemas.DOUBLE))
        )
    )
    def estimate(chunks: pa.Array) -> pa.Array:
        lengths = chunks.value_lengths().to_numpy()
        fields = map(chunks.flatten().field, ("t", *_POSITION, *_VELOCITY))
        times, *values = (field.to_numpy(zero_copy_only=False) for field in fields)
        mean, cov = smooth_robustly(
            times, np.stack(values, axis=1).reshape(-1, 2, 3), lengths, noise
        )
        columns = [*mean.reshape(-1, 6).T, cov[:, 0, 0], cov[:, 1, 1]]
        offsets = np.insert(np.cumsum(lengths), 0, 0)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, _ESTIMATE_FIELDS)
        )

    return estimate(steps)


def _east_north_basis(lat: Column, lng: Column) -> tuple[list[Column], list[Column]]:
    """Return earth-centred east and north unit vectors at a position, or at (0, 0) if null."""
    lat = F.radians(F.zeroifnull(lat))
    lng = F.radians(F.zeroifnull(lng))
    east = [-F.sin(lng), F.cos(lng), F.lit(0.0)]
    return east, [-F.sin(lat) * F.cos(lng), -F.sin(lat) * F.sin(lng), F.cos(lat)]


def _find_fallback_fixes(chunks: DataFrame) -> DataFrame:
    """Find the nearest fixes before and after each chunk that has none, for dead reckoning."""
    chunk_bounds = chunks.groupBy(*SESSION_KEY, "piece").agg(
        F.min("fix").alias("first"), F.max("fix").alias("last")
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    prev_fix = F.max("last").over(session_window.orderBy("piece"))
    next_fix = F.min("first").over(session_window.orderBy(F.desc("piece")))
    return (
        chunk_bounds.withColumn("nearest", F.array(prev_fix, next_fix))
        .where(F.isnull("first"))
        .select(
            *SESSION_KEY, "piece", F.explode(F.array_compact("nearest")).alias("fix")
        )
        .withColumns(dict.fromkeys(["second", "event_time"], F.col("fix.event_time")))
    )


def _build_measurement_steps(flat_df: DataFrame) -> DataFrame:
    """Convert measurements to ``step`` structs, one row per chunk (``piece``) containing each."""
    is_report = is_velocity_report()
    second = floor_time("event_time", 1)
    measurements = (
        session_rows(flat_df)
        .where(is_valid_position() | is_report)
        .groupBy(
            *SESSION_KEY,
            second.alias("second"),
            F.when(
                is_valid_position(), position_to_cell(AGREEMENT_CELLS_PER_DEGREE)
            ).alias("cell"),
            F.when(is_report, F.struct("gs", "trk")).alias("report"),
        )
        .agg(
            F.avg(F.unix_micros("event_time") - F.unix_micros(second))
            .cast("long")
            .alias("micros"),
            F.avg("lat").alias("lat"),
            F.avg("lng").alias("lng"),
        )
        .withColumn(
            "event_time", F.timestamp_micros(F.unix_micros("second") + F.col("micros"))
        )
        .withColumn("fix", F.when(F.isnotnull("cell"), F.struct(*FIX_ORDER)))
    )
    chunk_starts = (
        floor_time(shift_time("second", shift), CHUNK_S)
        for shift in (-OVERLAP_S, OVERLAP_S)
    )
    chunks = measurements.withColumn(
        "piece", F.explode(F.array_distinct(F.array(*chunk_starts)))
    )
    # Converting a track angle to a vector needs a position: use the latest fix, or else the first.
    chunk_window = Window.partitionBy(*SESSION_KEY, "piece").orderBy("second")
    unbounded_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_reference_fix = chunks.unionByName(
        _find_fallback_fixes(chunks), allowMissingColumns=True
    ).withColumn(
        "place",
        F.coalesce(
            F.max("fix").over(chunk_window), F.min("fix").over(unbounded_window)
        ),
    )
    speed = F.col("report.gs") * KM_PER_S_PER_KNOT
    track = F.radians("report.trk")
    velocity = (
        speed * (F.sin(track) * east + F.cos(track) * north)
        for east, north in zip(
            *_east_north_basis(F.col("place.lat"), F.col("place.lng"))
        )
    )
    position = (axis * EARTH_RADIUS_KM for axis in unit_vector("fix.lat", "fix.lng"))
    step = F.struct(
        "event_time",
        epoch_seconds("event_time").alias("t"),
        *(
            value.alias(name)
            for name, value in zip((*_POSITION, *_VELOCITY), (*position, *velocity))
        ),
    )
    return with_reference_fix.select(*SESSION_KEY, "piece", step.alias("step"))


def smooth_tracks(flat_df: DataFrame, noise: Noise = Noise()) -> DataFrame:
    """Estimate each session's state for every second that has a fix or a velocity report.

    ``position_sd_km`` and ``speed_sd_kt`` are per-axis standard deviations. Far from any fix, the
    position is dead-reckoned from the velocity. It is null for sessions without fixes.
    """
    chunks = (
        _build_measurement_steps(flat_df)
        .groupBy(*SESSION_KEY, "piece")
        .agg(
            F.sort_array(F.collect_list("step")).alias("step"),
            (F.count("step.x") > 0).alias("located"),
        )
    )
    estimates = chunks.withColumn("estimate", _estimate_states(F.col("step"), noise))
    lat, lng = (
        F.when(F.col("located"), coord)
        for coord in vector_position(*map(F.col, _POSITION))
    )

    def is_first_in_second(step: Column, index: Column) -> Column:
        return ~F.floor(step["t"]).eqNullSafe(F.floor(F.get("step", index - 1)["t"]))

    states = (
        estimates.withColumn("shown", F.transform("step", is_first_in_second))
        .select(
            *SESSION_KEY,
            "piece",
            "located",
            F.inline(F.arrays_zip("step", "estimate", "shown")),
        )
        .where(
            F.col("shown") & (floor_time("step.event_time", CHUNK_S) == F.col("piece"))
        )
        .select(*SESSION_KEY, "located", "step.event_time", "estimate.*")
        .withColumns({"lat": lat, "lng": lng})
    )
    east, north = (
        sum(F.col(name) * component for name, component in zip(_VELOCITY, basis_vector))
        for basis_vector in _east_north_basis(F.col("lat"), F.col("lng"))
    )
    return states.select(
        *SESSION_KEY,
        "event_time",
        "lat",
        "lng",
        (F.hypot(east, north) / KM_PER_S_PER_KNOT).alias("speed_kt"),
        ((F.degrees(F.atan2(east, north)) + 360) % 360).alias("track"),
        F.when(F.col("located"), F.sqrt(F.abs("position_var"))).alias("position_sd_km"),
        (F.sqrt(F.abs("velocity_var")) / KM_PER_S_PER_KNOT).alias("speed_sd_kt"),
    )
