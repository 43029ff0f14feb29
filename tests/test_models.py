"""Tests for model accuracy on held-out aircraft or simulated flights, and for data leakage."""

import math
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.functions.geo import KM_PER_DEGREE, KM_PER_S_PER_KNOT, distance_km
from skytrace.models import (
    anomalies,
    corridors,
    forecast,
    landing,
    position,
    profiles,
    smoothing,
)
from skytrace.plans import learning
from skytrace.plans.shared_sql import STORED_CTE
from skytrace.sources.dataset import read_table
from tests.builders import make_flat_df, make_flat_row
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows

MODEL_EXPECTATIONS = {
    learning.cluster_session_profiles: (
        learning.PROFILES_SQL,
        {"cluster_id": "BETWEEN 0 AND 5"},
    ),
    learning.classify_wake_category: (
        learning.WAKE_LABELS_SQL,
        {"predicted_wtc": "IN ('L', 'M', 'H')"},
    ),
    learning.predict_position: (
        f"SELECT * EXCLUDE (standstill_km) FROM ({learning.POSITION_TARGETS_SQL})",
        {
            "predicted_lat": "BETWEEN -90 AND 90",
            "predicted_lng": "BETWEEN -180 AND 180",
        },
    ),
    learning.predict_landing_time: (
        f"FROM ({learning.APPROACHES_SQL}) WHERE {learning.IS_HOLDOUT}",
        {"predicted_s": "BETWEEN 0 AND 600"},
    ),
    learning.forecast_hourly_traffic: (
        learning.FORECAST_DAY_SQL,
        {"forecast": "BETWEEN 0 AND 1e9"},
    ),
}


@pytest.mark.parametrize("query", MODEL_EXPECTATIONS, ids=lambda query: query.__name__)
def test_observed_columns_match_sql_and_predictions_are_in_range_on_edge_cases(
    spark, awkward_dir, query
):
    reference_sql, range_checks = MODEL_EXPECTATIONS[query]
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df.drop(*range_checks), reference_sql, awkward_dir)
    in_range = " AND ".join(
        f"{column} {condition}" for column, condition in range_checks.items()
    )
    assert result_df.where(in_range).count() == result_df.count() > 0


@pytest.mark.parametrize("query", [learning.smooth_tracks, learning.unusual_sessions])
def test_estimates_are_finite_on_edge_cases(spark, awkward_dir, query):
    estimates_pdf = query(spark, awkward_dir).toPandas().set_index(["hex", "sessionid"])
    numeric_pdf = estimates_pdf.select_dtypes("number")
    sessions_with_fix = fetch_sql_rows(
        awkward_dir, f"WITH {STORED_CTE} SELECT DISTINCT hex, sessionid FROM fixes"
    )
    has_fix = numeric_pdf.index.isin(sessions_with_fix)
    assert has_fix.any() and np.isfinite(numeric_pdf[has_fix]).all(axis=None)
    velocities_pdf = numeric_pdf[~has_fix].drop(
        columns=["lat", "lng", "position_sd_km"], errors="ignore"
    )
    assert np.isfinite(velocities_pdf).all(axis=None)


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_clusters_have_low_within_cluster_variance(spark, data_dir):
    result_pdf = learning.cluster_session_profiles(spark, data_dir).toPandas()
    features_pdf = result_pdf[list(profiles.PROFILE_FEATURES)]
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = features_pdf.groupby(result_pdf.cluster_id).mean().to_numpy()
    sq_distances = np.square(features_pdf.to_numpy()[:, None] - centroids).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features_pdf)), result_pdf.cluster_id
    ]
    assert len(centroids) == 6
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * features_pdf.size


def test_wake_category_macro_recall_beats_chance(spark, data_dir):
    result_pdf = learning.classify_wake_category(spark, data_dir).toPandas().dropna()
    recall = (
        (result_pdf.known_wtc == result_pdf.predicted_wtc)
        .groupby(result_pdf.known_wtc)
        .mean()
    )
    assert recall.mean() >= (0.55 if len(result_pdf) >= 1000 else 0.45)


def test_predicted_positions_beat_stationary_baseline(spark, data_dir):
    error = distance_km("lat", "lng", "predicted_lat", "predicted_lng")
    median_error = (
        learning.predict_position(spark, data_dir).agg(F.median(error)).first()[0]
    )
    baseline_error = np.median(
        [km for *_, km in fetch_sql_rows(data_dir, learning.POSITION_TARGETS_SQL)]
    )
    assert median_error <= 0.2 * baseline_error


def test_predicted_landing_times_beat_median_baseline(spark, data_dir):
    result_pdf = learning.predict_landing_time(spark, data_dir).toPandas()
    approaches = fetch_sql_rows(data_dir, learning.APPROACHES_SQL)
    train_median_s = np.median(
        [seconds for address, *_, seconds in approaches if address[-1] not in "0123"]
    )
    mae = (result_pdf.actual_s - result_pdf.predicted_s).abs().mean()
    assert mae <= 0.85 * (result_pdf.actual_s - train_median_s).abs().mean()


def test_forecast_correlates_with_actual_traffic(spark, data_dir):
    result_pdf = learning.forecast_hourly_traffic(spark, data_dir).toPandas()
    assert result_pdf.forecast.corr(result_pdf.actual) >= (
        0.6 if result_pdf.actual.sum() >= 1000 else 0.4
    )
    assert result_pdf.forecast.sum() == pytest.approx(result_pdf.actual.sum(), rel=0.3)


def test_forecast_has_no_leakage_from_forecast_day(spark, medium_dir):
    flat_df = read_table(spark, medium_dir, "transponder")
    day = learning.FORECAST_DAY
    history_only_forecast_df = forecast.forecast_traffic(
        flat_df.where(F.col("dmg") < day), day
    )
    assert_same_rows(
        forecast.forecast_traffic(flat_df, day).drop("actual"),
        history_only_forecast_df.drop("actual"),
    )


def simulate_flight(
    name, lat, lng, track, minutes=12, knots=240, alt=20_000, climb=0
) -> list[dict]:
    """Generate rows for a straight flight that reports its full state every ten seconds."""
    degrees_per_s = knots * KM_PER_S_PER_KNOT / KM_PER_DEGREE
    lat_per_s = degrees_per_s * math.cos(math.radians(track))
    lng_per_s = (
        degrees_per_s * math.sin(math.radians(track)) / math.cos(math.radians(lat))
    )
    return [
        make_flat_row(
            s,
            hex=name,
            sessionid=name,
            gs=knots,
            trk=track,
            gnd=0,
            alt=alt + climb * s // 60,
        )
        | dict(lat=lat + lat_per_s * s, lng=(lng + lng_per_s * s + 180) % 360 - 180)
        for s in range(0, minutes * 60, 10)
    ]


def test_predicts_position_across_antimeridian_without_lookahead(spark):
    rows = simulate_flight("A00000", 50.0, 179.82, track=90, minutes=2)
    diverted_rows = [*rows[:-3], *(row | dict(lat=10.0, trk=0) for row in rows[-3:])]
    straight_prediction = position.predict_held_out(make_flat_df(spark, rows)).first()
    diverted_prediction = position.predict_held_out(
        make_flat_df(spark, diverted_rows)
    ).first()
    assert rows[-4]["lng"] > 0 > straight_prediction.lng
    assert (
        straight_prediction[-2:]
        == diverted_prediction[-2:]
        == pytest.approx((straight_prediction.lat, straight_prediction.lng), abs=1e-4)
    )


def test_landing_features_do_not_look_ahead(spark):
    rows = simulate_flight(
        "A00000", 0.0, 0.0, track=0, minutes=5, alt=5000, climb=-1000
    )
    rows[-1] |= dict(gnd=1)
    modified_rows = [*rows[:10], *(row | dict(alt=9000, gs=1) for row in rows[10:])]
    early_observation_dfs = (
        landing.approach_observations(make_flat_df(spark, r))
        .orderBy("event_time")
        .limit(10)
        for r in (rows, modified_rows)
    )
    assert_same_rows(*early_observation_dfs)


def test_smoothing_reduces_position_error_and_estimates_uncertainty(spark):
    rng = Random(9)
    ground_truth = simulate_flight("A00001", 0.0, 179.0, track=90, minutes=30)
    sigma = smoothing.Noise().position_km / KM_PER_DEGREE
    observations = [
        row | dict(lat=rng.gauss(row["lat"], sigma)) for row in ground_truth
    ]
    for spike_index in (0, 40, 90, 91, len(ground_truth) - 1):
        observations[spike_index] |= dict(lat=rng.choice([0.05, -3.0]))
    for gap_index in range(120, 130):
        observations[gap_index] |= dict(lat=None, lng=None)

    duplicated_df = make_flat_df(spark, observations * 2)
    smoothed_pdf = (
        smoothing.smooth_tracks(duplicated_df).orderBy("event_time").toPandas()
    )
    assert len(smoothed_pdf) == len(ground_truth)
    error_km = smoothed_pdf.lat.abs() * KM_PER_DEGREE
    assert np.sqrt(np.square(error_km).mean()) < 0.8 * smoothing.Noise().position_km
    assert (error_km < 4 * smoothed_pdf.position_sd_km).all()
    assert smoothed_pdf.position_sd_km[125] > 2 * smoothed_pdf.position_sd_km[20]
    assert smoothed_pdf.lng.tolist() == pytest.approx(
        [row["lng"] for row in ground_truth], abs=1e-3
    )
    assert (
        smoothed_pdf.speed_kt.between(235, 245).all()
        and smoothed_pdf.track.between(88, 92).all()
    )


def test_smoothing_uses_valid_fix_after_spike_in_same_second(spark):
    fixes = [
        make_flat_row(second + 0.5, lat=1.0, lng=1.0) for second in range(0, 100, 10)
    ]
    spikes = [
        make_flat_row(second, lat=2.0 + second / 10, lng=-5.0)
        for second in range(0, 70, 10)
    ]
    smoothed_pdf = smoothing.smooth_tracks(
        make_flat_df(spark, fixes + spikes)
    ).toPandas()
    assert smoothed_pdf.lat.tolist() == pytest.approx([1.0] * 10, abs=1e-3)
    assert (smoothed_pdf.position_sd_km < 1.1 * smoothing.Noise().position_km).all()


def test_smoothing_estimates_velocity_only_segments_and_sessions(spark):
    rows = simulate_flight("A00001", 0.0, 8.0, track=90, minutes=30)
    velocity_only_rows = [row | dict(lat=None, lng=None) for row in rows]
    observations = (
        rows[:6]
        + velocity_only_rows[6:]
        + [row | dict(hex="B00002") for row in velocity_only_rows]
    )
    smoothed_pdf = (
        smoothing.smooth_tracks(make_flat_df(spark, observations))
        .orderBy("event_time")
        .toPandas()
    )
    assert (
        smoothed_pdf.speed_kt.between(235, 245).all()
        and smoothed_pdf.track.between(88, 92).all()
    )
    dead_reckoned_pdf, no_fix_pdf = (
        session_pdf for _, session_pdf in smoothed_pdf.groupby("hex")
    )
    assert dead_reckoned_pdf.lng.tolist() == pytest.approx(
        [row["lng"] for row in rows], abs=0.1
    )
    assert dead_reckoned_pdf.position_sd_km.iloc[-1] > 0.1 * KM_PER_DEGREE
    assert len(no_fix_pdf) == len(rows) and no_fix_pdf.lat.isna().all()


def simulate_airway_flights(
    prefix: str, count: int, lat: float, lng: float, track: int, **options
) -> list[dict]:
    rng = Random(prefix)
    start_positions = {
        f"{prefix}{n}": (rng.gauss(lat, 0.004), lng + n * 0.002) for n in range(count)
    }
    return [
        row
        for name, start in start_positions.items()
        for row in simulate_flight(name, *start, track, **options)
    ]


def test_identifies_altitude_speed_and_route_anomalies(spark):
    rows = [
        *simulate_airway_flights("N", 40, 10.55, 20.1, track=90),
        *simulate_flight("LOW", 10.55, 20.1, track=90, alt=3000),
        *simulate_flight("SLOW", 10.55, 20.1, track=90, knots=90),
        *simulate_flight("STRAY", 11.45, 20.1, track=90),
    ]
    scored_rows = anomalies.score_session_anomalies(make_flat_df(spark, rows)).collect()
    anomaly_reasons = {
        row.hex: row.main_reason for row in scored_rows if row.score >= 3
    }
    assert len(scored_rows) == 43
    assert anomaly_reasons == {"LOW": "altitude", "SLOW": "speed", "STRAY": "route"}


def test_sub_minute_deviation_increases_route_score(spark):
    deviating_flight = simulate_flight("STRAY", 10.55, 20.1, track=90)
    deviating_flight[32:35] = [row | dict(lat=10.65) for row in deviating_flight[32:35]]
    rows = (
        simulate_airway_flights("N", 40, 10.55, 20.1, track=90)
        + simulate_flight("TWIN", 10.55, 20.1, track=90)
        + deviating_flight
    )
    scores_by_hex = {
        row.hex: row
        for row in anomalies.score_session_anomalies(
            make_flat_df(spark, rows)
        ).collect()
    }
    assert scores_by_hex["STRAY"].route_score > scores_by_hex["TWIN"].route_score + 1
    assert scores_by_hex["STRAY"].minutes == pytest.approx(12)


def test_overlapping_or_crossing_corridors_are_not_merged(spark):
    rows = [
        *simulate_airway_flights("D", 12, 10.06, 179.6, track=90, alt=1000, climb=1500),
        *simulate_airway_flights("A", 12, 10.06, -179.6, track=270, climb=-1500),
        *simulate_airway_flights("T", 12, 9.7, 179.8, track=0),
        *simulate_flight("LONE", 12.0, 170.0, track=45),
    ]
    members_pdf = corridors.learn_corridors(make_flat_df(spark, rows)).toPandas()
    corridors_pdf = members_pdf.groupby("corridor_id").agg(
        kind=("kind", "first"),
        heading=("heading", lambda headings: round(headings.iloc[0]) % 360),
        fleets=("hex", lambda names: "".join(sorted({name[0] for name in names}))),
        sessions=("hex", "size"),
    )
    assert sorted(corridors_pdf.itertuples(index=False)) == [
        ("arrival", 270, "A", 12),
        ("departure", 90, "D", 12),
        ("transit", 0, "T", 12),
    ]
    centre_line_wkt = members_pdf[members_pdf.kind == "departure"].centre_line.iloc[0]
    vertices = np.array(
        re.findall(r"(-?[\d.]+) (-?[\d.]+)", centre_line_wkt), dtype=float
    )
    assert (np.diff(vertices[:, 0] % 360) > 0).all()
    assert vertices[:, 1] == pytest.approx(10.06, abs=0.01)
