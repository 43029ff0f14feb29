"""Tests for per-flight analyses against hand-calculated expected results."""

import pytest

from skytrace.functions.geo import KM_PER_DEGREE, Circle
from skytrace.operators import manoeuvres, movements, tracks
from tests.builders import at, make_flat_df, make_flat_row
from tests.comparison import to_sorted_rows


def values(df, *drop_columns: str) -> list[tuple]:
    return sorted(to_sorted_rows(df.drop("hex", "sessionid", *drop_columns)))


def test_session_summary_uses_most_frequent_normalized_callsign(spark):
    callsigns = ["zz1", " ZZ1 ", "AA1", "BB1", "bb1", "  ", "  ", "  ", None]
    summary_df = tracks.summarize_sessions(
        make_flat_df(spark, [make_flat_row(cs=cs) for cs in callsigns])
    )
    assert values(summary_df.select("messages", "callsign")) == [(9, "BB1")]


def test_distance_uses_shortest_path_across_antimeridian(spark):
    rows = [
        make_flat_row(s, lat=0.0, lng=lng)
        for s, lng in enumerate([179.0, -179.0, 180.0])
    ]
    [(fix_count, flown_km, direct_km)] = values(
        tracks.compute_session_distances(make_flat_df(spark, rows * 2))
    )
    assert (fix_count, flown_km, direct_km) == pytest.approx(
        (6, 3 * KM_PER_DEGREE, KM_PER_DEGREE)
    )


def test_state_vectors_forward_fill_within_session_including_timestamp_ties(spark):
    rows = [
        make_flat_row(0, gs=100, sq=1200),
        make_flat_row(1, trk=90, sessionid="other"),
        make_flat_row(5, lat=1.0, lng=2.0, alt=500, gs=90),
        make_flat_row(5, alt=700),
        make_flat_row(6, cs="LATER"),
    ]
    states_df = tracks.state_vectors(make_flat_df(spark, rows))
    assert values(states_df) == [(at(5), 1.0, 2.0, None, 700, 90, None, None, 1200)]


def test_resample_interpolates_across_antimeridian_but_not_gaps_over_a_minute(spark):
    rows = [
        make_flat_row(5, lat=0.0, lng=179.0, alt=0),
        make_flat_row(25, lat=4.0, lng=-179.0, alt=400),
        make_flat_row(90, lat=9.0, lng=9.0),
    ]
    assert values(tracks.resample(make_flat_df(spark, rows))) == [
        (at(10), 1.0, 179.5, 100.0),
        (at(20), 3.0, -179.5, 300.0),
        (at(90), 9.0, 9.0, None),
    ]


def test_single_position_outlier_produces_two_jumps(spark):
    rows = [
        make_flat_row(s, lat=lat, lng=0.0, sessionid=None)
        for s, lat in enumerate([0.0, 1.0, 0.0])
    ]
    jumps_df = tracks.position_jumps(make_flat_df(spark, rows))
    assert values(jumps_df.select("event_time")) == [(at(1),), (at(2),)]


def test_stitch_flights_splits_on_landing_or_long_gap(spark):
    session_reports = {
        "a": (0, 0),
        "b": (300, 0),
        "c": (600, 1),
        "d": (900, 0),
        "e": (1801, 0),
    }
    rows = [
        make_flat_row(s, sessionid=session_id, gnd=gnd, lat=0.0, lng=0.0)
        for session_id, (s, gnd) in session_reports.items()
    ]
    flights_df = tracks.stitch_flights(make_flat_df(spark, rows)).select(
        "sessionid", "flight_id"
    )
    assert dict(flights_df.collect()) == {
        "a": "a",
        "b": "a",
        "c": "c",
        "d": "d",
        "e": "e",
    }


def test_flight_phases_use_consecutive_minutes_and_300_ft_threshold(spark):
    altitudes_by_minute = {
        0: [0],
        1: [300, 302],
        2: [1000, 1000, 99_000],
        3: [700],
        5: [0],
        6: [0],
    }
    rows = [
        make_flat_row(minute * 60, alt=alt)
        for minute, alts in altitudes_by_minute.items()
        for alt in alts
    ]
    assert values(manoeuvres.flight_phases(make_flat_df(spark, rows))) == [
        (at(60), "climb", 2, 1000.0),
        (at(180), "level", 1, -300.0),
        (at(360), "level", 1, 0.0),
    ]


def test_detects_full_circle_even_if_turn_later_reverses(spark):
    headings = [350, 110, 230, 350, 230]
    rows = [make_flat_row(s, trk=trk) for s, trk in enumerate(headings)]
    assert values(manoeuvres.circling_sessions(make_flat_df(spark, rows))) == [
        (360, 240)
    ]
    assert manoeuvres.circling_sessions(make_flat_df(spark, rows[1:])).isEmpty()


def test_geofence_exit_ends_visit(spark):
    rows = [
        make_flat_row(s, lat=lat, lng=0.0, alt=s)
        for s, lat in enumerate([2.0, 0.5, 0.0, 2.0, 0.5])
    ]
    visits_df = manoeuvres.geofence_visits(
        make_flat_df(spark, rows), Circle(0.0, 0.0, radius_km=100)
    )
    assert values(visits_df, "closest_km") == [
        (1, at(1), at(2), 2, 1),
        (2, at(4), at(4), 1, 4),
    ]


def test_emergency_episode_reports_first_emergency_squawk(spark):
    signals = [
        (0, 1200, -1),
        (10, 7500, 0),
        (10, 7600, 0),
        (20, 7700, 0),
        (50, 1, 0),
        (80, 1, 1),
    ]
    rows = [make_flat_row(s, sq=sq, emer=emer) for s, sq, emer in signals]
    episodes_df = manoeuvres.emergency_episodes(make_flat_df(spark, rows))
    assert values(episodes_df, "lowest") == [
        (at(0), at(20), 4, 7600),
        (at(80), at(80), 1, None),
    ]


def test_movements_turnarounds_and_flows(spark):
    ground_flags = {0: 1, 10: 0, 100: -1, 400: 0, 600: 1}
    latitudes = {5: 1.0, 15: 9.0, 110: 2.0, 600: 1.0}
    rows = [make_flat_row(s, gnd=gnd) for s, gnd in ground_flags.items()] + [
        make_flat_row(100, gnd=0)
    ]
    rows += [make_flat_row(s, lat=lat, lng=0.0) for s, lat in latitudes.items()]
    movements_df = movements.detect_movements(make_flat_df(spark, rows))
    assert values(movements_df, "lng") == [
        (at(10), "takeoff", 1.0),
        (at(100), "landing", 2.0),
        (at(400), "takeoff", 1.0),
        (at(600), "landing", 1.0),
    ]
    [(ground_s, moved_km)] = values(
        movements.compute_turnarounds(movements_df).select("ground_s", "moved_km")
    )
    assert (ground_s, moved_km) == pytest.approx((300, KM_PER_DEGREE))
    flows_df = movements.aggregate_flows(movements_df).select(
        "from_lat", "to_lat", "median_s"
    )
    assert values(flows_df) == [(10, 10, 200.0), (10, 20, 90.0)]
