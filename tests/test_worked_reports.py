"""Tests for reports on small inputs with hand-calculated expected values."""

import numpy as np
import pytest

from skytrace.operators.clocks import fit_differences
from skytrace.plans import lookups, maps, quality, traffic
from tests.builders import DAY, at, make_flat_row, write_dataset
from tests.comparison import fetch_sql_rows, to_sorted_rows

NOON_SESSION_ID = "A00001 2020-12-02 12:00:00.000000"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> set[tuple]:
        rows = to_sorted_rows(query(spark, write_dataset(tmp_path, **tables)))
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_query


def test_fleet_mix_uses_max_typecode_and_most_frequent_description(run):
    jet, prop = (
        dict(aircraftdescription="Plane", enginetype=engine)
        for engine in ("Jet", "Prop")
    )
    assert run(
        lookups.fleet_mix,
        transponder=[
            make_flat_row(hex=address) for address in ("A1", "a1", "B2", "C3", None)
        ],
        aircraft_database=[
            dict(icao24=address, typecode=code)
            for address, code in map(
                str.split, ["a1 T1", "a1 T2", "a1 T2", "b2 T1", "C3 T1"]
            )
        ],
        aircraft_types=[
            *(
                dict(designator="T2", wtc="L") | description
                for description in (jet, prop, prop)
            ),
            *(dict(designator="T1", wtc=wtc) | jet for wtc in (None, "M")),
        ],
    ) == {
        (DAY, "Plane", "Prop", "L", 1, 2),
        (DAY, "Plane", "Jet", "M", 1, 1),
        (DAY, None, None, None, 1, 1),
    }


def test_utilisation_attributes_entire_session_to_start_date(run):
    overnight_rows = [
        make_flat_row(hours * 3600, sessionid="night") for hours in (11, 14)
    ]
    next_day_rows = [
        make_flat_row(hours * 3600, sessionid="day") for hours in (24, 24.5)
    ]
    assert run(
        lookups.operator_utilisation,
        transponder=[*overnight_rows, *next_day_rows, make_flat_row(hex="B00002")],
        aircraft_database=[
            dict(icao24="a00001", operator=name) for name in ("Air", "Zed", "")
        ],
    ) == {
        ("day", "Zed", DAY, 1, 1, 3.0),
        ("day", "Zed", at(86_400).date(), 1, 1, 0.5),
        ("day", None, DAY, 1, 1, 0.0),
        ("operator", "Zed", None, 2, 1, 3.5),
        ("operator", None, None, 1, 1, 0.0),
        ("total", None, None, 3, 2, 3.5),
    }


def test_session_times_out_one_minute_after_last_message(run):
    spans = {
        "long": (-10, 4000),
        "a": (0, 40),
        "b": (100, 100),
        "c": (159, 159),
        "d": (3600, 3600),
    }
    rows = [
        make_flat_row(second, sessionid=session_id)
        for session_id, bounds in spans.items()
        for second in bounds
    ]
    assert run(traffic.peak_concurrent_sessions, transponder=rows) == {
        (at(-3600), 1, 1, at(-10)),
        (at(0), 3, 3, at(159)),
        (at(3600), 1, 2, at(3600)),
    }


def test_session_integrity_audit_flags_each_violation_type(run):
    sessions = {
        NOON_SESSION_ID: (0, 59.999),
        "A00001 2020-12-02 12:01:59.000000": (119,),
        "A00001 2020-12-02 12:02:59.000000": (179, 239),
        "TBC": (1000, 1000),
    }
    rows = [
        make_flat_row(s, sessionid=session_id)
        for session_id, seconds in sessions.items()
        for s in seconds
    ]
    assert run(quality.session_integrity_audit, transponder=rows) == {
        (
            "A00001",
            "A00001 2020-12-02 12:01:59.000000",
            at(119),
            at(119),
            1,
            False,
            False,
            True,
        ),
        (
            "A00001",
            "A00001 2020-12-02 12:02:59.000000",
            at(179),
            at(239),
            2,
            False,
            True,
            False,
        ),
        ("A00001", "TBC", at(1000), at(1000), 2, True, False, False),
    }


def test_reconciliation_matches_duplicate_messages_one_to_one(run):
    def make_nested_row(address: str, *altitudes: int) -> dict:
        messages = [dict(tt=3, mg=at(0), alt=alt) for alt in altitudes]
        return dict(hex=address, window_start=at(0), mt="MSG", transponder=messages)

    matching_id, nested_only_id = (
        NOON_SESSION_ID.replace("A00001", address) for address in ("B00002", "C00003")
    )
    flat_rows = [
        make_flat_row(sessionid=NOON_SESSION_ID, alt=alt) for alt in (1, 1, 1, 2)
    ]
    assert run(
        quality.reconcile_flat_nested,
        transponder=[
            *flat_rows,
            make_flat_row(sessionid=matching_id),
            make_flat_row(),
            make_flat_row(sessionid=None),
        ],
        transponder_v2=[
            *(make_nested_row("A00001", 1), make_nested_row("A00001", 1, 3)),
            *(make_nested_row("B00002", None), make_nested_row("C00003", 5)),
        ],
    ) == {
        (NOON_SESSION_ID, 4, 3, 2, "different"),
        (matching_id, 1, 1, 1, "same"),
        ("s", 1, 0, 0, "flat_only"),
        (nested_only_id, 0, 1, 0, "nested_only"),
    }


def test_cell_rank_weights_transitions_and_redistributes_dangling_node_rank(run):
    target_lngs = {"a": 0.15, "b": 0.15, "c": 0.15, "d": 0.25}
    rows = [
        make_flat_row(second, sessionid=session_id, lat=0.05, lng=lng)
        for session_id, target_lng in target_lngs.items()
        for second, lng in enumerate([0.05, target_lng])
    ]
    # The source cell only receives the uniform share s, where s = 0.05 + 0.85 * (1 - s) / 3.
    source_rank = 1 / 3.85
    scores = {
        lng: score for _, lng, score in run(maps.airspace_cell_rank, transponder=rows)
    }
    assert scores == pytest.approx(
        {
            0: source_rank,
            1: source_rank * (1 + 0.85 * 3 / 4),
            2: source_rank * (1 + 0.85 / 4),
        },
        abs=1e-9,
    )


def test_coverage_gap_requires_one_to_fifteen_airborne_minutes_and_plausible_distance(
    run,
):
    position = dict(lat=1.01, lng=2.01)
    rows = [make_flat_row(second, **position) for second in (0, 59, 119, 1019, 1920)]
    rows += [
        make_flat_row(0, hex="B2", **position),
        make_flat_row(120, hex="B2", lat=1.5, lng=2.01),
    ]
    rows += [make_flat_row(240, hex="B2", lat=9.0, lng=2.01)]
    rows += [make_flat_row(second, hex="C3", gnd=1, **position) for second in (0, 100)]
    assert run(quality.coverage_gaps, transponder=rows) == {
        (10, 20, 3, 2, (60 + 900 + 120) / 3)
    }


def test_clock_offsets_distribute_residual_error_by_weight(run):
    def make_receptions(second: int, **delays_ms: float) -> list[dict]:
        logged_times = {
            sid: f"{at(second + ms / 1000):%H:%M:%S.%f}"
            for sid, ms in delays_ms.items()
        }
        return [
            make_flat_row(second, sid=sid, tml=time)
            for sid, time in logged_times.items()
        ]

    # b - a is 10 ms over two transmissions and c - b is 20 ms, but c - a is 35 ms: a 5 ms discrepancy.
    rows = [
        *make_receptions(0, a=0, b=8),
        *make_receptions(1, a=0, b=12),
        *make_receptions(1, b=500),
    ]
    rows += [
        *make_receptions(2, b=0, c=20),
        *make_receptions(3, a=0, c=35),
        *make_receptions(4, a=0),
        *make_receptions(5, z=0),
    ]
    rows += make_receptions(6, x=7, y=0)
    result = run(quality.receiver_clock_offsets, transponder=rows)
    assert {row[:4]: row[4] for row in result} == pytest.approx(
        {
            ("a", "a", 2, 3): -11,
            ("b", "a", 2, 3): 0,
            ("c", "a", 2, 2): 22,
            ("x", "x", 1, 1): 3.5,
            ("y", "x", 1, 1): -3.5,
            ("z", "z", 0, 0): None,
        },
        abs=1e-3,
    )


def test_clock_offsets_are_the_least_squares_fit_of_the_sample_lags(spark, large_dir):
    receivers = quality.receiver_clock_offsets(spark, large_dir).collect()
    offsets = {row.sid: row.offset_ms for row in receivers}
    gradient = dict.fromkeys(offsets, 0.0)
    lags = fetch_sql_rows(large_dir, quality.RECEIVER_LAGS_SQL)
    for a, b, lag_ms, transmissions in lags:
        weighted_residual = transmissions * (offsets[a] - offsets[b] - lag_ms)
        gradient[a], gradient[b] = (
            gradient[a] + weighted_residual,
            gradient[b] - weighted_residual,
        )
    assert lags and list(gradient.values()) == pytest.approx(
        [0] * len(gradient), abs=1e-3
    )


def test_fit_differences_solves_long_chain_with_widely_varying_weights():
    rng = np.random.default_rng(1)
    lags = rng.normal(0, 1e5, 400)
    weights = 10 ** rng.integers(0, 7, 400)
    fitted_offsets = fit_differences(np.arange(1, 401), np.arange(400), lags, weights)
    assert fitted_offsets[1:] == pytest.approx(np.cumsum(lags), abs=0.05)
