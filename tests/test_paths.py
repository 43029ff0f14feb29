"""Tests for flight paths and low-altitude segments."""

import pytest

from skytrace import schemas
from skytrace.jobs import maps
from skytrace.operators import paths
from tests.builders import DAY, make_flat_df, make_flat_row, frame
from tests.comparison import to_sorted_rows

REGISTRY_ROW = dict(icao24="a00001", operator="Alpha Air")


def draw(spark, rows, registry=(REGISTRY_ROW,), **options):
    registry_df = frame(spark, schemas.REGISTRY, list(registry))
    return maps.flight_path_layer(
        make_flat_df(spark, rows), registry_df, DAY, **options
    ).collect()


def test_path_orders_points_by_time_and_drops_consecutive_duplicates(spark):
    points = [(1300, 1.0), (0, 1.0), (599, 2.0), (601, 2.0000001), (700, 190.0)]
    (path,) = draw(
        spark, [make_flat_row(s, lat=5.0, lng=lng, alt=s) for s, lng in points]
    )
    assert path.flightpath == (
        "LINESTRING(1.000000 5.000000, 2.000000 5.000000, -170.000000 5.000000, 1.000000 5.000000)"
    )
    assert (path.path_length, path.lowest) == (5, 0)


def test_stationary_path_is_a_point(spark):
    (path,) = draw(
        spark, [make_flat_row(s, lat=1.0, lng=2.0, sessionid=None) for s in (0, 1)]
    )
    assert (path.flightpath, path.path_length) == ("POINT(2.000000 1.000000)", 2)
    assert path.lowest is None and path.sessionid is None


def test_duplicate_registry_row_doubles_path_length(spark):
    rows = [make_flat_row(s, lat=1.0, lng=float(s)) for s in range(3)]
    assert [
        path.path_length for path in draw(spark, rows, [REGISTRY_ROW, REGISTRY_ROW])
    ] == [6]


def test_path_requires_exact_join_key_and_non_empty_operator(spark):
    registry = [
        REGISTRY_ROW | dict(icao24="A00001"),
        REGISTRY_ROW | dict(operator=""),
        dict(icao24="a00001"),
    ]
    assert draw(spark, [make_flat_row(lat=1.0, lng=1.0)], registry) == []


def test_limit_breaks_ties_by_session_then_label(spark):
    rows = [
        make_flat_row(lat=1.0, lng=1.0, sessionid=session_id)
        for session_id in ("b", "a", None)
    ]
    registry = [
        REGISTRY_ROW | dict(model=model) for model in ("M2", None, "M1", "M3", "M4")
    ]
    actual = [
        (path.sessionid, path.model) for path in draw(spark, rows, registry, limit=3)
    ]
    assert actual == [(None, None), (None, "M1"), (None, "M2")]


def test_invalid_coordinates_are_reported_or_raise_in_strict_mode(spark, caplog):
    rows = [
        make_flat_row(lat=91.0, lng=0.0, alt=0),
        make_flat_row(lat=1.0, lng=1.0),
        make_flat_row(lat=99.0),
    ]
    assert [path.path_length for path in draw(spark, rows)] == [1]
    report_path = caplog.text.partition(
        "rows with impossible coordinates: 1, listed in "
    )[2].strip()
    assert [row.lat for row in spark.read.parquet(report_path).collect()] == [91.0]
    with pytest.raises(ValueError, match="impossible"):
        draw(spark, rows, strict=True)
    with pytest.raises(ValueError, match="impossible"):
        maps.low_altitude_layer(make_flat_df(spark, rows), DAY, strict=True)


def test_segment_skips_high_points_and_links_to_previous_low_point(spark):
    altitudes = [6000, 6500, None, 5000]
    rows = [
        make_flat_row(s, lat=0.0, lng=float(s), alt=alt)
        for s, alt in enumerate(altitudes)
    ]
    segments_df = paths.low_altitude_segments(
        make_flat_df(spark, [*rows, rows[0]]), DAY
    )
    assert to_sorted_rows(segments_df) == [
        (5000, "LINESTRING(3.000000 0.000000, 0.000000 0.000000)"),
        (6000, "POINT(0.000000 0.000000)"),
    ]
    assert (
        paths.low_altitude_segments(
            make_flat_df(spark, rows), DAY, ceiling_ft=6501
        ).count()
        == 2
    )
