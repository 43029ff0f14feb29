"""Tests for timestamp and geospatial column expressions."""

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions import geo, times, wkt
from tests.builders import make_flat_df, make_flat_row, frame
from tests.comparison import to_sorted_rows


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.datetimes(), min_size=50, max_size=100))
def test_timestamps_round_trip_through_date_and_time_string(spark, timestamps):
    df = frame(
        spark, schemas.build_schema(t=schemas.TIMESTAMP), [{"t": t} for t in timestamps]
    )
    split_df = df.withColumns(
        {"day": times.utc_day("t"), "clock": times.format_utc_time("t")}
    )
    result_df = split_df.select(
        "t",
        times.to_timestamp_or_null("day", "clock").alias("back"),
        times.format_utc_timestamp("t"),
    )
    for original, parsed, formatted in to_sorted_rows(result_df):
        assert parsed == original
        assert formatted == original.isoformat(" ", "microseconds")


def test_time_in_session_timezone_dst_gap_parses_as_utc(spark):
    dst_gap_time = datetime.datetime(2020, 3, 8, 2, 30)
    df = make_flat_df(
        spark, [make_flat_row(dmg=dst_gap_time.date(), tmg="02:30:00.000000")]
    )
    assert to_sorted_rows(df.select(times.to_timestamp_or_null("dmg", "tmg"))) == [
        (dst_gap_time,)
    ]


def test_invalid_time_or_missing_date_parses_to_null(spark):
    invalid_times = [
        "24:00:00.000000",
        "12:60:00.000000",
        "12:00:00.000",
        "12:00:00.000000\n",
        "",
        None,
    ]
    df = make_flat_df(
        spark,
        [make_flat_row(tmg=time_str) for time_str in invalid_times]
        + [make_flat_row(dmg=None)],
    )
    assert df.filter(times.to_timestamp_or_null("dmg", "tmg").isNotNull()).isEmpty()


def test_longitudes_wrap_by_multiples_of_360(spark):
    angles = [180.0, -180.0, 190.0, -190.0, 540.0, 725.5]
    assert evaluate(spark, *map(geo.wrap_degrees, angles)) == [
        180,
        -180,
        -170,
        170,
        180,
        5.5,
    ]


def test_distances(spark):
    distances = evaluate(
        spark,
        geo.distance_km(0.0, 179.5, 0.0, -179.5),
        geo.distance_km(10.0, 20.0, -10.0, -160.0),
        geo.distance_km(33.0, -117.0, 33.0, -117.0),
    )
    assert distances == pytest.approx(
        [geo.KM_PER_DEGREE, math.pi * geo.EARTH_RADIUS_KM, 0]
    )
    assert evaluate(
        spark, geo.distance_km(F.lit(None).cast("double"), 0.0, 1.0, 1.0)
    ) == [None]


def test_bearings(spark):
    targets = [(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)]
    bearings = evaluate(spark, *(geo.bearing(0.0, 0.0, *target) for target in targets))
    assert bearings == pytest.approx([0, 90, 180, 270])


def test_formats_vertices_without_exponent_or_negative_zero(spark):
    point = F.struct(F.lit(0.0001).alias("lng"), F.lit(-1e-9).alias("lat"))
    assert evaluate(spark, wkt.vertex_text(point)) == ["0.000100 0.000000"]
