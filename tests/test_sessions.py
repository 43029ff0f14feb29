"""Tests for message sessionization with flat and nested output."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytrace.operators import nesting, sessions
from skytrace.operators.messages import parse_messages
from tests.builders import at, make_delivery, make_feed_df
from tests.comparison import assert_same_rows, to_sorted_rows

MIDNIGHT = 12 * 3600


def sessionize_deliveries(spark, deliveries, gap_s=sessions.GAP_S):
    return sessions.sessionize(parse_messages(make_feed_df(spark, deliveries)), gap_s)


def starts(spark, offsets_s, gap_s=sessions.GAP_S):
    """Return the session start time of each message, ordered by event time."""
    df = sessionize_deliveries(
        spark, [make_delivery(i, s) for i, s in enumerate(offsets_s)], gap_s
    )
    return [
        started for _, started in sorted(to_sorted_rows(df.select("mg", "started")))
    ]


def test_inactivity_equal_to_gap_starts_new_session(spark):
    assert starts(spark, [180, 0, 119.999, 60]) == [at(0), at(60), at(60), at(180)]


def test_intermediate_message_merges_two_sessions(spark):
    assert starts(spark, [0, 100, 50]) == [at(0)] * 3


def test_aircraft_do_not_share_sessions(spark):
    df = sessionize_deliveries(
        spark, [make_delivery(1, 0.12), make_delivery(2, 1, hex="B00002")]
    )
    assert to_sorted_rows(sessions.to_flat(df).select("sessionid")) == [
        ("A00001 2020-12-02 12:00:00.120000",),
        ("B00002 2020-12-02 12:00:01.000000",),
    ]


def test_midnight_changes_the_day_but_not_the_session(spark):
    df = sessionize_deliveries(
        spark, [make_delivery(1, MIDNIGHT - 10), make_delivery(2, MIDNIGHT + 10)]
    )
    flat_df = sessions.to_flat(df).selectExpr("sessionid", "string(dmg)", "tmg")
    assert to_sorted_rows(flat_df) == [
        ("A00001 2020-12-02 23:59:50.000000", "2020-12-02", "23:59:50.000000"),
        ("A00001 2020-12-02 23:59:50.000000", "2020-12-03", "00:00:10.000000"),
    ]


def test_nested_rows_keep_duplicates_and_use_latest_message_header(spark):
    duplicate = make_delivery(3, 0, alt=1)
    deliveries = [
        make_delivery(1, 10, fid=10, alt=2),
        make_delivery(2, 10, fid=9),
        duplicate,
        duplicate,
    ]
    (row,) = nesting.to_nested(sessionize_deliveries(spark, deliveries)).collect()
    assert row.fid == 10
    assert [message.alt for message in row.transponder] == [1, 1, None, 2]


def test_unnest_restores_flat_rows(spark):
    df = sessionize_deliveries(
        spark, [make_delivery(i, i * 45 % 400, alt=i) for i in range(20)]
    )
    assert_same_rows(nesting.unnest(nesting.to_nested(df)), sessions.to_flat(df))


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        starts(spark, [0], gap_s=0)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 7_499, 7_500, 30_000, 59_999, 60_000, 61_000]),
        min_size=20,
    ),
    st.sampled_from([7_500, 60_000]),
)
def test_sessions_match_sequential_reference_implementation(
    spark, intervals_ms, gap_ms
):
    times_ms = list(itertools.accumulate(intervals_ms))
    expected = [times_ms[0]]
    for time_ms, interval_ms in zip(times_ms[1:], intervals_ms[1:]):
        expected.append(expected[-1] if interval_ms < gap_ms else time_ms)
    actual = starts(
        spark, [time_ms / 1000 for time_ms in reversed(times_ms)], gap_ms / 1000
    )
    assert actual == [at(time_ms / 1000) for time_ms in expected]
