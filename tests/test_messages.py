"""Tests for payload validation and parsing. The corrupt payloads are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytrace.operators import messages
from skytrace.sources.feed import from_kafka
from tests.builders import NOON, at, make_delivery, make_feed_df, make_wire_line
from tests.comparison import to_sorted_rows


def line(**fields) -> bytes:
    return make_wire_line(
        **{"alt": 5000, "lat": "33.1", "lng": "-117.2", "gnd": 0} | fields
    ).encode()


ACCEPTED = {
    "plain": (
        line(),
        dict(alt=5000, lat=33.1, lng=-117.2, gnd=0, cs=None, gs=None, tt=3),
    ),
    "line ending": (line() + b"\r\n", dict(gnd=0)),
    "extra field": (line() + b",extra", dict(gnd=0)),
    "second line": (line() + b"\r\n" + line(alt=1), dict(alt=5000)),
    "negative ground flag": (line(gnd=-1), dict(gnd=None)),
    "unknown types": (line(tt=9, mt="X_1"), dict(tt=9, mt="X_1")),
    "padded callsign": (line(cs="AB1     "), dict(cs="AB1     ")),
    "quote in callsign": (line(cs='"AB'), dict(cs='"AB', alt=5000)),
    "leading zeros": (line(sq="0421", sid="007"), dict(sq=421, sid="007")),
    "bare fractions": (line(lat="-.5", lng="5."), dict(lat=-0.5, lng=5.0)),
    "largest integer": (line(alt=2**63 - 1), dict(alt=2**63 - 1)),
    "leap day": (line(dmg="2020/02/29"), dict(alt=5000)),
}
REJECTED = {
    "bad byte after the line": (line() + b"\xff", "encoding"),
    "encoded surrogate": (line(cs="?").replace(b"?", b"\xed\xa0\x80"), "encoding"),
    "descent": (line(vr=-640), "signed"),
    "below sea level": (line(alt=-25), "signed"),
    "negative flag and bad date": (line(emer=-1, dmg="2020/02/30"), "signed"),
    "empty": (b"", "shape"),
    "leading space": (b" " + line(), "shape"),
    "21 fields": (line().rsplit(b",", 1)[0], "shape"),
    "lower-case address": (line(hex="a00001"), "shape"),
    "no transmission type": (line(tt=""), "shape"),
    "fractional speed": (line(gs="410.5"), "shape"),
    "negative speed": (line(gs=-1), "shape"),
    "wide digit": (line(alt="５"), "shape"),
    "30 February": (line(dmg="2020/02/30"), "time"),
    "year zero": (line(dml="0000/01/01"), "time"),
    "leap second and bad number": (line(tml="23:59:60.000", lat="-"), "time"),
    "hour 24": (line(tmg="24:00:00.000"), "time"),
    "coordinate without digits": (line(lng="-."), "number"),
    "integer overflow": (line(alt=2**63), "number"),
    "infinite coordinate": (line(lat="9" * 400), "number"),
}


def make_payload_df(spark, payloads):
    rows = [
        dict(message_id=i, publish_time=NOON, payload=p) for i, p in enumerate(payloads)
    ]
    return make_feed_df(spark, rows)


@pytest.fixture(scope="module")
def inspected(spark):
    cases = ACCEPTED | REJECTED
    feed_df = make_payload_df(spark, [payload for payload, _ in cases.values()])
    return dict(
        zip(cases, messages.validate_payloads(feed_df).orderBy("message_id").collect())
    )


@pytest.mark.parametrize("case", ACCEPTED)
def test_accepts_valid_payload(inspected, case):
    row, expected = inspected[case], ACCEPTED[case][1]
    assert row.reason is None
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("case", REJECTED)
def test_rejects_invalid_payload_with_reason(inspected, case):
    assert inspected[case].reason == REJECTED[case][1]


def test_recover_signed_preserves_signs_and_flags_recovered_rows(spark):
    feed_df = make_payload_df(
        spark, [line(vr=-640), line(gnd=-1), line(alt="-0"), line(vr="-")]
    )
    recovered_df = messages.recover_signed(feed_df).select(
        "message_id", "vr", "gnd", "recovered"
    )
    assert to_sorted_rows(recovered_df) == [
        (0, -640, 0, True),
        (1, None, -1, False),
        (2, None, 0, True),
    ]


def test_parses_string_payloads_like_binary_payloads(spark):
    parsed_df = messages.parse_messages(
        spark.createDataFrame([(make_wire_line(0.12),)], "payload string")
    )
    assert to_sorted_rows(parsed_df.select("hex", "mg")) == [("A00001", at(0.12))]


def test_is_on_time_requires_absolute_delay_under_60_seconds(spark):
    delays = [-60, -59.999, 0, 59.999, 60]
    feed_df = make_feed_df(
        spark, [make_delivery(i, 0, delay) for i, delay in enumerate(delays)]
    )
    on_time_df = messages.parse_messages(feed_df).filter(messages.is_on_time())
    assert to_sorted_rows(on_time_df.select("message_id")) == [(1,), (2,), (3,)]


def test_kafka_message_ids_are_unique_across_partitions(spark):
    kafka_df = spark.createDataFrame(
        [(0, 5, NOON, line()), (1, 5, NOON, line())],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert (
        messages.parse_messages(from_kafka(kafka_df))
        .select("message_id")
        .distinct()
        .count()
        == 2
    )


@st.composite
def damaged_lines(draw) -> bytes:
    valid_line = line()
    start = draw(st.integers(0, len(valid_line)))
    replacement = draw(
        st.binary(max_size=3) | st.sampled_from([b",", b"-", b".", b"9" * 20])
    )
    return (
        valid_line[:start] + replacement + valid_line[start + draw(st.integers(0, 3)) :]
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_lines(), min_size=100, max_size=200))
def test_every_payload_is_either_accepted_or_rejected(spark, payloads):
    feed_df = make_payload_df(spark, payloads)
    accepted_ids = [
        row.message_id for row in messages.parse_messages(feed_df).collect()
    ]
    rejected_by_id = {
        row.message_id: row.payload
        for row in messages.get_rejected_payloads(feed_df).collect()
    }
    assert sorted([*accepted_ids, *rejected_by_id]) == list(range(len(payloads)))
    assert all(
        payload == payloads[message_id]
        for message_id, payload in rejected_by_id.items()
    )
