"""Layout definitions for all output tables."""

from dataclasses import replace

from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.schemas import (
    BINARY,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
    build_string_schema,
)
from skytrace.sources.tables import TableLayout

FLAT = TableLayout(
    "Transponder messages, each tagged with its session",
    schemas.FLAT,
    day="dmg",
    cluster_by=("hex", "tmg"),
)
DEDUPLICATED_FLAT = replace(
    FLAT,
    description="A flat table with each transmission once, and how often it was received",
    schema=build_schema(schemas.FLAT, copies=LONG, receivers=LONG),
)
RESESSIONIZED_FLAT = replace(
    FLAT,
    description="A flat table cut with another gap, each row remembering its former session",
    schema=build_schema(schemas.FLAT, old_sessionid=STRING),
)
NESTED = TableLayout(
    "Aircraft sessions, each holding its messages",
    schemas.NESTED,
    day="window_date",
    day_of="window_start",
    cluster_by=("hex", "window_start"),
)
REGISTRY = TableLayout(
    "Who built, owns and operates each aircraft",
    build_schema(schemas.SOURCE_FILE, schemas.REGISTRY),
    optional=("file_name",),
)
AIRCRAFT_TYPES = TableLayout(
    "Airframe, engines and wake category of each aircraft type",
    build_schema(schemas.SOURCE_FILE, schemas.AIRCRAFT_TYPES),
    optional=("file_name",),
)

RAW_FEED = TableLayout(
    "Every delivered payload, once",
    schemas.FEED,
    day="publish_date",
    day_of="publish_time",
    cluster_by=("message_id",),
)
QUARANTINED_PAYLOADS = TableLayout(
    "Payloads that ingestion rejected, with the reason",
    build_schema(schemas.FEED, reason=STRING),
    day="publish_date",
    day_of="publish_time",
)
QUARANTINED_RECORDS = TableLayout(
    "Archive records that do not fit the flat schema, as text, with the columns at fault",
    build_schema(schemas.SOURCE_FILE, schemas.TEXT_ARCHIVE, bad_columns=STRING),
)
LATE_MESSAGES = TableLayout(
    "Valid messages that were published too long after or before their event time",
    build_schema(schemas.DELIVERY, schemas.MESSAGE, delay_s=DOUBLE, reason=STRING),
    day="publish_date",
    day_of="publish_time",
)
LATE_ARRIVALS = TableLayout(
    "Messages that reached a stream after it had stopped waiting for their publish time",
    build_schema(schemas.DELIVERY, hex=STRING, mg=TIMESTAMP),
    day="publish_date",
    day_of="publish_time",
)

ENRICHED_POSITIONS = TableLayout(
    "Positions labelled from the registry",
    build_schema(
        build_schema(icao24=STRING, sessionid=STRING, event_time=TIMESTAMP),
        build_schema(alt=LONG, lat=DOUBLE, lng=DOUBLE),
        build_string_schema(
            "registration", "operator", "manufacturername", "model", "typecode"
        ),
    ),
    day="event_date",
    day_of="event_time",
    cluster_by=("icao24", "event_time"),
    appendable=False,
)
DAILY_PATHS = TableLayout(
    "Each day's most densely tracked flight paths",
    build_schema(
        dmg=DATE,
        place=LONG,
        icao24=STRING,
        sessionid=STRING,
        operator=STRING,
        lowest=LONG,
        manufacturername=STRING,
        model=STRING,
        flightpath=STRING,
        path_length=LONG,
    ),
    day="dmg",
    appendable=False,
)
SESSION_PATHS = TableLayout(
    "The whole path of each nested session",
    build_schema(
        hex=STRING,
        window_start=TIMESTAMP,
        lowest=LONG,
        path_length=LONG,
        flightpath=STRING,
    ),
    day="window_date",
    day_of="window_start",
    appendable=False,
)
OPERATOR_HISTORY = TableLayout(
    "Who operated each aircraft when",
    build_schema(icao24=STRING, valid_from=DATE, valid_to=DATE, operator=STRING),
    appendable=False,
)
AIRCRAFT_SKETCHES = TableLayout(
    "A mergeable summary of each day's distinct aircraft",
    build_schema(dmg=DATE, sketch=BINARY),
    day="dmg",
    appendable=False,
)

SESSION_LOG = TableLayout(
    "Start, end and size of each closed session",
    build_schema(
        sessionid=STRING, hex=STRING, started=TIMESTAMP, ended=TIMESTAMP, messages=LONG
    ),
    day="start_date",
    day_of="started",
)
LOW_SEGMENTS = TableLayout(
    "Lines between consecutive low positions",
    build_schema(sessionid=STRING, event_time=TIMESTAMP, alt=LONG, line=STRING),
    day="event_date",
    day_of="event_time",
    cluster_by=("sessionid", "event_time"),
)
EMERGENCY_ALERTS = TableLayout(
    "The first message of each emergency squawk",
    build_schema(message_id=LONG, hex=STRING, mg=TIMESTAMP, sq=LONG, operator=STRING),
    day="event_date",
    day_of="mg",
)
EMERGENCY_MESSAGES = TableLayout(
    "Every message with an emergency squawk, by which its redeliveries are recognised",
    build_schema(message_id=LONG, mg=TIMESTAMP),
    day="event_date",
    day_of="mg",
)
POSITION_VELOCITY = TableLayout(
    "Positions with the most recent velocity report",
    build_schema(
        message_id=LONG,
        hex=STRING,
        mg=TIMESTAMP,
        lat=DOUBLE,
        lng=DOUBLE,
        gs=LONG,
        trk=LONG,
        vr=LONG,
        velocity_time=TIMESTAMP,
    ),
    day="event_date",
    day_of="mg",
    cluster_by=("hex", "mg"),
)
FEED_HEALTH = TableLayout(
    "Volume, rejects and delay of the feed per minute",
    build_schema(
        minute_start=TIMESTAMP,
        deliveries=LONG,
        payload_bytes=LONG,
        rejected=LONG,
        late=LONG,
        ahead=LONG,
        on_time=LONG,
        worst_delay_s=DOUBLE,
    ),
    day="publish_date",
    day_of="minute_start",
    key=("minute_start",),
    totals={
        **dict.fromkeys(["deliveries", "payload_bytes", "rejected"], F.sum),
        **dict.fromkeys(["late", "ahead", "on_time"], F.sum),
        "worst_delay_s": F.max,
    },
)
WINDOW_TRAFFIC = TableLayout(
    "Messages per sliding window, receiver and aircraft",
    build_schema(
        window_start=TIMESTAMP, sid=STRING, hex=STRING, messages=LONG, lowest=LONG
    ),
    day="window_date",
    day_of="window_start",
    key=("window_start", "sid", "hex"),
    totals={"messages": F.sum, "lowest": F.min},
)
LIVE_AIRCRAFT = TableLayout(
    "The last known state of every aircraft",
    build_schema(
        hex=STRING,
        last_seen=TIMESTAMP,
        cs=STRING,
        alt=LONG,
        gs=LONG,
        trk=LONG,
        sq=LONG,
        lat=DOUBLE,
        lng=DOUBLE,
        position_time=TIMESTAMP,
    ),
    key=("hex",),
)
