"""Schemas of the feed, the message tables, the archives and the lookups."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order; repeating a field overrides its type."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def build_string_schema(*names: str) -> StructType:
    return build_schema(**dict.fromkeys(names, STRING))


# Aircraft telemetry. Each transmission type populates only a few of these fields.
READINGS = build_schema(
    cs=STRING,
    alt=LONG,
    gs=LONG,
    trk=LONG,
    lat=DOUBLE,
    lng=DOUBLE,
    vr=LONG,
    sq=LONG,
    alrt=LONG,
    emer=LONG,
    spi=LONG,
    gnd=LONG,
)
_HEADER_FIELDS = build_schema(
    mt=STRING, tt=LONG, sid=STRING, aid=STRING, hex=STRING, fid=STRING
)
_TIMESTAMP_FIELDS = build_schema(mg=TIMESTAMP, ml=TIMESTAMP)

DELIVERY = build_schema(message_id=LONG, publish_time=TIMESTAMP)
FEED = build_schema(DELIVERY, payload=BINARY)
MESSAGE = build_schema(_HEADER_FIELDS, _TIMESTAMP_FIELDS, READINGS)

FLAT_MESSAGE = build_schema(
    _HEADER_FIELDS, build_schema(dmg=DATE, tmg=STRING, dml=DATE, tml=STRING), READINGS
)
FLAT = build_schema(build_string_schema("sessionid"), FLAT_MESSAGE)

NESTED_ELEMENT = build_schema(build_schema(tt=LONG), _TIMESTAMP_FIELDS, READINGS)
NESTED = build_schema(
    window_start=TIMESTAMP,
    hex=STRING,
    mt=STRING,
    sid=LONG,
    aid=LONG,
    fid=LONG,
    transponder=ArrayType(NESTED_ELEMENT),
)

TEXT_ARCHIVE = build_string_schema(*FLAT.names)
TYPED_ARCHIVE = build_schema(
    FLAT,
    tt=INT,
    sid=LONG,
    aid=LONG,
    fid=LONG,
    tmg=LONG,
    tml=LONG,
    alt=DOUBLE,
    gs=DOUBLE,
    trk=DOUBLE,
    vr=DOUBLE,
    alrt=BOOLEAN,
    emer=BOOLEAN,
    spi=BOOLEAN,
    gnd=BOOLEAN,
)

# Columns of the aircraft registry and of the type list, in the order of their CSV exports.
REGISTRY = build_string_schema(
    "icao24",
    "registration",
    "manufacturericao",
    "manufacturername",
    "model",
    "typecode",
    "serialnumber",
    "linenumber",
    "icaoaircrafttype",
    "operator",
    "operatorcallsign",
    "operatoricao",
    "operatoriata",
    "owner",
    "testreg",
    "registered",
    "reguntil",
    "status",
    "built",
    "firstflightdate",
    "seatconfiguration",
    "engines",
    "modes",
    "adsb",
    "acars",
    "notes",
    "categorydescription",
)
AIRCRAFT_TYPES = build_string_schema(
    "aircraftdescription",
    "description",
    "designator",
    "enginecount",
    "enginetype",
    "manufacturercode",
    "modelfullname",
    "wtc",
)

SOURCE_FILE = build_string_schema("file_name")
CSV_RECORD = build_schema(SOURCE_FILE, record_no=LONG, csv_text=STRING)

COLUMN_DESCRIPTIONS = {
    "sessionid": "Aircraft address and UTC start of the session",
    "window_start": "Event time of the first message of the session",
    "transponder": "Messages of the session, in time order",
    "mt": "Message type, mostly MSG",
    "tt": "Transmission type, which decides the fields that are filled",
    "sid": "Receiver run that heard the message",
    "aid": "Number of the aircraft in the receiver's records",
    "hex": "24-bit aircraft address as six hexadecimal digits",
    "fid": "Number of the flight in the receiver's records",
    "dmg": "UTC date of transmission",
    "tmg": "UTC time of transmission, HH:mm:ss.SSSSSS",
    "dml": "UTC date on which the receiver logged the message",
    "tml": "UTC time at which the receiver logged the message, HH:mm:ss.SSSSSS",
    "cs": "Callsign, usually padded with spaces",
    "alt": "Pressure altitude in feet",
    "gs": "Ground speed in knots",
    "trk": "Track in degrees clockwise from north",
    "lat": "Degrees north",
    "lng": "Degrees east",
    "vr": "Vertical rate in feet per minute",
    "sq": "Squawk code, read as a decimal number",
    "alrt": "Non-zero when the squawk has changed",
    "emer": "Non-zero in an emergency",
    "spi": "Non-zero while the pilot signals ident",
    "gnd": "Non-zero on the ground",
    "file_name": "File that the row was loaded from",
    "icao24": "Aircraft address, normally in lower case",
    "designator": "Type code that the registry refers to",
    "wtc": "Wake turbulence category: L, M or H",
}
