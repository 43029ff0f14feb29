"""Parse raw payloads into typed messages, in both batch and streaming queries.

A payload is valid if it is UTF-8, starts with the 22 comma-separated fields of an SBS line, and
every non-empty field can be cast to its column's type. Text after the last field is ignored.
Bad data never raises an error: invalid payloads get a rejection reason instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.times import seconds_between
from skytrace.operators.rows import with_columns_no_pushdown

_DATE_PATTERN = r"\d{4}/\d{2}/\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}\.\d{3}"
_COORDINATE_PATTERN = r"-?\d*(?:\.\d*)?"

# The regex for each field of a line, in wire order.
WIRE_FIELD_PATTERNS = {
    "mt": r"\w{1,3}",
    "tt": r"\d",
    "sid": r"\d+",
    "aid": r"\d+",
    "hex": r"[0-9A-F]{6}",
    "fid": r"\d+",
    "dmg": _DATE_PATTERN,
    "tmg": _TIME_PATTERN,
    "dml": _DATE_PATTERN,
    "tml": _TIME_PATTERN,
    "cs": r"[^,]*",
    "alt": r"\d*",
    "gs": r"\d*",
    "trk": r"\d*",
    "lat": _COORDINATE_PATTERN,
    "lng": _COORDINATE_PATTERN,
    "vr": r"\d*",
    "sq": r"\d*",
    "alrt": r"\d*",
    "emer": r"\d*",
    "spi": r"\d*",
    "gnd": r"\d*",
}
# Receivers send negative values in these fields, which the strict patterns above reject.
SIGNED_FIELD_PATTERNS = dict.fromkeys(
    ("alt", "vr", "alrt", "emer", "spi", "gnd"), r"(?:-?\d+)?"
)

STRICT_LINE_PATTERN = r"\A" + ",".join(WIRE_FIELD_PATTERNS.values())
SIGNED_LINE_PATTERN = r"\A" + ",".join(
    (WIRE_FIELD_PATTERNS | SIGNED_FIELD_PATTERNS).values()
)

# A message is on time only if its publish time and event time differ by less than this.
TOLERANCE_S = 60

_TIMESTAMP_FIELDS = {"mg": ("dmg", "tmg"), "ml": ("dml", "tml")}
_NUMERIC_FIELDS = [
    f.name for f in schemas.MESSAGE if f.dataType in (schemas.LONG, schemas.DOUBLE)
]
_STRING_FIELDS = [f.name for f in schemas.MESSAGE if f.dataType == schemas.STRING]


def payload_text() -> Column:
    """Cast a binary or string ``payload`` to string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def extract_wire_line(allow_signed: bool = False) -> Column:
    """Return the well-formed line at the start of ``payload``, or an empty string if none."""
    return F.regexp_extract(
        payload_text(), SIGNED_LINE_PATTERN if allow_signed else STRICT_LINE_PATTERN, 0
    )


def split_payloads(payloads: DataFrame, allow_signed: bool = False) -> DataFrame:
    """Add a ``fields`` array by splitting the result of :func:`extract_wire_line` on commas."""
    return with_columns_no_pushdown(
        payloads, fields=F.split(extract_wire_line(allow_signed), ",")
    )


def _raw_field_sql(name: str) -> str:
    return f"get(fields, {list(WIRE_FIELD_PATTERNS).index(name)})"


def field_sql(name: str) -> str:
    """Return SQL that selects the named field from ``fields``, mapping empty strings to null."""
    return f"nullif({_raw_field_sql(name)}, '')"


def iso_date_sql(name: str) -> str:
    """Return SQL that converts a slash-separated date field to ISO format."""
    return f"replace({field_sql(name)}, '/', '-')"


def typed_field(name: str) -> Column:
    """Parse a typed message column from ``fields``, returning null if it is empty or invalid."""
    if name in _TIMESTAMP_FIELDS:
        date_field, time_field = _TIMESTAMP_FIELDS[name]
        timestamp_sql = f"try_cast({iso_date_sql(date_field)} || 'T' || {field_sql(time_field)} || 'Z' AS TIMESTAMP)"
        # Spark parses year 0000 as 1 BC, which is never a valid date from a receiver.
        return F.expr(
            f"if(startswith({field_sql(date_field)}, '0000'), NULL, {timestamp_sql})"
        )
    data_type = schemas.MESSAGE[name].dataType
    value_sql = f"try_cast({field_sql(name)} AS {data_type.simpleString()})"
    if data_type == schemas.DOUBLE:
        value_sql = f"nullif(nullif({value_sql}, double('inf')), double('-inf'))"
    return F.expr(value_sql)


def _rejection_reason() -> Column:
    malformed_reason = (
        F.when(payload_text().isNull(), "encoding")
        .when(payload_text().rlike(SIGNED_LINE_PATTERN), "signed")
        .otherwise("shape")
    )
    invalid_number_sql = " OR ".join(
        f"{n} IS NULL AND {_raw_field_sql(n)} != ''" for n in _NUMERIC_FIELDS
    )
    return (
        F.when(F.isnull("hex"), malformed_reason)
        .when(F.isnull("mg") | F.isnull("ml"), "time")
        .when(F.expr(invalid_number_sql), "number")
    )


def validate_payloads(payloads: DataFrame, allow_signed: bool = False) -> DataFrame:
    """Add the message columns and a rejection ``reason``, which is null for valid payloads.

    The first applicable reason is reported: ``encoding`` (not UTF-8), ``signed`` (well-formed
    except for a minus sign), ``shape`` (malformed line), ``time`` (invalid date or time) or
    ``number`` (no digits, or overflow).
    """
    typed = split_payloads(payloads, allow_signed)
    # A single projection would generate a method too large for the JVM to compile (4x slower).
    for names in ([*_STRING_FIELDS, *_TIMESTAMP_FIELDS], _NUMERIC_FIELDS):
        typed = with_columns_no_pushdown(
            typed, **{name: typed_field(name) for name in names}
        )
    validated = with_columns_no_pushdown(typed, reason=_rejection_reason())
    return validated.select(*payloads.columns, *schemas.MESSAGE.names, "reason")


def parse_messages(payloads: DataFrame, allow_signed: bool = False) -> DataFrame:
    """Parse each valid ``payload`` into a typed message, preserving the other input columns.

    Strict parsing drops every message with a negative altitude, flag or vertical rate, and
    therefore every descent. Set ``allow_signed`` to keep them.
    """
    validated = validate_payloads(payloads, allow_signed)
    return validated.filter(F.isnull("reason")).drop("payload", "reason")


def get_rejected_payloads(payloads: DataFrame, allow_signed: bool = False) -> DataFrame:
    """Return the original rows that :func:`parse_messages` rejects, with their ``reason``."""
    validated = validate_payloads(payloads, allow_signed)
    return validated.filter(F.isnotnull("reason")).select(*payloads.columns, "reason")


def recover_signed(payloads: DataFrame) -> DataFrame:
    """Parse with signed values allowed; ``recovered`` flags messages that strict parsing drops."""
    flagged = payloads.withColumn(
        "recovered", ~payload_text().rlike(STRICT_LINE_PATTERN)
    )
    return parse_messages(flagged, allow_signed=True)


def delay_s() -> Column:
    """Return seconds from event time to publish time; negative if the sender's clock is ahead."""
    return seconds_between("mg", "publish_time")


def is_late() -> Column:
    return delay_s() >= TOLERANCE_S


def is_ahead() -> Column:
    return delay_s() <= -TOLERANCE_S


def is_on_time() -> Column:
    """Check that the event time is within tolerance of the broker's publish time.

    The check is per message, so one sender's clock skew does not affect other senders.
    """
    return F.abs(delay_s()) < TOLERANCE_S
