"""Expressions and common table expressions (CTEs) shared by the reference SQL queries.

The SQL is deliberately simple, using full-partition windows and all-pairs joins, and shares no
logic with the operators it validates.
"""

from skytrace import schemas

READING_COLUMNS = ", ".join(schemas.READINGS.names)
MESSAGE_COLUMNS = ", ".join(schemas.MESSAGE.names)
FLAT_MESSAGE_COLUMNS = ", ".join(schemas.FLAT_MESSAGE.names)
FLAT_COLUMNS = ", ".join(schemas.FLAT.names)

IS_FIX = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
IS_DRAWABLE = "lat BETWEEN -90 AND 90 AND isfinite(lng)"
WRAPPED_LNG = """CASE WHEN lng > 180 THEN lng - 360 * ceil((lng - 180) / 360)
    WHEN lng < -180 THEN lng + 360 * ceil((-180 - lng) / 360) ELSE lng END"""
VERTEX = "lng::DECIMAL(9, 6) || ' ' || lat::DECIMAL(9, 6)"
SEGMENT = """if(vertex = previous, 'POINT(' || vertex || ')',
    'LINESTRING(' || vertex || ', ' || previous || ')')"""
DATE_AND_TIME_COLUMNS = """mg::DATE AS dmg, strftime(mg, '%H:%M:%S.%f') AS tmg,
    ml::DATE AS dml, strftime(ml, '%H:%M:%S.%f') AS tml"""


def to_timestamp(date_col: str, time_col: str) -> str:
    return rf"""CASE WHEN regexp_full_match({time_col}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{6}}')
        THEN {date_col} + TRY_CAST({time_col} AS TIME) END"""


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def session_id(start_col: str, address_col: str = "hex") -> str:
    return f"({address_col} || ' ' || strftime({start_col}, '%Y-%m-%d %H:%M:%S.%f'))"


def km(lat_a: str, lng_a: str, lat_b: str = "lat", lng_b: str = "lng") -> str:
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lng_b} - ({lng_a})) / 2), 2))))"""


def path(order_by: str) -> str:
    """Return SQL that aggregates ``vertex`` into WKT, skipping vertices equal to ``previous``."""
    dedup_filter = "FILTER (WHERE vertex IS DISTINCT FROM previous)"
    return f"""if(count(*) {dedup_filter} = 1, 'POINT(', 'LINESTRING(')
        || string_agg(vertex, ', ' ORDER BY {order_by}) {dedup_filter} || ')'"""


def sessionize(
    source: str, time_col: str = "mg", gap: str = "60", partition_by: str = "hex"
) -> str:
    """Return SQL that adds the session start time, ``started``, to each row of ``source``."""
    return f"""
        SELECT * EXCLUDE (silence), max(if(silence < {gap}, NULL, {time_col}))
            OVER (PARTITION BY {partition_by} ORDER BY {time_col}) AS started
        FROM (
            SELECT *, {seconds(f"lag({time_col}) OVER (PARTITION BY {partition_by} ORDER BY {time_col})", time_col)}
                AS silence
            FROM {source})"""


def line_pattern(int_re: str = r"\d*") -> str:
    timestamp_re = r"\d{4}/\d\d/\d\d,\d\d:\d\d:\d\d\.\d{3}"
    coord_re = r"-?\d*\.?\d*"
    header_re = (
        rf"^\w{{1,3}},\d,\d+,\d+,[0-9A-F]{{6}},\d+,{timestamp_re},{timestamp_re}"
    )
    return rf"{header_re},[^,]*,{int_re},\d*,\d*,{coord_re},{coord_re},{int_re},\d*(,{int_re}){{4}}"


_SIGNED_LINE_PATTERN = line_pattern(r"(-\d+|\d*)")
_NUMERIC_FIELDS = {
    field.name: (index, field.dataType.simpleString())
    for index, field in enumerate(schemas.FLAT_MESSAGE, 1)
    if field.dataType in (schemas.LONG, schemas.DOUBLE)
}


def validate_payloads(source: str, signed: bool = False) -> str:
    """Return SQL that parses ``source`` into typed columns and adds a rejection ``reason``.

    The input ``text`` column must be null for payloads that are not valid UTF-8.
    """

    def timestamp_sql(index: int) -> str:
        return f"""CASE WHEN f[{index}] >= '0001' AND f[{index + 1}] < '24'
            THEN try_strptime(f[{index}] || ' ' || f[{index + 1}], '%Y/%m/%d %H:%M:%S.%g') END"""

    pattern = _SIGNED_LINE_PATTERN if signed else line_pattern()
    numeric_casts = ", ".join(
        f"if(isfinite(TRY_CAST(f[{i}] AS DOUBLE)), TRY_CAST(f[{i}] AS {data_type}), NULL) AS {name}"
        for name, (i, data_type) in _NUMERIC_FIELDS.items()
    )
    cast_failed = " OR ".join(
        f"f[{i}] <> '' AND {n} IS NULL" for n, (i, _) in _NUMERIC_FIELDS.items()
    )
    return f"""
        SELECT *, CASE
            WHEN text IS NULL THEN 'encoding'
            WHEN line = '' THEN if(regexp_matches(text, '{_SIGNED_LINE_PATTERN}'), 'signed', 'shape')
            WHEN mg IS NULL OR ml IS NULL THEN 'time'
            WHEN {cast_failed} THEN 'number' END AS reason
        FROM (
            SELECT *, f[1] AS mt, f[3] AS sid, f[4] AS aid, f[5] AS hex, f[6] AS fid,
                {timestamp_sql(7)} AS mg, {timestamp_sql(9)} AS ml, nullif(f[11], '') AS cs, {numeric_casts}
            FROM (
                SELECT *, regexp_extract(text, '{pattern}') AS line,
                    string_split(line, ',') AS f
                FROM {source}))"""


def nested(source: str) -> str:
    """Return SQL that aggregates sessionized messages into one nested row per session."""
    order_by = ", ".join(
        f"{name} NULLS FIRST"
        for name in (
            "mg",
            "ml",
            "mt",
            "tt",
            "sid",
            "aid",
            "fid",
            *schemas.READINGS.names,
        )
    )
    header_aggs = ", ".join(
        f"last({n} ORDER BY {order_by}) AS {n}" for n in ("mt", "sid", "aid", "fid")
    )
    struct_fields = ", ".join(
        f"{name} := {name}" for name in schemas.NESTED_ELEMENT.names
    )
    id_casts = ", ".join(
        f"TRY_CAST({name} AS BIGINT) AS {name}" for name in ("sid", "aid", "fid")
    )
    return f"""
        SELECT started AS window_start, hex, {header_aggs},
            list(struct_pack({struct_fields}) ORDER BY {order_by}) AS transponder
        FROM (SELECT * REPLACE ({id_casts}) FROM {source}) GROUP BY started, hex"""


def contents(flat: str, registry: str, types: str) -> str:
    """Return SQL that counts rows and distinct keys in the three given warehouse tables."""
    return f"""
        SELECT 'transponder' AS table_name, dmg, count(*) AS row_count,
            count(DISTINCT sessionid) AS key_count
        FROM {flat} GROUP BY dmg
        UNION ALL SELECT 'registry', NULL, count(*), count(DISTINCT icao24) FROM {registry}
        UNION ALL SELECT 'types', NULL, count(*), count(DISTINCT designator) FROM {types}"""


FEED_CTE = f"""
    decoded AS (
        SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, payload,
            try(decode(payload)) AS text
        FROM feed_messages),
    inspected AS ({validate_payloads("decoded")}),
    messages AS (
        SELECT message_id, publish_time, {MESSAGE_COLUMNS},
            {seconds("mg", "publish_time")} AS delay_s
        FROM inspected WHERE reason IS NULL),
    on_time AS (SELECT * FROM messages WHERE abs(delay_s) < 60),
    replayed AS (
        SELECT *, {session_id("started")} AS sessionid, {DATE_AND_TIME_COLUMNS}
        FROM ({sessionize("messages")})),
    streamed AS (
        SELECT *, {session_id("started")} AS sessionid, {DATE_AND_TIME_COLUMNS}
        FROM ({sessionize("on_time")}))"""

STORED_CTE = f"""
    timed AS (
        SELECT * FROM (
            SELECT * REPLACE (upper(hex) AS hex), {to_timestamp("dmg", "tmg")} AS event_time
            FROM transponder)
        WHERE hex IS NOT NULL AND event_time IS NOT NULL),
    session_rows AS (SELECT * FROM timed WHERE sessionid IS NOT NULL),
    spans AS (
        SELECT hex, sessionid, min(event_time) AS started, max(event_time) AS ended,
            count(*) AS messages
        FROM session_rows GROUP BY ALL),
    fixes AS (
        SELECT *, row_number() OVER w AS seq, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0
        FROM session_rows WHERE {IS_FIX}
        WINDOW w AS (PARTITION BY hex, sessionid ORDER BY event_time, lng, lat))"""

ELEMENTS_CTE = """
    nested_rows AS (
        SELECT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start),
            row_number() OVER () AS row_no
        FROM transponder_v2),
    elements AS (
        SELECT * REPLACE (make_timestamp(epoch_us(mg)) AS mg, make_timestamp(epoch_us(ml)) AS ml)
        FROM (
            SELECT * EXCLUDE (transponder), unnest(transponder, recursive := true)
            FROM nested_rows))"""

OPERATORS_CTE = """
    operators AS (
        SELECT icao24, max(operator) AS operator FROM aircraft_database
        WHERE operator <> '' GROUP BY ALL)"""
