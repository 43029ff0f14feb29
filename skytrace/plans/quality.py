"""Data quality checks for the stored tables and the receivers that populate them."""

from pyspark.sql import DataFrame, SparkSession

from skytrace.functions.geo import Circle
from skytrace.operators import clocks, quality, receivers
from skytrace.plans import shared_sql as sql
from skytrace.sources.dataset import read_table

HOME_COVERAGE = Circle(lat=33.0, lng=-117.0, radius_km=500)


def reconcile_flat_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flat and nested tables by session."""
    flat_df = read_table(spark, data_dir, "transponder")
    return quality.reconcile(flat_df, read_table(spark, data_dir, "transponder_v2"))


RECONCILE_FLAT_NESTED_SQL = f"""
    WITH {sql.ELEMENTS_CTE},
    flat AS (
        SELECT sessionid, {sql.to_timestamp("dmg", "tmg")} AS mg, tt, cs, alt, lat, lng
        FROM transponder WHERE sessionid IS NOT NULL),
    matches AS (
        FROM flat INTERSECT ALL
        SELECT {sql.session_id("window_start")}, mg, tt, cs, alt, lat, lng FROM elements)
    SELECT sessionid, coalesce(f, 0) AS flat_rows, coalesce(n, 0)::BIGINT AS nested_rows,
        coalesce(m, 0) AS matched,
        CASE WHEN n IS NULL THEN 'flat_only' WHEN f IS NULL THEN 'nested_only'
            WHEN f = n AND n = m THEN 'same' ELSE 'different' END AS status
    FROM (SELECT sessionid, count(*) AS f FROM flat GROUP BY ALL)
    FULL JOIN (SELECT {sql.session_id("window_start")} AS sessionid, sum(len(transponder)) AS n
        FROM nested_rows GROUP BY ALL) USING (sessionid)
    LEFT JOIN (SELECT sessionid, count(*) AS m FROM matches GROUP BY ALL) USING (sessionid)"""


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sessions that violate the 60-second gap rule or have an incorrect ID."""
    return quality.audit_sessions(read_table(spark, data_dir, "transponder"))


SESSION_INTEGRITY_AUDIT_SQL = f"""
    WITH {sql.STORED_CTE},
    silences AS (
        SELECT hex, sessionid, event_time
            - lag(event_time) OVER (PARTITION BY hex, sessionid ORDER BY event_time) AS silence
        FROM session_rows)
    SELECT * FROM (
        SELECT *, sessionid <> {sql.session_id("started")} AS bad_id,
            EXISTS (FROM silences g WHERE g.hex = s.hex AND g.sessionid = s.sessionid
                AND silence >= INTERVAL 60 SECOND) AS inner_gap,
            EXISTS (FROM spans e WHERE e.hex = s.hex AND s.started < e.ended + INTERVAL 60 SECOND
                AND (e.started, e.sessionid) < (s.started, s.sessionid)) AS continues_earlier
        FROM spans s)
    WHERE bad_id OR inner_gap OR continues_earlier"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the gap threshold affects the number and size of sessions."""
    return quality.compute_gap_sensitivity(read_table(spark, data_dir, "transponder"))


SESSION_GAP_SENSITIVITY_SQL = f"""
    WITH {sql.STORED_CTE},
    trials AS (
        SELECT hex, event_time, unnest([15, 30, 60, 120, 300, 900])::BIGINT AS gap_s FROM timed)
    SELECT gap_s, count(*) AS sessions, count(*) FILTER (n = 1) AS single_message,
        max(n) AS largest, avg({sql.seconds("started", "ended")}) AS mean_duration_s
    FROM (SELECT gap_s, hex, started, count(*) AS n, max(event_time) AS ended
        FROM ({sql.sessionize("trials", "event_time", "gap_s", "hex, gap_s")}) GROUP BY ALL)
    GROUP BY gap_s"""


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric field's non-null count and range by day and transmission type."""
    return quality.profile_fields(read_table(spark, data_dir, "transponder"))


MESSAGE_FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT dmg, tt, '{name}' AS field_name, count(*) AS messages, count({name}) AS filled,
        min({name}::DOUBLE) FILTER (isfinite({name})) AS lowest,
        max({name}::DOUBLE) FILTER (isfinite({name})) AS highest
    FROM transponder GROUP BY dmg, tt""" for name in quality.NUMERIC_READINGS)


def receiver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least 30 minutes in which a receiver logged no messages."""
    return receivers.detect_outages(read_table(spark, data_dir, "transponder"))


RECEIVER_OUTAGES_SQL = f"""
    SELECT *, {sql.seconds("silent_from", "silent_to")} AS silent_s
    FROM (
        SELECT sid, lag(t) OVER (PARTITION BY sid ORDER BY t) AS silent_from, t AS silent_to
        FROM (SELECT sid, {sql.to_timestamp("dml", "tml")} AS t FROM transponder)
        WHERE sid IS NOT NULL AND t IS NOT NULL)
    WHERE silent_s >= 1800"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where in-flight reception dropouts split flights into multiple sessions."""
    return receivers.find_coverage_gaps(read_table(spark, data_dir, "transponder"))


COVERAGE_GAPS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT floor(lat0 * 10)::BIGINT AS cell_lat, floor(lng0 * 10)::BIGINT AS cell_lng,
        count(*) AS dropouts, count(DISTINCT hex) AS aircraft, avg(silent_s) AS mean_silent_s
    FROM (
        SELECT *, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0,
            {sql.seconds("lag(event_time) OVER w", "event_time")} AS silent_s
        FROM timed WHERE {sql.IS_FIX} AND coalesce(gnd, 0) = 0
        WINDOW w AS (PARTITION BY hex ORDER BY event_time, lng, lat))
    WHERE silent_s BETWEEN 60 AND 900 AND {sql.km("lat0", "lng0")} <= 1 + 0.5 * silent_s
    GROUP BY ALL"""


def receiver_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each receiver's clock offset from transmissions that other receivers also logged."""
    return clocks.estimate_clock_offsets(read_table(spark, data_dir, "transponder"))


# Pairwise receiver lags and weights used to fit the clock offsets.
RECEIVER_LAGS_SQL = f"""
    WITH {sql.STORED_CTE},
    heard AS (
        SELECT (hex, event_time, tt, {sql.READING_COLUMNS}) AS transmission, sid,
            min(epoch_us({sql.to_timestamp("dml", "tml")})) AS logged
        FROM timed GROUP BY ALL HAVING logged IS NOT NULL)
    SELECT a.sid, b.sid, median((a.logged - b.logged) / 1000) AS lag_ms, count(*) AS transmissions
    FROM heard a JOIN heard b ON a.transmission IS NOT DISTINCT FROM b.transmission
    WHERE a.sid < b.sid GROUP BY ALL"""


def receiver_range(
    spark: SparkSession, data_dir: str, coverage: Circle = HOME_COVERAGE
) -> DataFrame:
    """Compute reception range from the home receiver by bearing sector and altitude band."""
    return receivers.compute_reception_range(
        read_table(spark, data_dir, "transponder"), coverage
    )


RECEIVER_RANGE_SQL = f"""
    SELECT (floor((degrees(atan2(east, north)) + 360) % 360 / 10) * 10)::BIGINT AS sector,
        (floor(alt / 5000) * 5000)::BIGINT AS band, count(*) AS fixes, max(km) AS farthest_km,
        avg(km) AS mean_km
    FROM (
        SELECT alt, {sql.km("33", "-117")} AS km,
            sin(radians(lng + 117)) * cos(radians(lat)) AS east,
            cos(radians(33)) * sin(radians(lat))
                - sin(radians(33)) * cos(radians(lat)) * cos(radians(lng + 117)) AS north
        FROM transponder WHERE {sql.IS_FIX} AND alt IS NOT NULL)
    WHERE km > 0 AND km <= 500 GROUP BY ALL"""


def approx_logging_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the transmission-to-logging delay per receiver and day."""
    return receivers.estimate_logging_delay(read_table(spark, data_dir, "transponder"))


SORTED_DELAYS_SQL = f"""
    SELECT (sid, dmg), list(delay_ms ORDER BY delay_ms)
    FROM (
        SELECT *, (epoch_us({sql.to_timestamp("dml", "tml")}) - epoch_us({sql.to_timestamp("dmg", "tmg")}))
            / 1000 AS delay_ms
        FROM transponder)
    WHERE delay_ms IS NOT NULL GROUP BY sid, dmg"""


def approx_heavy_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: aircraft that account for at least 2% of a receiver's messages."""
    return receivers.find_heavy_hitters(read_table(spark, data_dir, "transponder"))


TALKER_COUNTS_SQL = """
    SELECT (sid, upper(hex)), count(*), sum(count(*)) OVER (PARTITION BY sid)
    FROM transponder WHERE sid IS NOT NULL AND hex IS NOT NULL GROUP BY sid, upper(hex)"""
