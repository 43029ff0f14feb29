"""Per-aircraft flight analytics over the stored flat table."""

from pyspark.sql import DataFrame, SparkSession

from skytrace.functions.geo import Circle
from skytrace.operators import manoeuvres, movements, tracks
from skytrace.operators.despike import despike
from skytrace.plans import shared_sql as sql
from skytrace.sources.dataset import read_table

HOME_GEOFENCE = Circle(lat=33.0, lng=-117.0, radius_km=50)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics with one row per session."""
    return tracks.summarize_sessions(read_table(spark, data_dir, "transponder"))


SESSION_SUMMARY_SQL = f"""
    WITH {sql.STORED_CTE},
    named AS (
        SELECT *, count(sign) OVER (PARTITION BY hex, sessionid, sign) AS uses
        FROM (SELECT *, nullif(upper(trim(cs, ' ')), '') AS sign FROM session_rows))
    SELECT hex, sessionid, min(event_time) AS started, max(event_time) AS ended,
        count(*) AS messages, count(*) FILTER (lat IS NOT NULL AND lng IS NOT NULL) AS positions,
        count(DISTINCT sid) AS receivers, min(alt) AS lowest, max(alt) AS highest,
        max(gs) AS top_speed, first(sign ORDER BY uses DESC, sign) AS callsign
    FROM named GROUP BY ALL"""


def session_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's distance flown and the direct distance between its endpoints."""
    return tracks.compute_session_distances(read_table(spark, data_dir, "transponder"))


SESSION_DISTANCE_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT hex, sessionid, count(*) AS fixes,
        coalesce(sum({sql.km("lat0", "lng0")}), 0) AS flown_km,
        {sql.km("arg_min(lat, seq)", "arg_min(lng, seq)", "arg_max(lat, seq)", "arg_max(lng, seq)")}
            AS direct_km
    FROM fixes GROUP BY hex, sessionid"""


def stitch_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a flight ID to each session, linking sessions across reception gaps."""
    return tracks.stitch_flights(read_table(spark, data_dir, "transponder"))


STITCH_FLIGHTS_SQL = f"""
    WITH {sql.STORED_CTE},
    ends AS (
        SELECT hex, sessionid, min(fix) AS a, max(fix) AS z
        FROM (SELECT *, {{'t': event_time, 'lng': lng, 'lat': lat, 'down': coalesce(gnd, 0) <> 0}}
            AS fix FROM fixes)
        GROUP BY ALL),
    linked AS (
        SELECT *, {sql.seconds("p.t", "a.t")} AS gap,
            NOT a.down AND NOT p.down AND gap BETWEEN 0 AND 900
                AND {sql.km("p.lat", "p.lng", "a.lat", "a.lng")} <= 1 + 0.5 * gap AS continues
        FROM (SELECT *, lag(z) OVER (PARTITION BY hex ORDER BY a.t, sessionid) AS p FROM ends))
    SELECT hex, sessionid, last_value(if(continues, NULL, sessionid) IGNORE NULLS)
            OVER (PARTITION BY hex ORDER BY a.t, sessionid) AS flight_id,
        a.t AS first_fix, z.t AS last_fix
    FROM linked"""


def state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill callsign, altitude, velocity and squawk onto each position."""
    return tracks.state_vectors(read_table(spark, data_dir, "transponder"))


_LAST_KNOWN_COLUMNS = ", ".join(
    f"(max({{'t': event_time, 'v': {name}}}) FILTER ({name} IS NOT NULL) OVER w).v AS {name}"
    for name in tracks.STATE_FIELDS
)
STATE_VECTORS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT hex, sessionid, event_time, lat, lng, {_LAST_KNOWN_COLUMNS} FROM session_rows
    WINDOW w AS (PARTITION BY hex, sessionid ORDER BY event_time) QUALIFY {sql.IS_FIX}"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track at ten-second intervals."""
    return tracks.resample(read_table(spark, data_dir, "transponder"))


RESAMPLE_TRACKS_SQL = f"""
    WITH {sql.STORED_CTE},
    singles AS (
        SELECT hex, sessionid, epoch_us(event_time) AS t, lat, lng, alt::DOUBLE AS alt FROM fixes
        QUALIFY row_number() OVER (PARTITION BY hex, sessionid, t ORDER BY lng, lat, alt) = 1),
    legs AS (
        SELECT *, lead(singles) OVER (PARTITION BY hex, sessionid ORDER BY t) AS b FROM singles),
    inside AS (
        SELECT *, (k - t) / (b.t - t) AS share,
            b.lng - lng AS step,
            lng + share * (step - if(abs(step) > 180, 360 * sign(step)::INT, 0)) AS east
        FROM (SELECT *, unnest(range(t - t % 10000000, b.t, 10000000)) AS k FROM legs
            WHERE b.t - t < 60000000)
        WHERE k > t)
    SELECT hex, sessionid, make_timestamp(t) AS tick, lat, lng, alt FROM singles
    WHERE t % 10000000 = 0
    UNION ALL
    SELECT hex, sessionid, make_timestamp(k), lat + share * (b.lat - lat),
        east - if(abs(east) > 180, 360 * sign(east)::INT, 0), alt + share * (b.alt - alt)
    FROM inside"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible position jumps from decoding errors or two aircraft sharing an address."""
    return tracks.position_jumps(read_table(spark, data_dir, "transponder"))


POSITION_JUMPS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT hex, event_time, lat, lng,
        {sql.seconds("lag(event_time) OVER w", "event_time")} AS elapsed_s,
        {sql.km("lag(lat) OVER w", "lag(lng) OVER w")} AS distance_km
    FROM timed WHERE {sql.IS_FIX}
    WINDOW w AS (PARTITION BY hex ORDER BY event_time, lng, lat)
    QUALIFY distance_km > 1 + 0.5 * elapsed_s"""


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each position fix is reachable from the last accepted fix."""
    return despike(read_table(spark, data_dir, "transponder"))


DESPIKE_TRACKS_SQL = f"""
    WITH RECURSIVE {sql.STORED_CTE},
    walk(hex, sessionid, seq, good) AS (
        SELECT hex, sessionid, seq, {{'seq': seq, 't': event_time, 'lat': lat, 'lng': lng}}
        FROM fixes WHERE seq = 1
        UNION ALL
        SELECT f.hex, f.sessionid, f.seq,
            if({sql.km("good.lat", "good.lng")} <= 1 + 0.5 * {sql.seconds("good.t", "event_time")},
                {{'seq': f.seq, 't': event_time, 'lat': lat, 'lng': lng}}, good)
        FROM walk w JOIN fixes f
            ON f.hex = w.hex AND f.sessionid = w.sessionid AND f.seq = w.seq + 1)
    SELECT hex, sessionid, seq, event_time, lat, lng, good.seq = seq AS kept
    FROM fixes JOIN walk USING (hex, sessionid, seq)"""


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sessions into climb, level and descent phases using only altitude."""
    return manoeuvres.flight_phases(read_table(spark, data_dir, "transponder"))


FLIGHT_PHASES_SQL = f"""
    WITH {sql.STORED_CTE},
    heights AS (
        SELECT hex, sessionid, date_trunc('minute', event_time) AS m, median(alt::DOUBLE) AS height
        FROM session_rows WHERE alt IS NOT NULL GROUP BY ALL),
    phases AS (
        SELECT b.*, b.height - a.height AS change,
            CASE WHEN change > 300 THEN 'climb' WHEN change < -300 THEN 'descent' ELSE 'level' END
                AS phase
        FROM heights a JOIN heights b
            ON a.hex = b.hex AND a.sessionid = b.sessionid AND a.m + INTERVAL 1 MINUTE = b.m)
    SELECT hex, sessionid, min(m) AS first_minute, phase, count(*) AS minutes,
        sum(change) AS change_ft
    FROM (
        SELECT *, m - to_minutes(row_number() OVER w) AS run FROM phases
        WINDOW w AS (PARTITION BY hex, sessionid, phase ORDER BY m))
    GROUP BY hex, sessionid, phase, run"""


def circling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that turned through at least 360 degrees, such as holding patterns."""
    return manoeuvres.circling_sessions(read_table(spark, data_dir, "transponder"))


CIRCLING_SESSIONS_SQL = f"""
    WITH {sql.STORED_CTE},
    turns AS (
        SELECT *, coalesce((trk - lag(trk) OVER w + 540) % 360 - 180, 0) AS turn
        FROM session_rows WHERE trk BETWEEN 0 AND 359 AND coalesce(gnd, 0) = 0
        WINDOW w AS (PARTITION BY hex, sessionid ORDER BY event_time, trk))
    SELECT hex, sessionid, (max(total) - min(total))::BIGINT AS sweep, sum(turn)::BIGINT AS net_turn
    FROM (SELECT *, sum(turn) OVER (PARTITION BY hex, sessionid ORDER BY event_time, trk) AS total
        FROM turns)
    GROUP BY ALL HAVING sweep >= 360"""


def geofence_visits(
    spark: SparkSession, data_dir: str, fence: Circle = HOME_GEOFENCE
) -> DataFrame:
    """Return each aircraft visit to the geofence, which defaults to the home receiver's area."""
    return manoeuvres.geofence_visits(read_table(spark, data_dir, "transponder"), fence)


GEOFENCE_VISITS_SQL = f"""
    WITH {sql.STORED_CTE},
    inside AS (
        SELECT *, seq - row_number() OVER (PARTITION BY hex, sessionid ORDER BY seq) AS run
        FROM (SELECT *, {sql.km("33", "-117")} AS km FROM fixes) WHERE km <= 50)
    SELECT hex, sessionid, row_number() OVER (PARTITION BY hex, sessionid ORDER BY run) AS visit,
        min(event_time) AS entered, max(event_time) AS last_inside, count(*) AS fixes,
        min(alt) AS lowest, min(km) AS closest_km
    FROM inside GROUP BY hex, sessionid, run"""


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which an aircraft signalled an emergency."""
    return manoeuvres.emergency_episodes(read_table(spark, data_dir, "transponder"))


EMERGENCY_EPISODES_SQL = f"""
    WITH {sql.STORED_CTE},
    signals AS (SELECT * FROM timed WHERE sq IN (7500, 7600, 7700) OR emer <> 0)
    SELECT hex, started, max(event_time) AS ended, count(*) AS signals,
        first(sq ORDER BY event_time, sq DESC) FILTER (sq IN (7500, 7600, 7700)) AS squawk,
        min(alt) AS lowest
    FROM ({sql.sessionize("signals", "event_time")}) GROUP BY ALL"""


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings from the on-ground flag and attach their coordinates."""
    return movements.detect_movements(read_table(spark, data_dir, "transponder"))


MOVEMENTS_CTE = f"""{sql.STORED_CTE},
    changes AS (
        SELECT hex, sessionid, event_time, bool_or(gnd <> 0) AS grounded
        FROM session_rows WHERE gnd IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY grounded <> lag(grounded) OVER (PARTITION BY hex, sessionid ORDER BY event_time)),
    movements AS (
        SELECT hex, sessionid, c.event_time, if(grounded, 'landing', 'takeoff') AS movement,
            lat, lng
        FROM changes c LEFT JOIN fixes f USING (hex, sessionid)
        QUALIFY row_number() OVER (PARTITION BY hex, sessionid, c.event_time
            ORDER BY abs({sql.seconds("c.event_time", "f.event_time")}), seq) = 1),
    followed AS (
        SELECT *, lead(movements) OVER (PARTITION BY hex ORDER BY event_time, sessionid) AS b
        FROM movements)"""

TAKEOFFS_AND_LANDINGS_SQL = f"WITH {MOVEMENTS_CTE} SELECT * FROM movements"


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between a landing and its next takeoff."""
    return movements.compute_turnarounds(takeoffs_and_landings(spark, data_dir))


AIRCRAFT_TURNAROUNDS_SQL = f"""
    WITH {MOVEMENTS_CTE}
    SELECT hex, sessionid AS landing_sessionid, event_time AS landed,
        b.sessionid AS takeoff_sessionid, b.event_time AS took_off,
        {sql.seconds("event_time", "b.event_time")} AS ground_s,
        {sql.km("lat", "lng", "b.lat", "b.lng")} AS moved_km
    FROM followed WHERE movement = 'landing' AND b.movement = 'takeoff'"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight counts and median duration per origin-destination pair."""
    return movements.aggregate_flows(takeoffs_and_landings(spark, data_dir))


ORIGIN_DESTINATION_FLOWS_SQL = f"""
    WITH {MOVEMENTS_CTE}
    SELECT floor(lat * 10)::BIGINT AS from_lat, floor(lng * 10)::BIGINT AS from_lng,
        floor(b.lat * 10)::BIGINT AS to_lat, floor(b.lng * 10)::BIGINT AS to_lng, count(*) AS legs,
        count(DISTINCT hex) AS aircraft,
        median({sql.seconds("event_time", "b.event_time")}) AS median_s
    FROM followed
    WHERE movement = 'takeoff' AND b.movement = 'landing' AND lat IS NOT NULL AND b.lat IS NOT NULL
    GROUP BY ALL"""
