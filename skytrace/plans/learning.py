"""Models trained on the stored flat table. Predictors are evaluated on held-out aircraft.

SQL cannot reproduce model estimates, so these queries return the expected rows and ground truth.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from skytrace.models import (
    anomalies,
    corridors,
    forecast,
    landing,
    position,
    profiles,
    smoothing,
    wake,
)
from skytrace.plans import shared_sql as sql
from skytrace.plans.flights import MOVEMENTS_CTE
from skytrace.sources.dataset import read_table

FORECAST_DAY = datetime.date(2020, 12, 9)
IS_HOLDOUT = "right(hex, 1) IN ('0', '1', '2', '3')"


def cluster_session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into six traffic profiles by altitude, speed and climb."""
    flat_df = read_table(spark, data_dir, "transponder")
    return profiles.cluster_profiles(profiles.session_profiles(flat_df))


PROFILES_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT hex, sessionid, median(alt::DOUBLE) AS median_alt, median(gs::DOUBLE) AS median_gs,
        last(alt ORDER BY event_time, alt) FILTER (alt IS NOT NULL)
            - first(alt ORDER BY event_time, alt) FILTER (alt IS NOT NULL) AS climb_ft
    FROM session_rows GROUP BY ALL HAVING count(alt) > 0 AND count(gs) > 0"""


def classify_wake_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the wake category of held-out sessions from their flight profiles."""
    table_names = ("transponder", "aircraft_database", "aircraft_types")
    return wake.classify_held_out(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


WAKE_LABELS_SQL = f"""
    SELECT hex, sessionid, (
        SELECT if(count(DISTINCT wtc) = 1, min(wtc), NULL)
        FROM aircraft_database JOIN aircraft_types ON typecode = designator
        WHERE icao24 = lower(hex) AND typecode <> '' AND wtc IN ('L', 'M', 'H')) AS known_wtc
    FROM ({PROFILES_SQL}) WHERE {IS_HOLDOUT}"""


def predict_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out session's last position from data at least 30 seconds earlier."""
    return position.predict_held_out(read_table(spark, data_dir, "transponder"))


POSITION_TARGETS_SQL = f"""
    WITH {sql.STORED_CTE},
    targets AS (FROM fixes QUALIFY seq = max(seq) OVER (PARTITION BY hex, sessionid))
    SELECT hex, sessionid, t.event_time AS target_time, t.lat, t.lng,
        arg_max({sql.km("p.lat", "p.lng", "t.lat", "t.lng")}, p.seq) AS standstill_km
    FROM targets t JOIN fixes p USING (hex, sessionid)
    WHERE p.event_time <= t.event_time - INTERVAL 30 SECOND AND {IS_HOLDOUT}
    GROUP BY ALL HAVING count(DISTINCT p.event_time) > 1"""


def predict_landing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict time to touchdown at each altitude report for held-out arrivals."""
    return landing.predict_held_out(read_table(spark, data_dir, "transponder"))


APPROACHES_SQL = f"""
    WITH {MOVEMENTS_CTE}
    SELECT hex, sessionid, o.event_time, {sql.seconds("o.event_time", "m.event_time")} AS actual_s
    FROM (SELECT DISTINCT hex, sessionid, event_time FROM session_rows
        WHERE gnd = 0 AND alt IS NOT NULL) o
    JOIN movements m USING (hex, sessionid) WHERE m.event_time > o.event_time
    QUALIFY row_number() OVER (PARTITION BY hex, sessionid, o.event_time ORDER BY m.event_time) = 1
        AND movement = 'landing' AND actual_s <= 600"""


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, day: datetime.date = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly aircraft counts per receiver for ``day`` from the preceding days."""
    return forecast.forecast_traffic(read_table(spark, data_dir, "transponder"), day)


FORECAST_DAY_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT *, (SELECT count(DISTINCT hex) FROM timed t WHERE t.sid = s.sid
        AND dmg = '{FORECAST_DAY}' AND hour(event_time) = hour_of_day) AS actual
    FROM (SELECT sid, unnest(range(24)) AS hour_of_day FROM timed
        WHERE sid IS NOT NULL AND dmg < '{FORECAST_DAY}' GROUP BY sid) s"""


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's smoothed position and velocity over time, with uncertainty."""
    return smoothing.smooth_tracks(read_table(spark, data_dir, "transponder"))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each session's route, altitude and speed are for its area."""
    return anomalies.score_session_anomalies(read_table(spark, data_dir, "transponder"))


def learn_route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn arrival, departure and transit corridors, with centre lines and member sessions."""
    return corridors.learn_corridors(read_table(spark, data_dir, "transponder"))
