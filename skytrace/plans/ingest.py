"""Batch ingestion of the retained feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.jobs import replay
from skytrace.operators import messages
from skytrace.plans import shared_sql as sql
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.tables import Table


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed payloads into typed messages."""
    return messages.parse_messages(read_table(spark, data_dir, "feed_messages"))


PARSE_MESSAGES_SQL = f"WITH {sql.FEED_CTE} SELECT * EXCLUDE (delay_s) FROM messages"


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads and return the rejection reason and size of each."""
    table = Table.scratch(spark, layouts.QUARANTINED_PAYLOADS)
    replay.quarantine_rejected_payloads(
        read_table(spark, data_dir, "feed_messages"), table
    )
    payload_size = F.octet_length("payload").cast("long")
    return table.read().withColumn("payload_bytes", payload_size).drop("payload")


QUARANTINE_PAYLOADS_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT message_id, publish_time, reason, octet_length(payload) AS payload_bytes
    FROM inspected WHERE reason IS NOT NULL"""


def recover_signed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed allowing negative values and return recovery statistics per session."""
    feed_df = read_table(spark, data_dir, "feed_messages")
    return replay.recover_signed(feed_df, Table.scratch(spark, layouts.FLAT))


RECOVER_SIGNED_MESSAGES_SQL = f"""
    WITH {sql.FEED_CTE},
    marked AS (SELECT text, reason IS NOT NULL AS recovered FROM inspected),
    signed AS (SELECT * FROM ({sql.validate_payloads("marked", signed=True)}) WHERE reason IS NULL)
    SELECT {sql.session_id("started")} AS sessionid, hex, count(*) AS messages,
        count(*) FILTER (recovered) AS recovered, count(*) FILTER (vr < 0) AS descending,
        count(*) FILTER (gnd <> 0) AS on_ground, min(alt) AS lowest, min(vr) AS steepest
    FROM ({sql.sessionize("signed")}) GROUP BY hex, started"""


def replay_flat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flat table from the full feed, including late messages."""
    table = Table.scratch(spark, layouts.FLAT)
    replay.replay_flat(read_table(spark, data_dir, "feed_messages"), table)
    return table.read()


REPLAY_FLAT_SESSIONS_SQL = (
    f"WITH {sql.FEED_CTE} SELECT {sql.FLAT_COLUMNS} FROM replayed"
)


def nested_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the nested table from the full feed, including late messages."""
    table = Table.scratch(spark, layouts.NESTED)
    replay.replay_nested(read_table(spark, data_dir, "feed_messages"), table)
    return table.read()


NESTED_SESSIONS_SQL = f"WITH {sql.FEED_CTE} {sql.nested('replayed')}"
