"""Pipeline stages that parse raw payloads into typed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions import times
from skytrace.operators import history, messages
from skytrace.plans import shared_sql as sql
from skytrace.plans.ingest import parse_messages
from skytrace.plans.warehouse import ARCHIVE_CTES
from skytrace.sources.dataset import read_table


def _read_well_formed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = messages.split_payloads(read_table(spark, data_dir, "feed_messages"))
    return split_df.filter(F.size("fields") == len(messages.WIRE_FIELD_PATTERNS))


def _well_formed_sql(columns: str) -> str:
    return f"WITH {sql.FEED_CTE} SELECT message_id, {columns} FROM inspected WHERE line <> ''"


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to text, returning null for invalid UTF-8."""
    feed_df = read_table(spark, data_dir, "feed_messages")
    return feed_df.select("message_id", messages.payload_text().alias("text"))


DECODE_PAYLOADS_SQL = f"WITH {sql.FEED_CTE} SELECT message_id, text FROM decoded"


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the well-formed line at the start of each payload, discarding trailing content."""
    line = F.array_join("fields", ",").alias("line")
    return _read_well_formed_payloads(spark, data_dir).select("message_id", line)


VALIDATE_MESSAGES_SQL = _well_formed_sql("line")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each well-formed line into its 22 raw fields."""
    fields = (
        F.get("fields", index).alias(name)
        for index, name in enumerate(messages.WIRE_FIELD_PATTERNS)
    )
    return _read_well_formed_payloads(spark, data_dir).select("message_id", *fields)


SPLIT_FIELDS_SQL = _well_formed_sql(
    ", ".join(
        f"f[{index}] AS {name}"
        for index, name in enumerate(messages.WIRE_FIELD_PATTERNS, 1)
    )
)


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty fields in each well-formed line with null, preserving whitespace."""
    fields = (
        f"{messages.field_sql(name)} AS {name}" for name in messages.WIRE_FIELD_PATTERNS
    )
    return _read_well_formed_payloads(spark, data_dir).selectExpr("message_id", *fields)


BLANKS_TO_NULL_SQL = _well_formed_sql(
    ", ".join(
        f"nullif(f[{i}], '') AS {name}"
        for i, name in enumerate(messages.WIRE_FIELD_PATTERNS, 1)
    )
)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace slashes with dashes in both date fields without validating the dates."""
    date_exprs = (f"{messages.iso_date_sql(name)} AS {name}" for name in ("dmg", "dml"))
    return _read_well_formed_payloads(spark, data_dir).selectExpr(
        "message_id", *date_exprs
    )


NORMALIZE_DATES_SQL = _well_formed_sql(
    "replace(f[7], '/', '-') AS dmg, replace(f[9], '/', '-') AS dml"
)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw event date and time with the parsed timestamp (null if invalid)."""
    raw_cols = (F.expr(messages.field_sql(name)).alias(name) for name in ("dmg", "tmg"))
    event_ts = messages.typed_field("mg").alias("mg")
    return _read_well_formed_payloads(spark, data_dir).select(
        "message_id", *raw_cols, event_ts
    )


PARSE_TIMESTAMP_SQL = _well_formed_sql("f[7] AS dmg, f[8] AS tmg, mg")


def collapse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each valid message's four date and time fields into two timestamps."""
    return parse_messages(spark, data_dir).select("message_id", "mg", "ml")


COLLAPSE_TIMESTAMPS_SQL = f"WITH {sql.FEED_CTE} SELECT message_id, mg, ml FROM messages"


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message's event and logged timestamps to fractional epoch seconds."""
    epoch_cols = {name: times.epoch_seconds(name) for name in ("mg", "ml")}
    return collapse_timestamps(spark, data_dir).withColumns(epoch_cols)


EPOCH_SECONDS_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT message_id, epoch_us(mg) / 1e6 AS mg, epoch_us(ml) / 1e6 AS ml FROM messages"""


def type_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast well-formed lines to the message schema, with a rejection reason if a cast fails."""
    parsed_df = messages.validate_payloads(read_table(spark, data_dir, "feed_messages"))
    return parsed_df.dropna(subset="hex").select(
        "message_id", *schemas.MESSAGE.names, "reason"
    )


TYPE_MESSAGES_SQL = _well_formed_sql(f"{sql.MESSAGE_COLUMNS}, reason")


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time, used for sessionization, and its publish delay."""
    delay = messages.delay_s().alias("delay_s")
    return parse_messages(spark, data_dir).select("message_id", "hex", "mg", delay)


EVENT_TIME_SQL = (
    f"WITH {sql.FEED_CTE} SELECT message_id, hex, mg, delay_s FROM messages"
)


def cast_historic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived records that cast to the flat schema, even from files with invalid records."""
    return history.sound_records(read_table(spark, data_dir, "historic"))


CAST_HISTORIC_SQL = f"WITH {ARCHIVE_CTES} SELECT * FROM sound_records"
