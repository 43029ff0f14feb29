"""Sources of raw payloads: landed Parquet, captured text and message brokers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skytrace import schemas
from skytrace.operators.messages import typed_field

_OFFSET_BITS = 48


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None, bytes_per_batch: int | None
) -> DataStreamReader:
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    return spark.readStream.options(
        **{name: limit for name, limit in limits.items() if limit}
    )


def stream_feed(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream feed records from the Parquet files that arrive in ``folder``, oldest file first.

    Either limit splits a backlog into micro-batches, so only part is reprocessed after a failure.
    """
    reader = _build_stream_reader(spark, files_per_batch, bytes_per_batch).schema(
        schemas.FEED
    )
    return reader.parquet(folder).select(*schemas.FEED.names)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows from a single topic to the feed schema."""
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return kafka_df.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("payload"),
    )


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Read captured text files as one ``payload`` per line, splitting on CR, LF or CRLF."""
    return spark.read.text(path).select(F.col("value").cast("binary").alias("payload"))


def stream_capture(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream feed records from text files arriving in ``folder``, regardless of capture age.

    Text files have no broker timestamp, so ``publish_time`` is the line's event time and the line
    is never late. Lines without an event time fall back to the file modification time. Duplicate
    lines within a file share a ``message_id``, as redeliveries would.
    """
    lines_df = _build_stream_reader(spark, files_per_batch, bytes_per_batch).text(
        folder
    )
    return lines_df.withColumn("fields", F.split("value", ",")).select(
        F.xxhash64("_metadata.file_path", "value").alias("message_id"),
        F.coalesce(typed_field("mg"), "_metadata.file_modification_time").alias(
            "publish_time"
        ),
        F.col("value").cast("binary").alias("payload"),
    )
