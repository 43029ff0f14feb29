"""Incremental jobs that append to warehouse tables by name.

Each job is independent of the others and of existing rows. Appended data is immediately
queryable by table name.
"""

from pyspark.sql import DataFrame

from skytrace.jobs.loads import backfill
from skytrace.sources import layouts
from skytrace.sources.tables import Table
from skytrace.streaming.ingest import ingest_flat, ingest_nested
from skytrace.streaming.runner import StreamJob, StreamOptions


def backfill_into(records: DataFrame, namespace: str, table_name: str) -> DataFrame:
    """Append archive records to a flat table and return the rejected files."""
    return backfill(
        records, Table.named(records.sparkSession, namespace, table_name, layouts.FLAT)
    )


def stream_flat_into(
    feed: DataFrame, namespace: str, table_name: str, options: StreamOptions
) -> StreamJob:
    """Start or resume streaming ingestion into a flat table."""
    table = Table.named(feed.sparkSession, namespace, table_name, layouts.FLAT)
    return ingest_flat(feed, table, options)


def stream_nested_into(
    feed: DataFrame, namespace: str, table_name: str, options: StreamOptions
) -> StreamJob:
    """Start or resume streaming ingestion into a nested table."""
    table = Table.named(feed.sparkSession, namespace, table_name, layouts.NESTED)
    return ingest_nested(feed, table, options)
