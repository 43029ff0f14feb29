"""Pipeline stages that store messages: table creation, appends, partitioning and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators.nesting import unnest
from skytrace.plans import shared_sql as sql
from skytrace.plans.warehouse import (
    UNNEST_SESSIONS_SQL,
    copy_to_scratch_table,
    generate_namespace_name,
)
from skytrace.scratch import new_scratch_path
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table, stream_table
from skytrace.sources.tables import TableLayout, Table
from skytrace.sources.warehouse import Warehouse
from skytrace.streaming.ingest import append_stream
from skytrace.streaming.runner import StreamOptions


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.create(
        spark, generate_namespace_name(), new_scratch_path(spark, "warehouse")
    )


def _stream_to_new_table(
    spark: SparkSession,
    data_dir: str,
    source_name: str,
    layout: TableLayout,
    echo: bool = False,
) -> DataFrame:
    table = Table.scratch(spark, layout)
    options = StreamOptions(new_scratch_path(spark, "checkpoint"), echo=echo)
    append_stream(stream_table(spark, data_dir, source_name), table, options).finish()
    return table.read()


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message delivered by the feed stream, including redeliveries."""
    return _stream_to_new_table(spark, data_dir, "feed_messages", layouts.RAW_FEED)


STREAM_SOURCE_SQL = "SELECT * FROM feed_messages"


def sink_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored flat rows into a new flat table and read them back."""
    return _stream_to_new_table(spark, data_dir, "transponder", layouts.FLAT)


SINK_FLAT_SQL = "SELECT * FROM transponder"


def sink_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored nested rows into a new nested table and read them back."""
    return _stream_to_new_table(spark, data_dir, "transponder_v2", layouts.NESTED)


SINK_NESTED_SQL = "SELECT * FROM transponder_v2"


def sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sessions to a nested table and the console, and return their message counts."""
    written_df = _stream_to_new_table(
        spark, data_dir, "transponder_v2", layouts.NESTED, echo=True
    )
    message_count = F.size("transponder").cast("long").alias("messages")
    return written_df.select("hex", "window_start", message_count)


SINK_CONSOLE_SQL = f"""
    WITH {sql.ELEMENTS_CTE} SELECT hex, window_start, len(transponder) AS messages FROM nested_rows"""


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load it from the stored tables, and return its row and key counts."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.transponder.append(
        read_table(spark, data_dir, "transponder"), in_ranges=True
    )
    warehouse.registry.append(read_table(spark, data_dir, "aircraft_database"))
    warehouse.types.append(read_table(spark, data_dir, "aircraft_types"))
    return warehouse.contents()


CREATE_TABLES_SQL = sql.contents("transponder", "aircraft_database", "aircraft_types")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat rows to a warehouse and read them back by table name."""
    table = create_scratch_warehouse(spark).transponder
    table.append(read_table(spark, data_dir, "transponder"), in_ranges=True)
    return table.read()


TABLE_SCAN_SQL = "SELECT * FROM transponder"


def append_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested table, append it to a copy of the flat table, and return the result."""
    table = copy_to_scratch_table(
        read_table(spark, data_dir, "transponder"), layouts.FLAT
    )
    table.append(unnest(read_table(spark, data_dir, "transponder_v2")))
    return table.read()


APPEND_QUERY_SQL = (
    f"SELECT * FROM transponder UNION ALL SELECT * FROM ({UNNEST_SESSIONS_SQL})"
)


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per partition of a nested table partitioned by session start date."""
    table = copy_to_scratch_table(
        read_table(spark, data_dir, "transponder_v2"), layouts.NESTED
    )
    return table.scan().groupBy("window_date").agg(F.count("*").alias("sessions"))


PARTITION_BY_DAY_SQL = f"""
    WITH {sql.ELEMENTS_CTE}
    SELECT window_start::DATE AS window_date, count(*) AS sessions FROM nested_rows GROUP BY ALL"""


def cluster_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether rows for each aircraft and day are contiguous within each flat table file."""
    table = copy_to_scratch_table(
        read_table(spark, data_dir, "transponder"), layouts.FLAT
    )
    row_locations_df = table.scan().select(
        "dmg", "hex", "_metadata.file_path", "_metadata.row_index"
    )
    extents_df = row_locations_df.groupBy("dmg", "hex", "file_path").agg(
        F.count("*").alias("rows"),
        (F.max("row_index") - F.min("row_index") + 1).alias("extent"),
    )
    return extents_df.groupBy("dmg", "hex").agg(
        F.sum("rows").alias("row_count"),
        F.expr("bool_and(rows = extent)").alias("together"),
    )


CLUSTER_BY_AIRCRAFT_SQL = """
    SELECT dmg, hex, count(*) AS row_count, true AS together FROM transponder GROUP BY dmg, hex"""
