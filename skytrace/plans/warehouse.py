"""Plans that bootstrap, backfill, merge into and rewrite the message tables."""

import datetime
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.jobs import extend, merges, rewrites, upkeep
from skytrace.jobs.bootstrap import bootstrap
from skytrace.operators import history, nesting
from skytrace.operators.messages import parse_messages
from skytrace.plans import shared_sql as sql
from skytrace.plans.lookups import EXPORTS_CTE, LOADED_TYPES_CTE
from skytrace.scratch import new_scratch_path
from skytrace.sources import layouts
from skytrace.sources.archives import read_archives
from skytrace.sources.dataset import read_table, stream_table
from skytrace.sources.tables import LOAD_ID, TableLayout, Table
from skytrace.sources.warehouse import Warehouse
from skytrace.streaming.runner import StreamOptions

RESESSIONIZE_GAP_S = 120
ARCHIVE_CUTOFF = datetime.date(2020, 12, 8)


def copy_to_scratch_table(df: DataFrame, layout: TableLayout) -> Table:
    """Copy ``df`` to a new scratch table, for jobs that modify their input."""
    table = Table.scratch(df.sparkSession, layout)
    table.append(df)
    return table


def generate_namespace_name() -> str:
    return f"flights_{uuid.uuid4().hex}"


def _cast_from_string_sql(name: str) -> str:
    trimmed = f"trim({name}, ' ')"
    data_type = schemas.FLAT[name].dataType.simpleString()
    cast = f"TRY_CAST({trimmed} AS {data_type})"
    if name in ("tmg", "tml"):
        pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        cast = (
            f"strftime(DATE '2000-01-01' + TRY_CAST({trimmed} AS TIME), '%H:%M:%S.%f')"
        )
    elif data_type == "double":
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        cast = f"if(isfinite({cast}), {cast}, NULL)"
    elif data_type == "date":
        pattern = r"\d{4}-\d\d-\d\d"
        cast = f"if({trimmed} >= '0001', {cast}, NULL)"
    elif data_type == "bigint":
        pattern = r"[+-]?\d+"
    else:
        return name
    return f"if(regexp_full_match({trimmed}, '{pattern}'), {cast}, NULL)"


_CAST_COLUMNS = ", ".join(
    f"{_cast_from_string_sql(name)} AS {name}" for name in schemas.FLAT.names
)
_CAST_ERROR_EXPRS = ", ".join(
    f"if({_cast_from_string_sql(name)} IS NULL, ['{name}', {name}], NULL)"
    for name in schemas.FLAT.names
)
ARCHIVE_CTES = f"""
    judged AS (SELECT *, [f FOR f IN [{_CAST_ERROR_EXPRS}] IF f[2] IS NOT NULL] AS faults FROM historic),
    sound_records AS (SELECT {_CAST_COLUMNS} FROM judged WHERE faults = []),
    sound_files AS (
        SELECT {_CAST_COLUMNS} FROM judged
        WHERE file_name NOT IN (SELECT file_name FROM judged WHERE faults <> []))"""


def history_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive files that a backfill would reject and the columns that fail to cast."""
    return history.summarize_cast_errors(read_table(spark, data_dir, "historic"))


HISTORY_CAST_ERRORS_SQL = f"""
    WITH {ARCHIVE_CTES}
    SELECT file_name, fault[1] AS column_name, count(*) AS bad_values, min(fault[2]) AS example,
        file_rows
    FROM (SELECT file_name, unnest(faults) AS fault FROM judged)
    JOIN (SELECT file_name, count(*) AS file_rows FROM historic GROUP BY ALL) USING (file_name)
    GROUP BY ALL"""


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from lookups, history and the feed, and summarize its tables."""
    warehouse, ingestion = bootstrap(
        generate_namespace_name(),
        new_scratch_path(spark, "warehouse"),
        type_records=read_table(spark, data_dir, "types_csv"),
        registry_records=read_table(spark, data_dir, "registry_csv"),
        archives=read_table(spark, data_dir, "historic"),
        feed=stream_table(spark, data_dir, "feed_messages"),
        options=StreamOptions(new_scratch_path(spark, "checkpoint")),
    )
    ingestion.finish()
    return warehouse.contents()


BOOTSTRAP_WAREHOUSE_SQL = f"""
    WITH {LOADED_TYPES_CTE}, {EXPORTS_CTE}, {ARCHIVE_CTES}, {sql.FEED_CTE},
    flat AS (SELECT dmg, sessionid FROM sound_files UNION ALL SELECT dmg, sessionid FROM streamed)
    {sql.contents("flat", "exports", "loaded_types")}"""


def extend_warehouse(
    spark: SparkSession, data_dir: str, echo: bool = False
) -> DataFrame:
    """Append history and the feed to populated warehouse tables by name; return daily counts."""
    namespace = generate_namespace_name()
    initial_load_id = "copy"
    warehouse = Warehouse.create(spark, namespace, new_scratch_path(spark, "warehouse"))
    warehouse.transponder.append(
        read_table(spark, data_dir, "transponder"), initial_load_id
    )
    warehouse.transponder_v2.append(
        read_table(spark, data_dir, "transponder_v2"), initial_load_id
    )

    feed_df = stream_table(spark, data_dir, "feed_messages")
    checkpoint_dir = new_scratch_path(spark, "runs")
    flat_options = StreamOptions(f"{checkpoint_dir}/a")
    nested_options = StreamOptions(f"{checkpoint_dir}/b", echo=echo)
    extend.backfill_into(
        read_table(spark, data_dir, "historic"), namespace, "transponder"
    )
    extend.stream_flat_into(feed_df, namespace, "transponder", flat_options).finish()
    extend.stream_nested_into(
        feed_df, namespace, "transponder_v2", nested_options
    ).finish()

    def summarize_by_day(
        table_name: str, date_col: str, message_count: Column
    ) -> DataFrame:
        df = spark.table(f"{namespace}.{table_name}")
        return df.groupBy(
            F.lit(table_name).alias("table_name"), F.col(date_col).alias("day")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(LOAD_ID) != initial_load_id).alias("added_rows"),
            F.sum(message_count).alias("messages"),
            F.count_distinct("hex").alias("aircraft"),
        )

    nested_summary_df = summarize_by_day(
        "transponder_v2", "window_date", F.size("transponder.mg")
    )
    return summarize_by_day("transponder", "dmg", F.lit(1)).union(nested_summary_df)


EXTEND_WAREHOUSE_SQL = f"""
    WITH {ARCHIVE_CTES}, {sql.FEED_CTE}, {sql.ELEMENTS_CTE}
    SELECT table_name, day, count(*) AS row_count, count(*) FILTER (is_added) AS added_rows,
        sum(size)::BIGINT AS messages, count(DISTINCT hex) AS aircraft
    FROM (
        SELECT 'transponder' AS table_name, dmg AS day, hex, 1 AS size, false AS is_added
        FROM transponder
        UNION ALL SELECT 'transponder', dmg, hex, 1, true FROM sound_files
        UNION ALL SELECT 'transponder', dmg, hex, 1, true FROM streamed
        UNION ALL SELECT 'transponder_v2', window_start::DATE, hex, len(transponder), false
        FROM nested_rows
        UNION ALL SELECT 'transponder_v2', started::DATE, hex, count(*), true
        FROM streamed GROUP BY hex, started)
    GROUP BY ALL"""


def archive_old_days(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old partitions of a flat table copy to Avro; return status and row counts per day."""
    flat_df = read_table(spark, data_dir, "transponder")
    archive_dir = new_scratch_path(spark, "archives")
    table = copy_to_scratch_table(flat_df, layouts.FLAT)
    archived_df = flat_df.limit(0)
    if upkeep.archive_days(table, archive_dir, cutoff):
        archived_df = history.convert_records(
            read_archives(spark, upkeep.archive_pattern(archive_dir))
        )

    dfs_by_metric = {
        "rows_before": flat_df,
        "rows_archived": archived_df,
        "rows_left": table.read(),
    }
    tagged_dfs = (
        df.select("dmg", F.lit(name).alias("place"))
        for name, df in dfs_by_metric.items()
    )
    grouped_by_day = reduce(DataFrame.union, tagged_dfs).groupBy("dmg")
    counts_df = grouped_by_day.agg(
        *(F.count_if(F.col("place") == name).alias(name) for name in dfs_by_metric)
    )
    status = F.when(F.col("rows_archived") > 0, "archived").when(
        F.col("dmg") < cutoff, "held"
    )
    return counts_df.select(
        "dmg", status.otherwise("kept").alias("status"), *dfs_by_metric
    )


ARCHIVE_OLD_DAYS_SQL = f"""
    SELECT *, if(status = 'archived', rows_before, 0) AS rows_archived,
        if(status = 'archived', 0, rows_before) AS rows_left
    FROM (
        SELECT dmg, if(dmg < '{ARCHIVE_CUTOFF}', if(bool_or(unfit), 'held', 'archived'), 'kept')
            AS status, count(*) AS rows_before
        FROM (
            SELECT dmg, NOT isfinite(lat) OR NOT isfinite(lng)
                OR tmg IS NOT NULL AND {sql.to_timestamp("DATE '2000-01-01'", "tmg")} IS NULL
                OR tml IS NOT NULL AND {sql.to_timestamp("DATE '2000-01-01'", "tml")} IS NULL
                OR year(dmg) NOT BETWEEN 1 AND 9999 OR year(dml) NOT BETWEEN 1 AND 9999 AS unfit
            FROM transponder)
        GROUP BY dmg)"""


def compact_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the flat table by day and aircraft; return a summary read from the new table."""
    flat_df = read_table(spark, data_dir, "transponder")
    return rewrites.compact(flat_df, Table.scratch(spark, layouts.FLAT))


COMPACT_FLAT_TABLE_SQL = """
    SELECT dmg, hex, count(*) AS row_count, count(DISTINCT sessionid) AS sessions,
        min(tmg) AS first_tmg, max(tmg) AS last_tmg
    FROM transponder GROUP BY ALL"""


def unnest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested table so that queries written for the flat schema can run on it."""
    return nesting.unnest(read_table(spark, data_dir, "transponder_v2"))


UNNEST_SESSIONS_SQL = f"""
    WITH {sql.ELEMENTS_CTE}
    SELECT {sql.session_id("window_start")} AS sessionid, mt, tt, sid::VARCHAR AS sid,
        aid::VARCHAR AS aid, hex, fid::VARCHAR AS fid, {sql.DATE_AND_TIME_COLUMNS}, {sql.READING_COLUMNS}
    FROM elements"""


def merge_feed_into_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the flat table; return the affected sessions."""
    table = copy_to_scratch_table(
        read_table(spark, data_dir, "transponder"), layouts.FLAT
    )
    feed_df = read_table(spark, data_dir, "feed_messages")
    return merges.merge_messages(parse_messages(feed_df), table)


MERGE_FEED_INTO_SESSIONS_SQL = f"""
    WITH {sql.FEED_CTE},
    added AS (
        SELECT {sql.FLAT_MESSAGE_COLUMNS} FROM replayed
        EXCEPT SELECT {sql.FLAT_MESSAGE_COLUMNS} FROM transponder),
    merged AS (
        SELECT hex, {sql.to_timestamp("dmg", "tmg")} AS mg, sessionid AS old_id, is_added
        FROM (SELECT *, false AS is_added FROM transponder
            UNION ALL BY NAME SELECT *, true AS is_added FROM added)
        WHERE mg IS NOT NULL)
    SELECT sessionid, hex, count(*) FILTER (NOT is_added) AS stored_rows,
        count(*) FILTER (NOT is_added AND old_id IS DISTINCT FROM sessionid) AS relabelled_rows,
        count(*) FILTER (is_added) AS added_rows, max(mg) AS ended
    FROM (SELECT *, {sql.session_id("started")} AS sessionid FROM ({sql.sessionize("merged")}))
    GROUP BY ALL HAVING added_rows > 0"""


def merge_missing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows into a copy of the flat table; return counts per day and aircraft."""
    table = copy_to_scratch_table(
        read_table(spark, data_dir, "transponder"), layouts.FLAT
    )
    quarantine = Table.scratch(spark, layouts.QUARANTINED_RECORDS)
    added_df = merges.merge_history(
        read_table(spark, data_dir, "historic"), table, quarantine
    )
    tagged_df = table.read().select(
        "dmg", "hex", F.lit(1).alias("total"), F.lit(0).alias("added")
    )
    tagged_df = tagged_df.union(added_df.select("dmg", "hex", F.lit(0), F.lit(1)))
    return tagged_df.groupBy("dmg", "hex").agg(
        (F.sum("total") - F.sum("added")).alias("rows_before"),
        F.sum("added").alias("rows_added"),
    )


MERGE_MISSING_HISTORY_SQL = f"""
    WITH {ARCHIVE_CTES}
    SELECT dmg, hex, count(*) FILTER (NOT is_added) AS rows_before,
        count(*) FILTER (is_added) AS rows_added
    FROM (
        SELECT dmg, hex, false AS is_added FROM transponder
        UNION ALL SELECT dmg, hex, true
        FROM (FROM sound_records EXCEPT SELECT {sql.FLAT_COLUMNS} FROM transponder))
    GROUP BY ALL"""


def migrate_flat_to_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the flat sessions into a copy of the nested table; return one row per session."""
    table = copy_to_scratch_table(
        read_table(spark, data_dir, "transponder_v2"), layouts.NESTED
    )
    load_id = f"migration-{uuid.uuid4().hex}"
    merges.migrate_to_nested(read_table(spark, data_dir, "transponder"), table, load_id)
    origin = (
        F.when(F.col(LOAD_ID) == load_id, "migrated").otherwise("kept").alias("origin")
    )
    session_stats_df = nesting.add_session_stats(table.scan())
    return session_stats_df.select("window_start", "hex", origin, "messages", "last_mg")


MIGRATE_FLAT_TO_NESTED_SQL = f"""
    WITH {sql.STORED_CTE}, {sql.ELEMENTS_CTE}
    SELECT window_start, hex, 'kept' AS origin, len(transponder) AS messages,
        make_timestamp(list_max([epoch_us(m.mg) FOR m IN transponder])) AS last_mg
    FROM nested_rows
    UNION ALL
    SELECT started, hex, 'migrated', messages, ended
    FROM spans s ANTI JOIN nested_rows n ON n.hex = s.hex AND window_start = started"""


def deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transmission, dropping redeliveries and cross-receiver duplicates."""
    table = Table.scratch(spark, layouts.DEDUPLICATED_FLAT)
    rewrites.deduplicate(read_table(spark, data_dir, "transponder"), table)
    return table.read()


DEDUPLICATE_MESSAGES_SQL = f"""
    SELECT {sql.FLAT_COLUMNS}, count(*) OVER w AS copies, count(DISTINCT sid) OVER w AS receivers
    FROM transponder
    WINDOW w AS (PARTITION BY upper(hex), dmg, tmg, tt, {sql.READING_COLUMNS})
    QUALIFY row_number() OVER (w ORDER BY dml, tml, sid, aid, fid, mt, sessionid, hex) = 1"""


def resessionize_stored(
    spark: SparkSession, data_dir: str, gap_s: float = RESESSIONIZE_GAP_S
) -> DataFrame:
    """Resessionize the flat table with a new gap; return the old-to-new session ID mapping."""
    flat_df = read_table(spark, data_dir, "transponder")
    return rewrites.resessionize(
        flat_df, Table.scratch(spark, layouts.RESESSIONIZED_FLAT), gap_s
    )


RESESSIONIZE_STORED_SQL = f"""
    WITH stored AS (
        SELECT sessionid, upper(hex) AS hex, {sql.to_timestamp("dmg", "tmg")} AS mg FROM transponder)
    SELECT sessionid AS old_sessionid,
        if(mg IS NULL, NULL, {sql.session_id("started")}) AS new_sessionid, count(*) AS messages
    FROM ({sql.sessionize("stored", gap=str(RESESSIONIZE_GAP_S))}) GROUP BY ALL"""
