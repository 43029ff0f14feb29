"""Lookup table loads and updates, and reports that join traffic to those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytrace import schemas
from skytrace.jobs import loads, merges
from skytrace.operators import registry
from skytrace.operators.csv_records import REGISTRY_CSV, TYPES_CSV, find_malformed_files
from skytrace.plans import shared_sql as sql
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.tables import Table


def _csv_fields_sql(source: str) -> str:
    return rf"""
        SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS f
        FROM {source} WHERE record_no <> 1 AND csv_text <> ''"""


def _loaded_csv_sql(source: str, schema: StructType, record_predicate: str) -> str:
    columns = ", ".join(
        f"""if(f[{i}] LIKE '"%', replace(f[{i}][2:-2], '""', '"'), nullif(f[{i}], '')) AS {name}"""
        for i, name in enumerate(schema.names, 1)
    )
    return f"""
        SELECT * EXCLUDE (csv_text, f), {columns} FROM ({_csv_fields_sql(source)})
        QUALIFY bool_and(array_to_string(f, ',') = csv_text AND {record_predicate})
            OVER (PARTITION BY file_name)"""


_TYPE_RECORD_PREDICATE = r"len(f) = 8 AND NOT regexp_matches(csv_text, '[\r\n]')"
LOADED_TYPES_CTE = f"""
    loaded_types AS ({_loaded_csv_sql("types_csv", schemas.AIRCRAFT_TYPES, _TYPE_RECORD_PREDICATE)})"""
EXPORTS_CTE = (
    f"exports AS ({_loaded_csv_sql('registry_csv', schemas.REGISTRY, 'len(f) <= 27')})"
)


def _read_flat_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    flat_df = read_table(spark, data_dir, "transponder")
    return flat_df, read_table(spark, data_dir, "aircraft_database")


def load_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aircraft types table from CSV, skipping files with any malformed record."""
    table = Table.scratch(spark, layouts.AIRCRAFT_TYPES)
    loads.load_csv(read_table(spark, data_dir, "types_csv"), TYPES_CSV, table)
    return table.read()


LOAD_AIRCRAFT_TYPES_SQL = (
    f"WITH {LOADED_TYPES_CTE} SELECT * EXCLUDE (record_no) FROM loaded_types"
)


def load_aircraft_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry table from CSV, allowing missing trailing fields and quoted newlines."""
    table = Table.scratch(spark, layouts.REGISTRY)
    loads.load_csv(read_table(spark, data_dir, "registry_csv"), REGISTRY_CSV, table)
    return table.read()


LOAD_AIRCRAFT_REGISTRY_SQL = f"""
    WITH {EXPORTS_CTE} SELECT * EXCLUDE (record_no, exported_on) FROM exports"""


def refused_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry exports that fail validation, each with its first malformed record."""
    return find_malformed_files(
        read_table(spark, data_dir, "registry_csv"), REGISTRY_CSV
    )


REFUSED_REGISTRY_FILES_SQL = f"""
    SELECT file_name, count(*) AS bad_records, min(record_no) AS record_no,
        arg_min(fault, record_no) AS fault
    FROM (
        SELECT *, CASE WHEN array_to_string(f, ',') <> csv_text THEN 'quoting'
            WHEN len(f) > 27 THEN 'field count' END AS fault
        FROM ({_csv_fields_sql("registry_csv")}))
    WHERE fault IS NOT NULL GROUP BY file_name"""


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly exports into a copy of the registry; return each row with its outcome."""
    table = Table.scratch(spark, layouts.REGISTRY)
    table.append(read_table(spark, data_dir, "aircraft_database"))
    exports_df = read_table(spark, data_dir, "registry_csv")
    return merges.upsert_registry(exports_df, table).drop("file_name")


UPSERT_REGISTRY_SQL = f"""
    WITH {EXPORTS_CTE},
    updates AS (
        SELECT * EXCLUDE (file_name, exported_on, record_no)
        FROM (SELECT * REPLACE (lower(trim(icao24, ' ')) AS icao24) FROM exports) WHERE icao24 <> ''
        QUALIFY row_number() OVER (
            PARTITION BY icao24 ORDER BY exported_on DESC, file_name DESC, record_no DESC) = 1)
    SELECT *, if(EXISTS (FROM aircraft_database s WHERE lower(trim(s.icao24, ' ')) = u.icao24),
        'updated', 'inserted') AS outcome
    FROM updates u
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome
    FROM aircraft_database s ANTI JOIN updates u ON lower(trim(s.icao24, ' ')) = u.icao24"""


def registry_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each aircraft's operator history (SCD Type 2) from the registry exports."""
    table = Table.scratch(spark, layouts.OPERATOR_HISTORY)
    exports_df, _ = loads.validate_csv(
        read_table(spark, data_dir, "registry_csv"), REGISTRY_CSV, table
    )
    table.overwrite(registry.build_operator_history(exports_df))
    return table.read()


REGISTRY_OPERATOR_HISTORY_SQL = f"""
    WITH {EXPORTS_CTE},
    states AS (
        SELECT lower(trim(icao24, ' ')) AS icao24, exported_on AS valid_from,
            last(coalesce(operator, '') ORDER BY file_name, record_no) AS operator
        FROM exports WHERE trim(icao24, ' ') <> '' GROUP BY 1, 2),
    changes AS (
        SELECT * FROM states QUALIFY operator IS DISTINCT FROM
            lag(operator) OVER (PARTITION BY icao24 ORDER BY valid_from))
    SELECT icao24, valid_from,
        lead(valid_from) OVER (PARTITION BY icao24 ORDER BY valid_from) AS valid_to,
        nullif(operator, '') AS operator
    FROM changes"""


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all positions enriched with registration, operator and model."""
    table = Table.scratch(spark, layouts.ENRICHED_POSITIONS)
    table.overwrite(
        registry.enrich_positions(*_read_flat_and_registry(spark, data_dir))
    )
    return table.read()


ENRICH_POSITIONS_SQL = f"""
    WITH newest AS (
        SELECT * FROM aircraft_database
        QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY registered DESC NULLS LAST,
            registration DESC NULLS LAST, operator DESC NULLS LAST,
            manufacturername DESC NULLS LAST, model DESC NULLS LAST, typecode DESC NULLS LAST) = 1)
    SELECT lower(hex) AS icao24, sessionid, {sql.to_timestamp("dmg", "tmg")} AS event_time,
        alt, lat, lng, registration, operator, manufacturername, model, typecode
    FROM transponder LEFT JOIN newest ON newest.icao24 = lower(hex) WHERE {sql.IS_FIX}"""


def operator_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate aircraft, sessions and observed hours by operator and day, with subtotals."""
    return registry.operator_utilisation(*_read_flat_and_registry(spark, data_dir))


OPERATOR_UTILISATION_SQL = f"""
    WITH {sql.STORED_CTE}, {sql.OPERATORS_CTE}
    SELECT CASE grouping(operator, start_day) WHEN 0 THEN 'day' WHEN 1 THEN 'operator'
            ELSE 'total' END AS grain,
        operator, start_day, count(*) AS sessions, count(DISTINCT hex) AS aircraft,
        sum({sql.seconds("started", "ended")}) / 3600 AS hours_heard
    FROM (SELECT *, started::DATE AS start_day FROM spans)
    LEFT JOIN operators ON icao24 = lower(hex)
    GROUP BY ROLLUP (operator, start_day) HAVING count(*) > 0"""


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by airframe, engine type and wake category."""
    types_df = read_table(spark, data_dir, "aircraft_types")
    return registry.compute_fleet_mix(
        *_read_flat_and_registry(spark, data_dir), types_df
    )


FLEET_MIX_SQL = """
    WITH codes AS (
        SELECT icao24, max(typecode) AS designator FROM aircraft_database
        WHERE typecode <> '' GROUP BY ALL),
    traits AS (
        SELECT designator, aircraftdescription, enginetype, wtc FROM aircraft_types
        GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (PARTITION BY designator ORDER BY count(*) DESC,
            aircraftdescription NULLS LAST, enginetype NULLS LAST, wtc NULLS LAST) = 1)
    SELECT dmg, aircraftdescription, enginetype, wtc, count(DISTINCT lower(hex)) AS aircraft,
        count(*) AS messages
    FROM transponder LEFT JOIN codes ON icao24 = lower(hex) LEFT JOIN traits USING (designator)
    WHERE hex IS NOT NULL AND dmg IS NOT NULL GROUP BY ALL"""


def registry_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the flight path join matches, duplicates or drops each observed aircraft."""
    return registry.compute_match_coverage(*_read_flat_and_registry(spark, data_dir))


REGISTRY_MATCH_COVERAGE_SQL = """
    WITH heard AS (
        SELECT lower(hex) AS icao24, count(*) AS messages FROM transponder
        WHERE hex IS NOT NULL GROUP BY ALL),
    counted AS (
        SELECT h.*, count(r.icao24) AS registry_rows,
            count(*) FILTER (operator <> '') AS operator_rows
        FROM heard h LEFT JOIN aircraft_database r ON r.icao24 = h.icao24 GROUP BY ALL)
    SELECT *, CASE WHEN operator_rows > 1 THEN 'multiplied' WHEN operator_rows = 1 THEN 'matched'
        WHEN registry_rows > 0 THEN 'no_operator'
        WHEN icao24 IN (SELECT lower(trim(icao24, ' ')) FROM aircraft_database) THEN 'key_form'
        ELSE 'unlisted' END AS status
    FROM counted"""
