"""Readers for a dataset directory, which stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skytrace import schemas

TABLE_SCHEMAS = {
    "feed_messages": schemas.FEED,
    "transponder": schemas.FLAT,
    "transponder_v2": schemas.NESTED,
    "historic": schemas.build_schema(schemas.SOURCE_FILE, schemas.TEXT_ARCHIVE),
    "historic_typed": schemas.build_schema(schemas.SOURCE_FILE, schemas.TYPED_ARCHIVE),
    "aircraft_database": schemas.REGISTRY,
    "aircraft_types": schemas.AIRCRAFT_TYPES,
    "registry_csv": schemas.build_schema(schemas.CSV_RECORD, exported_on=schemas.DATE),
    "types_csv": schemas.CSV_RECORD,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single file or a directory, using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The file source accepts a single file only as a glob pattern."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
