"""Builders for small test inputs. All aircraft, callsigns and operators are fictional."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytrace import schemas
from skytrace.operators.messages import WIRE_FIELD_PATTERNS
from skytrace.sources.dataset import TABLE_SCHEMAS

NOON = datetime.datetime(2020, 12, 2, 12)
DAY = NOON.date()


def at(seconds: float) -> datetime.datetime:
    """Return the naive UTC timestamp ``seconds`` after ``NOON``."""
    return NOON + datetime.timedelta(seconds=seconds)


def make_wire_line(seconds: float = 0, **fields) -> str:
    event_date = f"{at(seconds):%Y/%m/%d}"
    event_time = f"{at(seconds):%H:%M:%S.%f}"[:-3]
    values = dict(mt="MSG", tt=3, sid=1, aid=2, hex="A00001", fid=3)
    values |= (
        dict(dmg=event_date, tmg=event_time, dml=event_date, tml=event_time) | fields
    )
    return ",".join(str(values.get(name, "")) for name in WIRE_FIELD_PATTERNS)


def make_delivery(
    message_id: int, seconds: float, delay_s: float = 1, **fields
) -> dict:
    payload = make_wire_line(seconds, **fields).encode()
    return dict(
        message_id=message_id, publish_time=at(seconds + delay_s), payload=payload
    )


def make_flat_row(seconds: float = 0, **fields) -> dict:
    event_date = at(seconds).date()
    event_time = f"{at(seconds):%H:%M:%S.%f}"
    values = dict(
        sessionid="s", mt="MSG", tt=3, sid="1", aid="2", hex="A00001", fid="3"
    )
    return (
        values
        | dict(dmg=event_date, tmg=event_time, dml=event_date, tml=event_time)
        | fields
    )


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, treating missing fields as null and naive timestamps as UTC."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_flat_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, schemas.FLAT, rows)


def make_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, schemas.FEED, rows)


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write every dataset table as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
