"""Strict conversion of archived records, all-string or typed, to the flat schema.

Each conversion returns null for an invalid value, so a non-null value that converts to null is a
cast error. Sessions are not recomputed and the wire-format rules do not apply.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from skytrace import schemas
from skytrace.functions.geo import is_finite
from skytrace.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    STORED_TIME_PATTERN,
    HMS_PATTERN,
    format_time_of_day,
)
from skytrace.operators.rows import with_columns_no_pushdown

_CLOCKS = ("tmg", "tml")
_CLOCK_TEXT = rf"\A{HMS_PATTERN}(?:\.\d{{1,6}})?\z"
# Patterns a string must match to be cast. Spark's casts alone also accept "1d", "NaN" or "2020-1".
_CASTABLE_TEXT = {
    schemas.LONG: r"\A[+-]?\d+\z",
    schemas.DOUBLE: r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z",
    schemas.DATE: r"\A(?!0000)\d{4}-\d{2}-\d{2}\z",
}
_LONG_LIMIT = 2.0**63
_FALLIBLE = [
    f.name for f in schemas.FLAT if f.name in _CLOCKS or f.dataType != schemas.STRING
]


def _to_time_of_day(value: Column, source: DataType) -> Column:
    """Format a time string (up to six fractional digits) or microseconds since midnight."""
    if source != schemas.STRING:
        return F.when(
            value.between(0, DAY_S * MICROS_PER_SECOND - 1),
            format_time_of_day(value.cast("long")),
        )
    text = F.trim(value)
    with_dot = F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".")))
    return F.when(
        text.rlike(_CLOCK_TEXT), F.rpad(with_dot, len("HH:mm:ss.SSSSSS"), "0")
    )


def _converted(name: str, source: DataType) -> Column:
    value = F.col(name)
    target = schemas.FLAT[name].dataType
    if name in _CLOCKS:
        return _to_time_of_day(value, source)
    if source == target:
        return value
    if source == schemas.STRING:
        text = F.trim(value)
        cast_value = text.try_cast(target)
        is_castable = text.rlike(_CASTABLE_TEXT[target])
        return F.when(
            (
                is_castable & is_finite(cast_value)
                if target == schemas.DOUBLE
                else is_castable
            ),
            cast_value,
        )
    if target == schemas.LONG and isinstance(source, FractionalType):
        is_castable = (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT)
        return F.when(is_castable, F.round(value).try_cast(target))
    return value.try_cast(target)


def _build_conversions(records: DataFrame) -> dict[str, Column]:
    return {
        name: _converted(name, records.schema[name].dataType)
        for name in schemas.FLAT.names
    }


def convert_records(records: DataFrame) -> DataFrame:
    """Convert records to the flat schema. Filter out invalid ones first, as bad values become null."""
    return records.select(
        *(value.alias(name) for name, value in _build_conversions(records).items())
    )


def to_text_records(flat: DataFrame) -> DataFrame:
    """Cast flat rows to all-string archive records."""
    return flat.select(*(F.col(name).cast("string") for name in schemas.FLAT.names))


def is_round_trip_safe() -> Column:
    """Check that a flat row is unchanged by conversion to a text record and back."""
    rules = [
        *(is_finite(name) for name in ("lat", "lng")),
        *(F.col(name).rlike(STORED_TIME_PATTERN) for name in _CLOCKS),
        *(
            F.year(name).between(datetime.MINYEAR, datetime.MAXYEAR)
            for name in ("dmg", "dml")
        ),
    ]
    return F.least(F.lit(True), *rules)


def _validate_records(records: DataFrame) -> DataFrame:
    """Add ``<name>_converted`` for each conversion that can fail, and list the ``bad_columns``."""
    conversions = _build_conversions(records)
    # Use two projections so each generated method stays small enough for the JVM to compile.
    for names in (_FALLIBLE[::2], _FALLIBLE[1::2]):
        records = with_columns_no_pushdown(
            records, **{f"{n}_converted": conversions[n] for n in names}
        )
    error_exprs = (
        f"if({n} IS NOT NULL AND {n}_converted IS NULL, '{n}', NULL)" for n in _FALLIBLE
    )
    return with_columns_no_pushdown(
        records, bad_columns=F.concat_ws(",", *map(F.expr, error_exprs))
    )


def sound_records(records: DataFrame) -> DataFrame:
    """Return the records with no cast errors, converted to the flat schema."""
    columns = (
        f"{name}_converted AS {name}" if name in _FALLIBLE else f"string({name})"
        for name in schemas.FLAT.names
    )
    return _validate_records(records).filter("bad_columns = ''").selectExpr(*columns)


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return invalid records as strings, with ``file_name`` and comma-separated ``bad_columns``."""
    string_columns = (f"string({name})" for name in schemas.FLAT.names)
    invalid_records = _validate_records(records).filter("bad_columns != ''")
    return invalid_records.selectExpr("file_name", *string_columns, "bad_columns")


def _explode_invalid_values(records: DataFrame) -> DataFrame:
    map_entries = ", ".join(f"'{name}', {name}" for name in _FALLIBLE)
    return (
        find_invalid_records(records)
        .withColumn("column_name", F.explode(F.split("bad_columns", ",")))
        .selectExpr(
            "file_name", "column_name", f"map({map_entries})[column_name] AS value"
        )
    )


def find_invalid_files(records: DataFrame) -> DataFrame:
    """Return one row per file containing invalid values, with their count and an example."""
    files = (
        _explode_invalid_values(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bad_values"),
            F.min(F.struct("column_name", "value")).alias("fault"),
        )
    )
    return files.select("file_name", "bad_values", "fault.*")


def summarize_cast_errors(records: DataFrame) -> DataFrame:
    """Return the count and minimum of invalid values per file and column, plus the file's row count."""
    errors = (
        _explode_invalid_values(records)
        .groupBy("file_name", "column_name")
        .agg(F.count("*").alias("bad_values"), F.min("value").alias("example"))
    )
    row_counts = records.groupBy("file_name").agg(F.count("*").alias("file_rows"))
    return errors.join(row_counts, "file_name")
