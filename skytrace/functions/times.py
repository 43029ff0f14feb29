"""UTC dates, clock text and instants.

Everything here is arithmetic on microseconds since the epoch, so no result depends on the
session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

HMS_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
STORED_TIME_PATTERN = rf"\A{HMS_PATTERN}\.\d{{6}}\z"


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Exact integer division, towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def is_valid_time(day: str, clock: str) -> Column:
    """Whether a date column and ``HH:mm:ss.SSSSSS`` text make a real instant."""
    return F.isnotnull(day) & F.col(clock).rlike(STORED_TIME_PATTERN)


def to_timestamp_unchecked(day: str, clock: str) -> Column:
    """The instant of a date and clock text that have passed :func:`is_valid_time`."""
    hours, minutes, seconds, fraction = (
        f"try_cast(substring({clock}, {start}, {width}) AS BIGINT)"
        for start, width in ((1, 2), (4, 2), (7, 2), (10, 6))
    )
    since_midnight = f"(({hours} * 60 + {minutes}) * 60 + {seconds}) * {MICROS_PER_SECOND} + {fraction}"
    midnight = f"try_multiply(unix_date({day}), {DAY_S * MICROS_PER_SECOND})"
    return F.expr(f"timestamp_micros(try_add({midnight}, {since_midnight}))")


def to_timestamp_or_null(day: str, clock: str) -> Column:
    """The instant of a date and clock text, or null if they make none."""
    return F.when(is_valid_time(day, clock), to_timestamp_unchecked(day, clock))


def floor_time(time: Column | str, width_s: float) -> Column:
    """The latest multiple of ``width_s`` seconds since the epoch that is not after ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, round(width_s * MICROS_PER_SECOND))
    )


def shift_time(time: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + round(seconds * MICROS_PER_SECOND))


def epoch_seconds(time: Column | str) -> Column:
    return F.unix_micros(time) / MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_day(time: Column | str) -> Column:
    days = integer_divide(
        F.unix_micros(floor_time(time, DAY_S)), DAY_S * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(time: Column | str) -> Column:
    return integer_divide(
        F.pmod(F.unix_micros(time), DAY_S * MICROS_PER_SECOND),
        HOUR_S * MICROS_PER_SECOND,
    ).cast("int")


def format_time_of_day(micros_since_midnight: Column) -> Column:
    """``HH:mm:ss.SSSSSS``, which sorts as text in time order."""
    seconds = integer_divide(micros_since_midnight, MICROS_PER_SECOND)
    parts = (
        integer_divide(seconds, HOUR_S),
        integer_divide(seconds, MINUTE_S) % 60,
        seconds % 60,
    )
    hh, mm, ss = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    fraction = F.lpad(
        (micros_since_midnight % MICROS_PER_SECOND).cast("string"), 6, "0"
    )
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), fraction)


def format_utc_time(time: Column | str) -> Column:
    return format_time_of_day(F.pmod(F.unix_micros(time), DAY_S * MICROS_PER_SECOND))


def format_utc_timestamp(time: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.concat(utc_day(time).cast("string"), F.lit(" "), format_utc_time(time))
