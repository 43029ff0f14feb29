"""Build the daily flight path and low-altitude map layers, and report invalid coordinates."""

import datetime

from pyspark.sql import DataFrame

from skytrace.jobs.reports import report
from skytrace.operators import paths


def _check_positions(df: DataFrame, strict: bool, reports_dir: str | None) -> None:
    invalid_positions = paths.find_invalid_positions(df).select(
        "sessionid", "dmg", "tmg", "lat", "lng"
    )
    error_report = report(
        invalid_positions, "rows with impossible coordinates", reports_dir
    )
    if error_report.count and strict:
        raise ValueError(
            f"{error_report.count} rows have impossible coordinates; see {error_report.path}"
        )


def flight_path_layer(
    flat: DataFrame,
    registry: DataFrame,
    day: datetime.date,
    limit: int = paths.TOP_PATHS,
    strict: bool = False,
    reports_dir: str | None = None,
) -> DataFrame:
    """Build the day's top paths. Report invalid coordinates to ``reports_dir``, raising if ``strict``."""
    _check_positions(paths.filter_by_day(flat, day), strict, reports_dir)
    return paths.flight_paths(flat, registry, day, limit)


def low_altitude_layer(
    flat: DataFrame,
    day: datetime.date,
    ceiling_ft: int = paths.CEILING_FT,
    strict: bool = False,
    reports_dir: str | None = None,
) -> DataFrame:
    """Build the day's low-altitude segments, validating coordinates as in :func:`flight_path_layer`."""
    _check_positions(
        paths.below(paths.filter_by_day(flat, day), ceiling_ft), strict, reports_dir
    )
    return paths.low_altitude_segments(flat, day, ceiling_ft)
