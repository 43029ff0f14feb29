"""Reporting of records and files that a job rejected or skipped."""

import datetime
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.rows import write_with_metrics
from skytrace.scratch import get_scratch_dir

logger = logging.getLogger("skytrace")


@dataclass(frozen=True)
class Report:
    rows: DataFrame
    count: int
    path: str


def report(df: DataFrame, description: str, reports_dir: str | None = None) -> Report:
    """Write ``df`` as a report and, if it is not empty, log a warning with its row count and path.

    Each run adds a partition to a Parquet table named after ``description`` in ``reports_dir``, which
    defaults to a path in the shared scratch directory. Reports persist after the application exits.
    """
    spark = df.sparkSession
    run_id = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    reports_dir = reports_dir or f"{get_scratch_dir(spark)}/skytrace/reports"
    path = f"{reports_dir}/{description.replace(' ', '_')}/run={run_id}"
    metrics = write_with_metrics(
        lambda output_df: output_df.write.parquet(path), df, count=F.count("*")
    )
    if row_count := metrics.get("count", 0):
        logger.warning("%s: %d, listed in %s", description, row_count, path)
    return Report(spark.read.schema(df.schema).parquet(path), row_count, path)
