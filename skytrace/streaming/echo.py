"""Print every row of a batch without truncation, regardless of batch size."""

from collections.abc import Iterator

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skytrace.jobs.reports import logger

MAX_CONSOLE_BYTES = 4 * 2**20
_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def print_rows(df: DataFrame) -> None:
    """Print each row as a line of JSON. The input is read twice, first to measure its size.

    Output up to ``MAX_CONSOLE_BYTES`` is printed on the driver. Larger output is not collected;
    instead, each task prints its rows to its executor's standard error.
    """
    lines_df = df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("line"))
    row_count, total_bytes = lines_df.agg(
        F.count("*"), F.sum(F.octet_length("line"))
    ).first()
    if (total_bytes or 0) > MAX_CONSOLE_BYTES:
        _print_on_executors(lines_df)
        logger.warning("rows printed to the executors' standard error: %d", row_count)
    elif row_count:
        for (line,) in lines_df.collect():
            print(line)


def _print_on_executors(lines_df: DataFrame) -> None:
    def print_partition(partition: Iterator[Row]) -> None:
        import fcntl

        # Tasks on an executor share one pipe, so lock it to keep long lines from interleaving.
        with open(f"{SparkFiles.getRootDirectory()}/echo.lock", "a") as lock_file:
            for (line,) in partition:
                fcntl.flock(lock_file, fcntl.LOCK_EX)
                print(line, flush=True)
                fcntl.flock(lock_file, fcntl.LOCK_UN)

    lines_df.foreachPartition(print_partition)
