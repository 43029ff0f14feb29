"""Partition sizing for sorts, so that task count grows with the input instead of task size.

Spark never splits a keyed shuffle into more than the configured number of partitions, and it sizes
them by compressed bytes. A sort holds rows uncompressed, which takes ten times the space or more.
"""

import math
import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytrace.operators.rows import shuffle_partitions

TASK_ROWS_SETTING = "spark.skytrace.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
# Upper estimate of one message's size in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 64

_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_size_settings: dict[SparkSession, dict[str, str | None]] = {}


def get_target_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys``, targeting :func:`get_target_task_rows` rows per partition.

    ``row_count`` may be an estimate. If Spark's default partition count is sufficient, no explicit
    count is set, so AQE can still coalesce small partitions.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if in_ranges else df.repartition
    num_partitions = math.ceil(row_count / get_target_task_rows(spark))
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return repartition(*keys)
    return repartition(num_partitions, *keys)


@contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Tune AQE to about :func:`get_target_task_rows` rows per partition when the row count is unknown.

    AQE cannot split a single shuffle block, so the file split size is reduced too. Existing session
    settings are kept if they are smaller. Streams write concurrently, so the original settings are
    restored only when the last overlapping write finishes.
    """
    with _lock:
        if not _active_writes[spark]:
            target_bytes = get_target_task_rows(spark) * _SHUFFLED_ROW_BYTES
            _original_size_settings[spark] = {
                name: spark.conf.get(name, None) for name in _SIZE_SETTINGS
            }
            for name in _SIZE_SETTINGS:
                spark.conf.set(
                    name, min(target_bytes, _parse_byte_size(spark.conf.get(name)))
                )
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                for name, original_size in _original_size_settings.pop(spark).items():
                    if original_size is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, original_size)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64MB``, to a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
