"""Jobs that rewrite a flat table into a target table. Each run overwrites the target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators import quality, sessions
from skytrace.sources.tables import Table


def compact(flat: DataFrame, target: Table) -> DataFrame:
    """Compact small loads into one, clustered by aircraft, and return a summary of the result."""
    target.overwrite(flat, in_ranges=True)
    return quality.summarize_aircraft_days(target.read())


def deduplicate(flat: DataFrame, target: Table) -> None:
    """Write one row per transmission. The ``DEDUPLICATED_FLAT`` layout also stores duplicate counts."""
    target.overwrite(quality.deduplicate(flat))


def resessionize(flat: DataFrame, target: Table, gap_s: float) -> DataFrame:
    """Resessionize with ``gap_s`` into a ``RESESSIONIZED_FLAT`` table; return the old-to-new ID mapping."""
    target.overwrite(sessions.resessionize(flat, gap_s))
    id_pairs = target.read().groupBy(
        "old_sessionid", F.col("sessionid").alias("new_sessionid")
    )
    return id_pairs.agg(F.count("*").alias("messages"))
