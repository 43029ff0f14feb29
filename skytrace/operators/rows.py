"""General-purpose DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 50_000
BROADCAST_BYTES = 128 * 2**20
HOT_KEY_ROWS = 500_000
_MAX_HOT_KEYS = 1024
_ROW_OVERHEAD_BYTES = 48


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It never pushes a filter on generator output, so the columns go through a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def write_with_metrics(
    write_fn: Callable[[DataFrame], None], rows: DataFrame, **metrics: Column
) -> dict:
    """Call ``write_fn`` on ``rows`` and return aggregate metrics collected in the same pass.

    The result is empty if Spark detects an empty input and optimizes the observation away.
    """
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get if observation._jo.getRow().size() else {}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Scan ``lookup`` to estimate its size and add a broadcast hint if it fits in ``max_bytes``.

    Spark's auto-broadcast threshold suits joins of two medium-sized tables. Against the full
    message table, a lookup several times larger is still far cheaper to broadcast than to shuffle.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    total_bytes = lookup.select(row_bytes.alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(lookup) if (total_bytes or 0) <= max_bytes else lookup


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform an inner or left join, salting join keys that have more than ``hot_rows`` rows.

    One counting pass finds the most frequent hot keys. Their number is capped, but any key beyond
    the cap holds under 0.1% of the rows. Hot rows are salted with a hash of all columns, and only
    the matching lookup rows are replicated. The result is the same as for an unsalted join.
    """
    key_hash = F.xxhash64(key)
    counts = (
        rows.groupBy(key_hash.alias("key")).count().filter(F.col("count") > hot_rows)
    )
    hot_key_hashes = [
        row.key for row in counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_key_hashes:
        return rows.join(lookup, key, how)
    salt_col = f"{key}_salt"
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn(
        salt_col, F.pmod(F.hash(F.struct("*").cast("string")), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, salt_col], how).drop(salt_col)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise a join with hot keys salted."""
    maybe_broadcast = broadcast_if_small(lookup)
    return (
        join_skewed(rows, lookup, key, how)
        if maybe_broadcast is lookup
        else rows.join(maybe_broadcast, key, how)
    )


def repeat_rows(rows: DataFrame, count_col: str, spread: bool) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), adding a zero-based ``copy_no``.

    Large counts are split into chunks. With ``spread``, chunks are repartitioned before exploding.
    """
    last_copy = F.col(count_col) - 1
    chunk_starts = F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_CHUNK))
    chunks = rows.withColumn("piece", F.explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(
            shuffle_partitions(rows.sparkSession), *chunks.columns
        )
    copy_numbers = F.sequence(
        "piece", F.least(F.col("piece") + (COPIES_PER_CHUNK - 1), last_copy)
    )
    return chunks.withColumn("copy_no", F.explode(copy_numbers)).drop("piece")


def find_missing_keys(
    rows: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct ``columns`` values in ``rows`` but not in ``existing`` (null-safe)."""
    combined = rows.select(*columns, F.lit(False).alias("is_stored")).union(
        existing.select(*columns, F.lit(True))
    )
    distinct_keys = combined.groupBy(*columns).agg(
        F.bool_or("is_stored").alias("is_stored")
    )
    return distinct_keys.filter(~F.col("is_stored")).drop("is_stored")


def mode_by_key(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the most frequent non-null ``value`` per key, breaking ties by smallest value."""
    counts = (
        rows.filter(value.isNotNull()).groupBy(*keys, value.alias(output_col)).count()
    )
    most_frequent = F.min(F.struct((-F.col("count")).alias("rank"), output_col))
    return counts.groupBy(*keys).agg(most_frequent[output_col].alias(output_col))
