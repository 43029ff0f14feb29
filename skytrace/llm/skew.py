"""Skew-resistant joins and prefix sums that spread large groups across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.columns import unique_column_names
from skytrace.operators import rows as general

SALTS = 1024
BROADCAST_BYTES = 32 * 2**20


def salt(*identity: Column | str) -> Column:
    """Hash ``identity`` to one of ``SALTS`` values, to spread a hot join key across partitions.

    To join an aggregate back on key and salt, collect each group's distinct salts and replicate
    the aggregate once per salt. This way, a small group never has more replicas than rows.
    """
    return F.pmod(F.xxhash64(*identity), F.lit(SALTS)).cast("int")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if it fits in ``BROADCAST_BYTES``."""
    return general.broadcast_if_small(lookup, BROADCAST_BYTES)


def skew_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, weight: Column, identity: str
) -> DataFrame:
    """Join ``df`` with a materialized ``lookup`` that has one row per ``key``, with its weight.

    If the lookup is too large to broadcast, its top ``SALTS`` keys by weight are salted on the
    ``identity`` column of ``df``. No key then sends much more than ``1 / SALTS`` of the total
    weight to a single task.
    """
    hinted_lookup = broadcast_if_small(lookup)
    if hinted_lookup is not lookup:
        return df.join(hinted_lookup, key)
    fanout_col, salt_col = unique_column_names(df, "ways", "way")
    hot_keys = (
        lookup.orderBy(weight.desc(), key)
        .limit(SALTS)
        .select(key, F.lit(SALTS).alias(fanout_col))
    )
    df, lookup = (
        side.join(F.broadcast(hot_keys), key, "left") for side in (df, lookup)
    )
    fanout = F.coalesce(fanout_col, F.lit(1))
    salted = df.withColumn(salt_col, salt(identity) % fanout).drop(fanout_col)
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), fanout - 1))
    ).drop(fanout_col)
    return salted.join(replicated, [key, salt_col]).drop(salt_col)


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    group: Column,
    sort_hash: Column,
    amount: Column,
    *tiebreakers: Column | str
) -> DataFrame:
    """Add column ``name``, the sum of ``amount`` over the preceding rows in the same ``group``.

    Rows are ordered by the 64-bit ``sort_hash``, then by ``tiebreakers``. The leading bits of the
    hash split each group into equal ranges, one or two per shuffle partition. Prefix sums are
    computed within each range, and only the range totals go to a single task. Null is treated as a
    regular group.
    """
    group_col, range_col, amount_col, offset_col = unique_column_names(
        df, "group", "range", "amount", "base"
    )
    range_bits = general.shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumns(
        {
            group_col: F.struct(group.alias("value")),
            range_col: F.shiftright(sort_hash, 64 - range_bits),
            amount_col: amount.cast("long"),
        }
    )

    def sum_preceding(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(amount_col).over(running_window) - F.col(amount_col)

    totals = bucketed.groupBy(group_col, range_col).agg(
        F.sum(amount_col).alias(amount_col)
    )
    offsets = totals.select(
        group_col,
        range_col,
        sum_preceding(Window.partitionBy(group_col).orderBy(range_col)).alias(
            offset_col
        ),
    )
    local_sums = bucketed.withColumn(
        name,
        sum_preceding(
            Window.partitionBy(group_col, range_col).orderBy(sort_hash, *tiebreakers)
        ),
    )
    return (
        local_sums.join(offsets, [group_col, range_col])
        .withColumn(name, F.col(offset_col) + F.col(name))
        .drop(group_col, range_col, amount_col, offset_col)
    )
