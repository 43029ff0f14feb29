"""Sharding by weighted rendezvous hashing, in built-in functions only.

Each shard bids for each key with ``weight / -ln(u)``, where ``u`` is a uniform hash of key and
shard, and the highest bid wins (Schindelhauer and Schomaker, "Weighted distributed hash tables",
2005). Shards get keys in proportion to their weights. A bid does not depend on the other shards,
so a new shard only takes keys for itself, and a removed one only gives up its own.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.columns import unique_column_names
from skytrace.llm.skew import with_exclusive_prefix_sum

_UNIFORM_BITS = 52


def equal_shard_weights(count: int) -> dict[int, float]:
    """The weights of ``count`` shards of the same size, numbered from 0."""
    return dict.fromkeys(range(count), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """The number of the shard that wins ``key``; a shard of weight zero wins nothing.

    Keys are hashed as text, so widening an integer column moves nothing. Null is a key like any
    other, and the higher number wins a tied bid.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    bidders = {number: float(weight) for number, weight in weights.items() if weight}

    def bid(number: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), number), 64 - _UNIFORM_BITS
        )
        uniform = (bits + 0.5) / float(2**_UNIFORM_BITS)
        return F.struct((weight / -F.log(uniform)).alias("bid"), number.alias("shard"))

    bids = F.zip_with(F.lit(list(bidders)), F.lit(list(bidders.values())), bid)
    return F.array_max(bids)["shard"]


def assign_shards(
    rows: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Adds each row's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    Only ``key`` decides the shard: pass ``key="text"`` to keep equal texts together. Slots follow
    a seeded hash of the ``identity`` columns, so a shard comes out shuffled, and it is numbered by
    many tasks however hot a key is. Rows of one identity stay side by side, in one task, so name
    enough columns to tell them apart. Repeated rows and null IDs each get their own slot. Columns
    called ``shard`` or ``slot`` are replaced, and all others are kept.
    """
    (tie,) = unique_column_names(rows, "tie")
    placed = rows.drop("shard", "slot").select(
        "*",
        F.xxhash64(F.struct("*").cast("string")).alias(tie),
        shard_for_key(F.col(key), weights).alias("shard"),
    )
    draw = F.xxhash64(F.lit(seed), *identity)
    return with_exclusive_prefix_sum(
        placed, "slot", F.col("shard"), draw, F.lit(1), tie
    ).drop(tie)


def write_shards(placed: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Writes assigned rows to a new folder as ``shard=<n>/block=<m>``, one Parquet file each.

    A block holds consecutive slots in order, so many tasks can write one shard.
    """
    blocks = placed.withColumn("block", F.floor(F.col("slot") / rows_per_file))
    ordered = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    ordered.write.partitionBy("shard", "block").parquet(folder)


def find_reassigned_keys(
    rows: DataFrame,
    before: Mapping[int, float],
    after: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """The keys that must move when the weights change, with ``from_shard`` and ``to_shard``."""
    both = rows.select(
        key,
        shard_for_key(F.col(key), before).alias("from_shard"),
        shard_for_key(F.col(key), after).alias("to_shard"),
    )
    return both.filter(F.col("from_shard") != F.col("to_shard"))
