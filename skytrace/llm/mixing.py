"""Corpus sampling to target mixture weights using hierarchical token budgets.

A token budget is allocated top-down through a tree, such as domain, language and source. Each node
splits its budget among its children by weight. Budget beyond a child's capacity is redistributed to
its siblings, and moves to other branches only when the whole subtree is exhausted. A leaf fills its
budget with epochs: seeded permutations of its documents, the last of which is truncated.

The cutoff is computed from IDs and token counts alone and applied as a filter, so document text is
never sorted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.columns import unique_column_names
from skytrace.llm.skew import skew_join_lookup, with_exclusive_prefix_sum
from skytrace.scratch import materialize


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree, whose nodes are the values of ``column``.

    If ``members`` is set, the nodes are groups of values instead, and ungrouped values belong to
    the ``others`` node. Weights are relative among siblings. Nodes missing from ``weights``,
    including null, use ``default_weight``. A weight of zero excludes the subtree.
    """

    name: str
    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    members: Mapping[str, Sequence[str]] = field(default_factory=dict)
    others: str | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= w < math.inf for w in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def node(self) -> Column:
        """Return each row's node at this level."""
        value = F.col(self.column).cast("string")
        groups = (
            F.when(value.isin(*values), name) for name, values in self.members.items()
        )
        node = F.coalesce(*groups, F.lit(self.others)) if self.members else value
        return node.alias(self.name)

    def weight(self, node: Column) -> Column:
        overrides = (
            F.when(node == name, float(weight)) for name, weight in self.weights.items()
        )
        return F.coalesce(*overrides, F.lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixConfig:
    """The levels of the mixture tree, from the root down, and the token budget to sample.

    The budget is ``total_tokens`` if set, otherwise ``share`` times the corpus token count. No
    document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def leaf(self) -> Column:
        """Return each row's root-to-leaf path as an array."""
        return F.array(*(level.node() for level in self.levels))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def sample_mixture(
    df: DataFrame,
    config: MixConfig,
    token_count: Column,
    key_col: str = "doc_id",
    epoch: str | None = "epoch",
) -> DataFrame:
    """Return each row once for every epoch in which it is sampled.

    Each leaf takes the prefix of its epochs whose total ``token_count`` is closest to its budget;
    documents are never truncated. Null or negative token counts are treated as zero, and a leaf
    with no tokens yields no rows. Rows in a leaf that share a ``key_col`` value, including null,
    all count towards the budget and are sampled together. If ``epoch`` is set, that column holds
    the zero-based epoch number. All other columns are preserved.
    """
    leaf_col, cutoff_col, tmp_epoch_col = unique_column_names(df, "leaf", "cut", "turn")
    doc_tokens_df = df.groupBy(
        config.leaf().alias("leaf"), F.col(key_col).alias("key")
    ).agg(F.sum(F.greatest(token_count.cast("long"), F.lit(0))).alias("tokens"))
    cutoffs_df = materialize(
        _compute_epoch_cutoffs(materialize(doc_tokens_df), config).toDF(
            leaf_col, cutoff_col
        )
    )

    whole_epochs = F.col(cutoff_col)["whole_epochs"]
    in_partial_epoch = (
        epoch_sort_key(key_col, whole_epochs, config.seed)
        <= F.col(cutoff_col)["last_draw"]
    )
    n_epochs = whole_epochs + F.when(in_partial_epoch, 1).otherwise(0)
    joined_df = skew_join_lookup(
        df.withColumn(leaf_col, config.leaf()),
        cutoffs_df,
        leaf_col,
        F.col(cutoff_col)["supply"],
        key_col,
    )
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))
    return joined_df.withColumn(epoch or tmp_epoch_col, F.explode(epochs)).drop(
        leaf_col, cutoff_col, tmp_epoch_col
    )


def epoch_sort_key(key: Column | str, epoch: Column, seed: int) -> Column:
    """Return a seeded hash that orders a leaf's documents differently in each epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), key)


def allocate_leaf_budgets(supply_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate a token ``budget`` to each ``leaf``, given its available tokens in ``supply``.

    Leaves with no tokens, or with a zero weight anywhere on their path, are excluded.
    """
    path = F.col("leaf")
    weights = F.array(
        *(level.weight(path[depth]) for depth, level in enumerate(config.levels))
    )
    capacity = F.when(
        F.array_min(weights) > 0, F.col("supply") * config.max_epochs
    ).otherwise(0)
    leaves_df = supply_df.withColumn("capacity", capacity)

    def aggregate_nodes(depth: int) -> DataFrame:
        return leaves_df.groupBy(F.slice(path, 1, depth).alias("node")).agg(
            F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")
        )

    target_tokens = F.coalesce(
        F.lit(config.total_tokens), F.col("supply") * float(config.share)
    )
    budgets_df = aggregate_nodes(0).withColumn(
        "budget", F.least(target_tokens, "capacity")
    )
    for depth, level in enumerate(config.levels):
        children_df = aggregate_nodes(depth + 1).filter(F.col("capacity") > 0)
        children_df = children_df.withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight(F.col("node")[depth]),
            }
        )
        parents_df = budgets_df.select(
            F.col("node").alias("parent"), F.col("budget").alias("available")
        )
        budgets_df = _allocate_sibling_budgets(children_df.join(parents_df, "parent"))
    return budgets_df.select(
        F.col("node").alias("leaf"),
        "supply",
        F.round("budget").cast("long").alias("budget"),
    )


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal tokens per unit weight, up to their capacity.

    Siblings saturate in ascending order of capacity per unit weight. Each sibling's candidate rate
    assumes that exactly the preceding siblings are saturated. The highest candidate is the rate
    that uses the full budget.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_per_weight = F.col("capacity") / F.col("weight")
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(capacity_per_weight, "node")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(capacity_per_weight.desc(), F.desc("node"))
    )
    rates_df = children_df.withColumn(
        "rate", (F.col("available") - preceding_capacity) / remaining_weight
    )
    budget = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    return rates_df.select("node", "supply", budget.alias("budget"))


def _compute_epoch_cutoffs(doc_tokens_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each leaf's ``supply``, ``whole_epochs`` and partial-epoch cutoff (``last_draw``)."""
    supply_df = materialize(
        doc_tokens_df.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    )
    quotas_df = materialize(
        allocate_leaf_budgets(supply_df, config).select(
            "leaf",
            "supply",
            F.expr("budget div supply").cast("int").alias("whole_epochs"),
            (F.col("budget") % F.col("supply")).alias("rest"),
        )
    )
    partial_epoch_df = skew_join_lookup(
        doc_tokens_df, quotas_df.filter("rest > 0"), "leaf", F.col("supply"), "key"
    )
    hashed_df = partial_epoch_df.withColumn(
        "draw", epoch_sort_key("key", F.col("whole_epochs"), config.seed)
    )
    cumulative_df = with_exclusive_prefix_sum(
        hashed_df, "before", F.col("leaf"), F.col("draw"), F.col("tokens")
    )
    prefix_df = cumulative_df.filter(
        2 * F.col("before") + F.col("tokens") <= 2 * F.col("rest")
    )
    max_sort_keys_df = prefix_df.groupBy("leaf").agg(F.max("draw").alias("last_draw"))
    cutoffs_df = quotas_df.join(max_sort_keys_df, "leaf", "left")
    return cutoffs_df.select("leaf", F.struct("supply", "whole_epochs", "last_draw"))
