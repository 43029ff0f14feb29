"""Estimate receiver clock offsets from transmissions logged by multiple receivers.

Spark aggregates the messages to one lag per receiver pair. Each connected component of that graph
is then solved in a single task. The graph grows with the number of receivers, not with traffic.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.times import to_timestamp_or_null
from skytrace.operators.components import connected_components
from skytrace.operators.medians import exact_medians
from skytrace.operators.stored import get_timestamped_rows
from skytrace.scratch import materialize

_TRANSMISSION_KEY = ("hex", "event_time", "tt", *schemas.READINGS.names)
_OFFSETS_SCHEMA = "sid string, group_sid string, partners long, offset_ms double"
_TOLERANCE_MS = 1e-4


def estimate_clock_offsets(flat: DataFrame) -> DataFrame:
    """Estimate each receiver's ``offset_ms``, positive if its clock is ahead of the group median.

    Partners are receivers that logged the same transmissions, and their lag is the median
    difference between their earliest log times. Offsets are a least-squares fit to all lags,
    weighted by transmission count. A group is identified by its minimum ``sid``; a receiver
    without partners forms its own group and has a null offset.
    """
    receptions = materialize(_get_earliest_receptions(flat))
    receivers = receptions.select(
        F.inline("receptions"), (F.size("receptions") > 1).alias("is_shared")
    )
    shared_counts = receivers.groupBy("sid").agg(
        F.count_if("is_shared").alias("shared")
    )

    lags = materialize(_compute_pairwise_lags(receptions))
    components = connected_components(lags).withColumnRenamed("node", "a")
    offsets = (
        lags.join(components, "a")
        .groupBy("component")
        .applyInPandas(_solve_group_offsets, _OFFSETS_SCHEMA)
    )
    return shared_counts.join(offsets, "sid", "left").select(
        "sid",
        F.coalesce("group_sid", "sid").alias("group_sid"),
        F.zeroifnull("partners").alias("partners"),
        "shared",
        "offset_ms",
    )


def _get_earliest_receptions(flat: DataFrame) -> DataFrame:
    """Collect each receiver's earliest log time per transmission."""
    rows = get_timestamped_rows(flat).withColumn(
        "logged", F.unix_micros(to_timestamp_or_null("dml", "tml"))
    )
    earliest = (
        rows.dropna(subset=["sid", "logged"])
        .groupBy(*_TRANSMISSION_KEY, "sid")
        .agg(F.min("logged").cast("double").alias("logged"))
    )
    receptions = F.collect_list(F.struct("sid", "logged")).alias("receptions")
    return earliest.groupBy(*_TRANSMISSION_KEY).agg(receptions).select("receptions")


def _compute_pairwise_lags(receptions: DataFrame) -> DataFrame:
    """Compute the median lag (``a`` minus ``b``) and ``transmissions`` count per receiver pair."""
    differences = (
        receptions.where(F.size("receptions") > 1)
        .withColumn("one", F.explode("receptions"))
        .withColumn("other", F.explode("receptions"))
        .where("one.sid < other.sid")
        .selectExpr(
            "one.sid AS a", "other.sid AS b", "(one.logged - other.logged) / 1000 AS ms"
        )
    )
    counts = differences.groupBy("a", "b").agg(F.count("*").alias("transmissions"))
    medians = exact_medians(differences, ["a", "b"], "ms").withColumnRenamed(
        "median", "lag_ms"
    )
    return medians.join(counts, ["a", "b"])


def _solve_group_offsets(lags: pd.DataFrame) -> pd.DataFrame:
    sids, endpoints = np.unique(lags[["a", "b"]].to_numpy(), return_inverse=True)
    offsets = fit_differences(
        *endpoints.T, lags.lag_ms.to_numpy(), lags.transmissions.to_numpy()
    )
    return pd.DataFrame(
        {
            "sid": sids,
            "group_sid": sids[0],
            "partners": np.bincount(endpoints.ravel()),
            "offset_ms": offsets - np.median(offsets),
        }
    )


def fit_differences(
    a: np.ndarray, b: np.ndarray, lag: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Find ``x`` minimising ``sum(weight * (x[a] - x[b] - lag) ** 2)`` on a connected graph.

    Uses preconditioned conjugate gradients with the first node fixed at zero. Weights are at least
    1, so each error is bounded by the node count times the sum of the absolute residuals.
    """
    num_nodes = max(a.max(), b.max()) + 1

    def weighted_divergence(edge_values: np.ndarray) -> np.ndarray:
        divergence = np.bincount(a, weight * edge_values, num_nodes) - np.bincount(
            b, weight * edge_values, num_nodes
        )
        divergence[0] = 0
        return divergence

    degree = np.bincount(a, weight, num_nodes) + np.bincount(b, weight, num_nodes)
    x = np.zeros(num_nodes)
    residual = weighted_divergence(lag)
    direction, rho = np.zeros(num_nodes), 1.0
    while np.abs(residual).sum() * num_nodes > _TOLERANCE_MS:
        rho, previous_rho = residual @ (residual / degree), rho
        direction = residual / degree + direction * (rho / previous_rho)
        laplacian_product = weighted_divergence(direction[a] - direction[b])
        step_size = rho / (direction @ laplacian_product)
        x = x + step_size * direction
        residual = residual - step_size * laplacian_product
    return x
