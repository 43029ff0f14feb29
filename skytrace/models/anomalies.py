"""Score sessions for anomalies against a baseline of local traffic.

The baseline is computed per grid cell from session count, altitude and speed. Each session is
excluded from its own baseline, and sparse cells are shrunk towards the surrounding area.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import position_to_cell
from skytrace.models.features import compute_waypoints
from skytrace.operators.stored import SESSION_KEY
from skytrace.scratch import materialize

CELLS_PER_DEGREE = 10
AREAS_PER_DEGREE = 0.5
# Weight of the area prior in a cell's baseline, as an equivalent number of sessions.
AREA_WEIGHT = 3
# Standard deviation floors, so small differences never score as anomalies in uniform traffic.
MIN_STDDEV = {"company": 0.5, "alt": 500.0, "gs": 15.0}

_MEASUREMENT_COLUMNS = ("alt", "gs")
_SCORE_FEATURES = {"route": "company", "altitude": "alt", "speed": "gs"}


def _moments(name: str, scope: str) -> list[Column]:
    """Return count, sum and sum-of-squares aggregates for leave-one-out statistics."""
    value = F.col(name)
    return [
        F.count(value).alias(f"{scope}_{name}_0"),
        F.zeroifnull(F.sum(value)).alias(f"{scope}_{name}_1"),
        F.zeroifnull(F.sum(value * value)).alias(f"{scope}_{name}_2"),
    ]


def _leave_one_out_z_score(name: str, by_cell: bool) -> Column:
    """Return a cell visit's z-score against the other visits, or null if there are none."""
    value = F.col(name)

    def leave_one_out_sum(scope: str, power: int) -> Column:
        return F.col(f"{scope}_{name}_{power}") - F.pow(value, power)

    def baseline_moment(power: int) -> Column:
        area_moment = F.try_divide(
            leave_one_out_sum("area", power), leave_one_out_sum("area", 0)
        )
        if not by_cell:
            return area_moment
        return (leave_one_out_sum("cell", power) + AREA_WEIGHT * area_moment) / (
            leave_one_out_sum("cell", 0) + AREA_WEIGHT
        )

    mean = baseline_moment(1)
    variance = F.greatest(
        baseline_moment(2) - mean * mean, F.lit(MIN_STDDEV[name] ** 2)
    )
    return (value - mean) / F.sqrt(variance)


def score_session_anomalies(flat_df: DataFrame) -> DataFrame:
    """Return anomaly scores, in standard deviations, and ``main_reason`` per session with a fix.

    ``route_score`` is high in rarely used cells; ``altitude_score`` and ``speed_score`` are high
    when the session deviates from local traffic. ``score`` combines the three and is below 3 for
    normal traffic. A feature with no baseline scores 0.
    """
    visits = materialize(
        compute_waypoints(flat_df, CELLS_PER_DEGREE)
        .withColumns(
            {"area": position_to_cell(AREAS_PER_DEGREE), "alt": F.col("lowest")}
        )
        .groupBy(*SESSION_KEY, "area", "cell")
        .agg(
            F.sum("weight").alias("minutes"),
            *(F.avg(name).alias(name) for name in _MEASUREMENT_COLUMNS),
        )
    )
    cell_aggs = [
        moment for name in _MEASUREMENT_COLUMNS for moment in _moments(name, "cell")
    ]
    area_aggs = [
        moment for name in _SCORE_FEATURES.values() for moment in _moments(name, "area")
    ]
    cell_stats = visits.groupBy("area", "cell").agg(
        F.log(F.count("*")).alias("company"), *cell_aggs
    )
    enriched_visits = visits.join(materialize(cell_stats), ["area", "cell"])
    area_stats = materialize(enriched_visits.groupBy("area").agg(*area_aggs))
    z_scores = enriched_visits.join(area_stats, "area").select(
        *SESSION_KEY,
        "minutes",
        F.least(_leave_one_out_z_score("company", by_cell=False), F.lit(0.0)).alias(
            "company"
        ),
        *(
            _leave_one_out_z_score(name, by_cell=True).alias(name)
            for name in _MEASUREMENT_COLUMNS
        ),
    )
    scores = z_scores.groupBy(*SESSION_KEY).agg(
        F.sum("minutes").alias("minutes"),
        *(
            F.expr(
                f"zeroifnull(sqrt(sum(minutes * pow({name}, 2))"
                f" / sum(minutes) FILTER (WHERE {name} IS NOT NULL))) AS {feature}_score"
            )
            for feature, name in _SCORE_FEATURES.items()
        ),
    )
    feature_scores = {feature: F.col(f"{feature}_score") for feature in _SCORE_FEATURES}
    top_feature = F.greatest(
        *(
            F.struct(score.alias("score"), F.lit(name).alias("name"))
            for name, score in feature_scores.items()
        )
    )
    return scores.withColumns(
        {
            "score": F.sqrt(sum(score * score for score in feature_scores.values())),
            "main_reason": F.when(top_feature["score"] > 0, top_feature["name"]),
        }
    )
