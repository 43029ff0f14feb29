"""Predict time to touchdown, training on approaches with an observed landing."""

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.times import seconds_between
from skytrace.models.features import (
    SEED,
    clamp,
    feature_vector,
    is_held_out,
    repartition_deterministically,
)
from skytrace.operators.stored import SESSION_KEY, build_event_timeline, session_rows
from skytrace.operators.timeline import following, greatest_so_far, latest, previous
from skytrace.scratch import materialize

HORIZON_S = 600.0

_FEATURES = (
    "alt",
    "gs",
    "sink",
    "mean_sink",
    "glide_s",
    "mean_glide_s",
    "descended_ft",
)
_MISSING_VALUE = -1e6


def approach_observations(
    flat_df: DataFrame, horizon_s: float = HORIZON_S
) -> DataFrame:
    """Return airborne altitude reports at most ``horizon_s`` before a landing in their session.

    The label ``actual_s`` is the time to that landing. No other column uses future data.
    """
    timeline = build_event_timeline(
        session_rows(flat_df),
        F.bool_or(F.col("gnd") != 0).alias("grounded"),
        F.min(F.when(F.col("gnd") == 0, F.col("alt"))).cast("double").alias("alt"),
        F.max("gs").alias("gs"),
    )
    alt_reading = F.when(F.isnotnull("alt"), F.struct("alt", "event_time"))
    annotated = timeline.annotate(
        touchdown=following(F.when(F.col("grounded"), F.col("event_time"))),
        gs=latest(F.col("gs")),
        before=previous(alt_reading),
        peak=greatest_so_far(alt_reading),
    )

    def sink_rate_since(reading_col: str) -> Column:
        elapsed = seconds_between(f"{reading_col}.event_time", "event_time")
        return F.try_divide(F.col(f"{reading_col}.alt") - F.col("alt"), elapsed)

    observations = annotated.rows.filter(
        F.isnotnull("alt") & ~F.col("grounded")
    ).select(
        *SESSION_KEY,
        "event_time",
        seconds_between("event_time", "touchdown").alias("actual_s"),
        "alt",
        "gs",
        sink_rate_since("before").alias("sink"),
        sink_rate_since("peak").alias("mean_sink"),
        (F.col("peak.alt") - F.col("alt")).alias("descended_ft"),
    )
    return observations.filter(F.col("actual_s") <= horizon_s).withColumns(
        {
            "glide_s": F.try_divide("alt", "sink"),
            "mean_glide_s": F.try_divide("alt", "mean_sink"),
        }
    )


def _with_features(observations: DataFrame) -> DataFrame:
    values = [F.coalesce(name, F.lit(_MISSING_VALUE)) for name in _FEATURES]
    return observations.withColumn("features", feature_vector(values))


@dataclass(frozen=True)
class LandingModel:
    """Random forest regressor trained on :func:`approach_observations`.

    Predicts half the horizon if there was no training data.
    """

    forest: RandomForestRegressionModel | None
    horizon_s: float = HORIZON_S

    @classmethod
    def fit(
        cls, observations: DataFrame, horizon_s: float = HORIZON_S
    ) -> "LandingModel":
        if observations.isEmpty():
            return cls(None, horizon_s)
        regressor = RandomForestRegressor(
            labelCol="actual_s",
            numTrees=20,
            maxDepth=6,
            minInstancesPerNode=5,
            seed=SEED,
        )
        train_df = repartition_deterministically(
            _with_features(observations), *SESSION_KEY, "event_time"
        )
        return cls(regressor.fit(train_df), horizon_s)

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add ``predicted_s``, the predicted time to touchdown."""
        if self.forest is None:
            return observations.withColumn("predicted_s", F.lit(self.horizon_s / 2))
        predicted_s = clamp(F.col("prediction"), 0.0, self.horizon_s)
        predictions = self.forest.transform(_with_features(observations))
        return predictions.select(
            *observations.columns, predicted_s.alias("predicted_s")
        )


def predict_held_out(flat_df: DataFrame, horizon_s: float = HORIZON_S) -> DataFrame:
    """Return actual and predicted time to touchdown for the holdout set, training on the rest."""
    observations = materialize(approach_observations(flat_df, horizon_s))
    model = LandingModel.fit(observations.filter(~is_held_out()), horizon_s)
    predictions = model.predict(observations.filter(is_held_out()))
    return predictions.select(*SESSION_KEY, "event_time", "actual_s", "predicted_s")
