"""Predict wake category from flight features for aircraft missing from the registry."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.fields import icao24, is_non_empty, is_flag_set
from skytrace.functions.times import seconds_between
from skytrace.models.features import (
    SEED,
    feature_vector,
    is_held_out,
    repartition_deterministically,
)
from skytrace.operators.stored import SESSION_KEY, session_rows
from skytrace.scratch import materialize

CATEGORIES = ("L", "M", "H")
DEFAULT_CATEGORY = "M"

_FEATURES = (
    "top_speed",
    "mean_speed",
    "airborne_speed",
    "lowest",
    "highest",
    "mean_alt",
    "climb_rate",
    "height_rate",
    "ground_share",
    "duration_s",
)
_MISSING_VALUE = -1.0


def known_categories(registry: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Return ``known_wtc`` per ``icao24``, or null if its registry rows disagree on the category."""
    type_categories = aircraft_types.filter(F.col("wtc").isin(*CATEGORIES)).select(
        F.col("designator").alias("typecode"), "wtc"
    )
    matched = registry.filter(is_non_empty("typecode")).join(
        type_categories.distinct(), "typecode"
    )
    unique_category = F.when(F.min("wtc") == F.max("wtc"), F.min("wtc"))
    return matched.groupBy("icao24").agg(unique_category.alias("known_wtc"))


def extract_flight_features(flat: DataFrame) -> DataFrame:
    """Compute features per session with altitude and speed. No feature identifies the aircraft."""
    duration = seconds_between(F.min("event_time"), F.max("event_time"))
    features = (
        session_rows(flat)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("gs").alias("top_speed"),
            F.avg("gs").alias("mean_speed"),
            F.avg(F.when(~is_flag_set("gnd"), F.col("gs"))).alias("airborne_speed"),
            F.min("alt").alias("lowest"),
            F.max("alt").alias("highest"),
            F.avg("alt").alias("mean_alt"),
            F.max(F.abs(F.col("vr").cast("double"))).alias("climb_rate"),
            F.try_divide(F.max("alt").cast("double") - F.min("alt"), duration).alias(
                "height_rate"
            ),
            F.avg(is_flag_set("gnd").cast("int")).alias("ground_share"),
            duration.alias("duration_s"),
        )
    )
    return features.dropna(subset=["top_speed", "lowest"])


def _with_features(features: DataFrame) -> DataFrame:
    values = [F.coalesce(name, F.lit(_MISSING_VALUE)) for name in _FEATURES]
    return features.withColumn("features", feature_vector(values))


@dataclass(frozen=True)
class WakeClassifier:
    """Random forest trained on the output of :func:`extract_flight_features`.

    Falls back to ``DEFAULT_CATEGORY``, the most common category, if there is no training data.
    """

    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(cls, features: DataFrame) -> "WakeClassifier":
        """Train on the rows with a ``known_wtc``, using balanced class weights."""
        examples = features.filter(F.isnotnull("known_wtc"))
        class_counts = examples.agg(
            *(F.count_if(F.col("known_wtc") == c) for c in CATEGORIES)
        ).first()
        if not any(class_counts):
            return cls(None)
        label = (
            F.array_position(F.lit(list(CATEGORIES)), F.col("known_wtc")) - 1
        ).cast("int")
        weight = sum(class_counts) / F.get(F.lit(list(class_counts)), label)
        forest = RandomForestClassifier(
            numTrees=30,
            maxDepth=7,
            minInstancesPerNode=5,
            weightCol="weight",
            seed=SEED,
        )
        training = _with_features(examples).withColumns(
            {"label": label, "weight": weight}
        )
        return cls(forest.fit(repartition_deterministically(training, *SESSION_KEY)))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the ``predicted_wtc`` column."""
        if self.forest is None:
            return features.withColumn("predicted_wtc", F.lit(DEFAULT_CATEGORY))
        category = F.get(F.lit(list(CATEGORIES)), F.col("prediction").cast("int"))
        scored = self.forest.transform(_with_features(features))
        return scored.select(*features.columns, category.alias("predicted_wtc"))


def classify_held_out(
    flat: DataFrame, registry: DataFrame, aircraft_types: DataFrame
) -> DataFrame:
    """Return known and predicted categories for held-out sessions, training on the rest."""
    features = extract_flight_features(flat).select("*", icao24())
    labelled = materialize(
        features.join(known_categories(registry, aircraft_types), "icao24", "left")
    )
    classifier = WakeClassifier.fit(labelled.filter(~is_held_out()))
    predictions = classifier.predict(labelled.filter(is_held_out()))
    return predictions.select(*SESSION_KEY, "known_wtc", "predicted_wtc")
