"""A document quality classifier learned by co-training.

One classifier uses only a document's content and another only its page metadata (Blum and
Mitchell, "Combining labeled and unlabeled data with co-training", 1998). In every round, each
scores all unlabelled documents and passes its most confident predictions to the other as
pseudo-labels. Both are calibrated on held-out true labels, and a final regression on those labels
combines them, so an uninformative view gets a low weight.

Feature extraction, candidate selection and scoring run in Spark over all documents. Only the
training examples are collected to the driver, and ``CoTrainingOptions`` bounds their number.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skytrace.llm.columns import unique_column_names
from skytrace.llm.logistic import Linear, fit_calibration, fit_logistic
from skytrace.llm.quality_views import VIEW_NAMES, View, views
from skytrace.llm.skew import broadcast_if_small
from skytrace.llm.spam_words import learn_spam_words
from skytrace.operators.rows import with_columns_no_pushdown
from skytrace.scratch import materialize

_L2_PENALTY = 1.0
_OVERSAMPLING_SIGMAS = 8
# Prevents a feature that is nearly constant in the training set from getting a very large weight.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class CoTrainingOptions:
    """Hyperparameters for co-training.

    The classifiers are fitted on at most ``max_labelled`` labelled documents, sampled by hash.
    The content view first learns at most ``max_spam_words`` from a sample with the same limit.
    In each of the ``rounds``, a view adds at most ``pseudo_labels`` for the other, matching the
    class distribution of the labels and requiring a calibrated probability of at least
    ``confidence``. A document is kept if its combined probability is at least ``threshold``.
    """

    max_labelled: int = 10_000
    max_spam_words: int = 5000
    rounds: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.95
    folds: int = 4
    threshold: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier for each view, and the regression that combines them.

    ``taught`` counts the pseudo-labels that each view received. A model without classifiers
    predicts a probability of 0.5 for every non-blank text.
    """

    classifiers: Mapping[View, Linear] = field(default_factory=dict)
    combination: Linear = Linear(np.zeros(len(VIEW_NAMES)), 0.0)
    taught: Sequence[int] = (0,) * len(VIEW_NAMES)
    spam_words: frozenset[bytes] = frozenset()

    def scores(self, features: Column) -> dict[str, Column]:
        """Return per-view and combined probabilities of good quality; 0 for text with no words."""
        logits = [
            view.log_odds(model, features) for view, model in self.classifiers.items()
        ]
        logits = logits or [F.lit(0.0)] * len(VIEW_NAMES)
        weights = self.combination.weights.tolist()
        combined_logit = sum(
            (logit * weight for logit, weight in zip(logits, weights)),
            self.combination.bias,
        )
        return {
            f"{name}_score": F.when(
                _has_words(features), 1 / (1 + F.exp(-logit))
            ).otherwise(0.0)
            for name, logit in zip([*VIEW_NAMES, "quality"], [*logits, combined_logit])
        }


def score_quality(
    docs: DataFrame, labels: DataFrame, options: CoTrainingOptions = CoTrainingOptions()
) -> DataFrame:
    """Train a model and return ``doc_id``, its scores and ``keep`` for each row of ``docs``.

    ``docs`` has ``text``, ``source`` and ``lang``; ``labels`` has ``doc_id`` and a ``quality`` of 0
    or 1. Invalid, null and conflicting labels are ignored. Without examples of both classes, no
    classifier is fitted and scores default to 0.5. Null or blank text always scores 0. A null
    source or language is treated as its own category, duplicate rows are preserved, and other
    columns are ignored.
    """
    model, features_df = _train(docs, labels, options)
    scores = model.scores(F.col("views"))
    scored_df = features_df.select(
        "doc_id", *(score.alias(name) for name, score in scores.items())
    )
    return scored_df.withColumn("keep", F.col("quality_score") >= options.threshold)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, options: CoTrainingOptions = CoTrainingOptions()
) -> QualityModel:
    """Train the same model as ``score_quality`` and return it for use on any documents."""
    model, _ = _train(docs, labels, options)
    return model


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving all columns. No text is shuffled."""
    (views_col,) = unique_column_names(docs, "views")
    features_df = with_columns_no_pushdown(docs, **{views_col: views(model.spam_words)})
    return features_df.filter(
        model.scores(F.col(views_col))["quality_score"] >= threshold
    ).drop(views_col)


def _has_words(features: Column) -> Column:
    return features["content"]["measures"].isNotNull()


def _train(
    docs: DataFrame, labels: DataFrame, options: CoTrainingOptions
) -> tuple[QualityModel, DataFrame]:
    """Co-train a model and return it with the materialized ``views`` features of every document."""
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1))
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg("quality").alias("label")
    )
    consistent_labels_df = materialize(mean_labels_df.filter(F.col("label").isin(0, 1)))
    sample_df = F.broadcast(_sample_labelled(consistent_labels_df, ["doc_id"], options))
    examples_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    spam_words = learn_spam_words(examples_df, options.max_spam_words)

    text_hash = F.xxhash64("text").alias("text_hash")
    views_df = docs.select("doc_id", text_hash, views(spam_words).alias("views"))
    features_df = materialize(
        views_df.join(broadcast_if_small(consistent_labels_df), "doc_id", "left")
    )
    return replace(_co_train(features_df, options), spam_words=spam_words), features_df


def _co_train(features_df: DataFrame, options: CoTrainingOptions) -> QualityModel:
    non_empty_df = features_df.filter(_has_words(F.col("views")))
    sample_df = _sample_labelled(
        non_empty_df.dropna(subset="label"), ["doc_id", "text_hash"], options
    )
    labelled = _deduplicate_texts(sample_df.collect())
    labels = np.array([row.label for row in labelled])
    if len(set(labels)) < 2:
        return QualityModel()

    unlabelled_df = non_empty_df.filter(F.col("label").isNull())
    view_pair = [View.of(name, [row.views for row in labelled]) for name in VIEW_NAMES]
    pseudo_labelled = {view: [] for view in view_pair}
    fits = {view: _fit_view(view, labelled, [], options.folds) for view in view_pair}
    # Pseudo-labels must not outnumber the true labels in a small training set.
    quota = min(options.pseudo_labels, len(labelled) // max(options.rounds, 1))
    for _ in range(options.rounds):
        for teacher, student in zip(view_pair, reversed(view_pair)):
            candidates_df = unlabelled_df.filter(
                ~_has_text_hash_in(pseudo_labelled[student])
            )
            logit = teacher.log_odds(fits[teacher].classifier, F.col("views"))
            pseudo_labelled[student] += _select_most_confident(
                candidates_df, logit, quota, labels.mean(), options
            )
        fits = {
            view: _fit_view(view, labelled, pseudo_labelled[view], options.folds)
            for view in view_pair
        }

    held_out_logits = np.column_stack([fits[view].held_out_odds for view in view_pair])
    return QualityModel(
        {view: fits[view].classifier for view in view_pair},
        _fit_view_combiner(held_out_logits, labels),
        [len(pseudo_labelled[view]) for view in view_pair],
    )


def _sample_labelled(
    labelled_df: DataFrame, key_cols: list[str], options: CoTrainingOptions
) -> DataFrame:
    """Sample up to ``max_labelled`` rows with the lowest seeded hashes of ``key_cols``.

    Rows well above the expected cutoff are filtered out within their tasks, before the sort.
    """
    uniform_hash = F.xxhash64(F.lit(options.seed), *key_cols) / 2.0**64 + 0.5
    oversample_size = options.max_labelled + _OVERSAMPLING_SIGMAS * math.sqrt(
        options.max_labelled
    )
    candidates_df = labelled_df.filter(
        uniform_hash * labelled_df.count() <= oversample_size
    )
    return candidates_df.orderBy(uniform_hash).limit(options.max_labelled)


def _deduplicate_texts(rows: list[Row]) -> list[Row]:
    """Deduplicate by text hash so that duplicates neither dominate a fit nor leak across folds."""
    return list({row.text_hash: row for row in rows}.values())


def _has_text_hash_in(rows: list[Row]) -> Column:
    hashes = ", ".join(f"{row.text_hash}L" for row in rows)
    return F.expr(f"text_hash IN ({hashes})") if rows else F.lit(False)


def _select_most_confident(
    candidates_df: DataFrame,
    logit: Column,
    quota: int,
    positive_rate: float,
    options: CoTrainingOptions,
) -> list[Row]:
    min_logit = math.log(options.confidence / (1 - options.confidence))
    n_positive = round(quota * positive_rate)
    per_class_dfs = (
        candidates_df.withColumns({"label": F.lit(label), "certainty": sign * logit})
        .filter(F.col("certainty") >= min_logit)
        .orderBy(F.desc("certainty"), "text_hash", "doc_id")
        .limit(count)
        for label, sign, count in ((1.0, 1, n_positive), (0.0, -1, quota - n_positive))
    )
    return _deduplicate_texts(reduce(DataFrame.union, per_class_dfs).collect())


@dataclass(frozen=True)
class _ViewFit:
    classifier: Linear
    held_out_odds: np.ndarray


def _fit_view(
    view: View, labelled: list[Row], pseudo_labelled: list[Row], n_folds: int
) -> _ViewFit:
    """Fit on all examples and calibrate on cross-validated scores of the labelled ones."""
    features = view.features([row.views for row in labelled + pseudo_labelled])
    targets = np.array([row.label for row in labelled + pseudo_labelled])
    labels = targets[: len(labelled)]
    stddev = np.maximum(features[: len(labelled)].std(axis=0), _MIN_STDDEV)
    stddev[: len(view.categories)] = 1
    penalty = _L2_PENALTY * stddev**2

    fold_ids = np.full(len(targets), -1)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % n_folds
    scores = np.zeros((len(labels), 1))
    for fold in range(n_folds):
        is_held_out = fold_ids == fold
        model = fit_logistic(features[~is_held_out], targets[~is_held_out], penalty)
        scores[np.flatnonzero(is_held_out), 0] = model.log_odds(features[is_held_out])
    calibrator = fit_calibration(scores, labels)
    if calibrator.weights[0] < 0:
        calibrator = fit_calibration(np.zeros_like(scores), labels)
    classifier = fit_logistic(features, targets, penalty).then(calibrator)
    return _ViewFit(classifier, calibrator.log_odds(scores))


def _fit_view_combiner(logits: np.ndarray, labels: np.ndarray) -> Linear:
    """Fit a regression on the views' logits, refitting without any negatively weighted view."""
    combiner = fit_calibration(logits, labels)
    is_non_negative = combiner.weights >= 0
    return (
        combiner
        if is_non_negative.all()
        else fit_calibration(logits * is_non_negative, labels)
    )
