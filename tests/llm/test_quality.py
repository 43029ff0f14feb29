"""Tests for the co-trained quality classifier. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from skytrace.llm import quality
from skytrace.llm.corpus import read_corpus_table
from skytrace.llm.logistic import fit_calibration, fit_logistic
from tests.llm.samples import documents, random_prose, table, with_clashing_columns


def random_low_quality_text(rng: Random) -> str:
    return random_prose(rng).upper().replace(" ", "!!! ")


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=20_000) < features @ [2, -1] + 0.5
    model = fit_logistic(features, labels.astype(float), penalty=0.01)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_calibration_is_not_overconfident_on_separable_data():
    scores = np.repeat([[-9.0], [9.0]], 8, axis=0)
    labels = np.repeat([0.0, 1.0], 8)
    calibration = fit_calibration(scores, labels)
    assert calibration.log_odds(scores[-1]) == pytest.approx(np.log(9), abs=0.01)


def test_held_out_documents_are_classified_and_calibrated(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = quality.score_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    is_positive = held_out.quality == 1
    assert (
        held_out.keep[is_positive].mean() >= 0.99
        and held_out.keep[~is_positive].mean() <= 0.1
    )
    assert held_out.quality_score.mean() == pytest.approx(is_positive.mean(), abs=0.03)
    assert (
        held_out.metadata_score[is_positive].mean()
        > held_out.metadata_score[~is_positive].mean() + 0.2
    )


def test_views_exchange_pseudo_labels_and_filter_preserves_columns(spark):
    rng = Random(6)
    rows = [(n, random_prose(rng), "en", "library") for n in range(300)]
    rows += [
        (n, random_low_quality_text(rng), "en", "spam farm") for n in range(300, 600)
    ]
    rows += [
        (600, None),
        (601, " \n"),
        (None, random_prose(rng, 3000), "en", "library"),
        rows[0],
    ]
    labels_df = table(spark, "labels", [(n, int(n < 300)) for n in range(0, 600, 5)])
    docs_df = with_clashing_columns(documents(spark, rows))

    options = quality.CoTrainingOptions(max_labelled=100, rounds=2, pseudo_labels=40)
    model = quality.train_quality_model(docs_df, labels_df, options)
    assert model.taught == [80, 80]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(300), 0, None]
    )


def test_detects_prose_like_spam_by_vocabulary(spark):
    rng = Random(12)
    # Synthetic spam vocabulary and benign words of the same lengths.
    spam_words = ["casino", "pills", "jackpot"]
    benign_words = ["garden", "river", "kitchen"]

    def make_text(keywords: list[str]) -> str:
        return " ".join(
            f"{random_prose(rng, 1)[:-1]} {rng.choice(keywords)} too." for _ in range(8)
        )

    docs_df = documents(
        spark,
        [(n, make_text(benign_words if n % 3 else spam_words)) for n in range(600)],
    )
    labels_df = table(spark, "labels", [(n, int(n % 3 > 0)) for n in range(300)])
    model = quality.train_quality_model(
        docs_df, labels_df, quality.CoTrainingOptions(rounds=1)
    )
    assert (
        model.spam_words >= {word.encode() for word in spam_words}
        and len(model.spam_words) < 10
    )
    retained_ids = {
        row.doc_id for row in quality.drop_low_quality(docs_df, model).collect()
    }
    assert retained_ids == {n for n in range(600) if n % 3}


def test_classifies_by_metadata_when_content_is_uninformative(spark):
    rng = Random(11)
    docs_df = documents(
        spark, [(n, random_prose(rng), None, f"site {n % 40}") for n in range(800)]
    )
    labels_df = table(spark, "labels", [(n, n % 2) for n in range(400)])
    scored_df = quality.score_quality(
        docs_df, labels_df, quality.CoTrainingOptions(rounds=1)
    )
    assert all(row.keep == row.doc_id % 2 for row in scored_df.collect())


def test_single_class_training_rejects_only_texts_without_words(spark):
    docs_df = documents(
        spark, [(1, "fine"), (2, "ODD!!!"), (3, None), (4, ""), (5, "x"), (None, "y")]
    )
    labels_df = table(
        spark, "labels", [(1, 1), (2, 0), (2, 1), (3, 0), (5, None), (None, 0), (9, 0)]
    )
    scored_df = quality.score_quality(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df)
    )
    assert {
        row.doc_id: (row.quality_score, row.keep) for row in scored_df.collect()
    } == {
        **dict.fromkeys([1, 2, 5, None], (0.5, True)),
        **dict.fromkeys([3, 4], (0.0, False)),
    }
