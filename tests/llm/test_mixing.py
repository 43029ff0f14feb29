"""Data mixing tests: hand-computed hierarchical token budgets and prefix sampling."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytrace.llm import queries, skew
from skytrace.llm.mixing import (
    MixLevel,
    MixConfig,
    epoch_sort_key,
    allocate_leaf_budgets,
    sample_mixture,
    word_count,
)
from tests.llm.samples import documents, with_clashing_columns

MIXTURE_LEVELS = (
    MixLevel("domain", "domain", {"web": 3, "books": 1, "spam": 0}),
    MixLevel("lang", "lang", {"en": 2}),
    MixLevel("source", "source"),
)
AVAILABLE_TOKENS = {
    "web/en/a": 1000,
    "web/en/b": 50,
    "web/de/c": 1000,
    "books/en/d": 60,
    "books/de/e": 200,
    "books/de/empty": 0,
    "spam/en/f": 1000,
}


@pytest.mark.parametrize(
    "total, max_epochs, expected",
    [
        pytest.param(200, 1, [50, 50, 50, 33, 17], id="no shortage"),
        pytest.param(
            800, 1, [350, 50, 200, 60, 140], id="siblings make up for shortages"
        ),
        pytest.param(
            1400, 1, [710, 50, 380, 60, 200], id="an exhausted domain passes it on"
        ),
        pytest.param(1400, 2, [600, 100, 350, 120, 230], id="epochs add supply"),
        pytest.param(9999, 1, [1000, 50, 1000, 60, 200], id="everything is short"),
    ],
)
def test_allocates_leaf_budgets(spark, total, max_epochs, expected):
    leaves = [
        (path.split("/"), n_tokens) for path, n_tokens in AVAILABLE_TOKENS.items()
    ]
    supply_df = spark.createDataFrame(leaves, "leaf array<string>, supply long")
    budgets = allocate_leaf_budgets(
        supply_df, MixConfig(MIXTURE_LEVELS, total, max_epochs=max_epochs)
    ).collect()
    assert {row.leaf[-1]: row.budget for row in budgets} == dict(zip("abcde", expected))


def test_samples_full_epochs_then_prefix_closest_to_remaining_budget(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "id % 17 + 1 AS size", "'one' AS source"
    )
    budget = 2 * sum(n % 17 + 1 for n in range(300)) + 1000
    config = MixConfig(MIXTURE_LEVELS[-1:], total_tokens=budget, max_epochs=3, seed=11)
    sampled = (
        sample_mixture(docs_df.repartition(5), config, F.col("size"))
        .select("epoch", "doc_id")
        .collect()
    )

    shuffled = docs_df.orderBy(epoch_sort_key("doc_id", F.lit(2), seed=11)).collect()
    prefix_sums = list(itertools.accumulate(row.size for row in shuffled))
    prefix_length = 1 + min(range(300), key=lambda i: (abs(prefix_sums[i] - 1000), -i))
    full_epochs = itertools.product((0, 1), range(300))
    assert sorted(sampled) == sorted(
        [*full_epochs, *((2, row.doc_id) for row in shuffled[:prefix_length])]
    )
    assert (
        shuffled
        != docs_df.orderBy(epoch_sort_key("doc_id", F.lit(1), seed=11)).collect()
    )


def test_salted_join_gives_same_mixture_as_broadcast_join(spark, monkeypatch):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id % 20) AS source"
    )
    config = MixConfig(MIXTURE_LEVELS[-1:], share=0.9, max_epochs=2)
    expected = sorted(sample_mixture(docs_df, config, F.lit(5)).collect())
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SALTS", 4)
    assert sorted(sample_mixture(docs_df, config, F.lit(5)).collect()) == expected


def test_training_mix_matches_target_weights(spark, medium_dir):
    mix_pdf = queries.training_mix(spark, medium_dir).toPandas()
    shares = {
        col: mix_pdf.groupby(col).n_tokens.sum() / mix_pdf.n_tokens.sum()
        for col in ("domain", "lang")
    }
    assert dict(shares["domain"]) == pytest.approx(
        dict(web=0.5, news=0.2, books=0.3), abs=0.02
    )
    assert dict(shares["lang"]) == pytest.approx(
        dict(en=0.55, de=0.15, fr=0.15, es=0.15), abs=0.02
    )
    assert mix_pdf.epoch.max() > 0 and not mix_pdf.duplicated(["doc_id", "epoch"]).any()


def test_sampling_handles_edge_case_rows(spark):
    eligible_rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c " * 50_000, "en", None),
    ]
    eligible_rows += [(2, None, None, None), (3, "", "en", None)]
    docs_df = with_clashing_columns(
        documents(spark, [*eligible_rows, (4, None, "de", "silent")])
    )
    mix_df = sample_mixture(
        docs_df,
        MixConfig(MIXTURE_LEVELS[1:], share=5, max_epochs=2),
        word_count("text"),
        epoch=None,
    )
    assert mix_df.columns == docs_df.columns
    assert Counter(row[:4] for row in mix_df.collect()) == Counter(eligible_rows * 2)
