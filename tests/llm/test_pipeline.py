"""Pipeline tests on a synthetic corpus, plus checks shared by all built-in queries."""

import re
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from skytrace.llm import queries
from skytrace.llm.corpus import read_corpus_table
from skytrace.scratch import materialize
from tests.llm.samples import (
    documents,
    random_prose,
    with_clashing_columns,
    write_corpus,
)

QUERIES = [
    queries.near_duplicates,
    queries.nearest_embeddings,
    queries.shard_manifest,
    queries.quality_scores,
    queries.page_texts,
    queries.training_mix,
    queries.license_findings,
    queries.document_languages,
    queries.archived_pages,
    queries.contamination_report,
    corpus_pipeline.run,
]
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (1, None, "en", "src0"),
    (2, "", "en", "src0"),
    (3, "the same row", None, "src12"),
    (3, "the same row", None, "src12"),
    (3, "another text under that ID", "de", None),
    (None, "long " * 200_000 + "leak", "fr", "src17"),
]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = Random(10)
    clean = {n: random_prose(rng, 10 + n % 20) for n in range(200)} | {
        200: random_prose(rng, 3000)
    }
    benchmark_text = random_prose(rng, 3)
    # Synthetic low-quality documents, duplicates and a leaked benchmark question.
    low_quality = {
        n: random_prose(rng).replace(" ", "$$$ ") for n in range(300, 360)
    } | {360: None, 361: ""}
    duplicates = {
        400: clean[5],
        401: clean[6].replace(" ", "  "),
        402: f"{clean[200]} Extra.",
    }
    contaminated = {500: f"{random_prose(rng)} {benchmark_text} {random_prose(rng)}"}
    rows = [
        (n, text, ["en", "de", None][n % 3], ["src0", "src12", "src17", None][n % 4])
        for n, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [(n, int(n in clean)) for n in (clean | low_quality) if n % 2 == 0]
    rows += rows[:3]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        ids_by_stage
    )
    assert filtered_ids == sorted([0, 1, 2, *clean, *duplicates, *contaminated])
    assert deduplicated_ids == [*clean, *contaminated]
    assert decontaminated_ids == [*clean]
    assert (
        set(mixed_ids) < set(clean)
        and len(set(mixed_ids)) == len(mixed_ids) > len(clean) / 2
    )
    assert sharded_ids == mixed_ids and docs_df.columns == [*columns, "shard", "slot"]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.filter_quality, [0, 1, 2]),
        (corpus_pipeline.drop_near_duplicates, [0, 2, 4]),
        (corpus_pipeline.decontaminate, [6]),
        (corpus_pipeline.shard, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stage_handles_edge_case_rows_without_upstream_stages(
    spark, tmp_path, stage, dropped
):
    data_dir = write_corpus(
        tmp_path, labels=[(None, None)], benchmark=[(None, None), (1, "leak")]
    )
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    actual = Counter(row[:4] for row in stage(spark, docs_df, data_dir).collect())
    assert actual == Counter(
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped
    )


def test_mixing_samples_edge_case_rows_at_most_once_and_duplicates_together(
    spark, tmp_path
):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    mix_df = corpus_pipeline.mix_sources(spark, docs_df, write_corpus(tmp_path))
    assert Counter(row[:4] for row in mix_df.collect()) == Counter(EDGE_CASE_ROWS[3:])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_an_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, absent",
    [
        (queries.shard_manifest, "Python|Arrow|Pandas|SinglePartition"),
        (queries.license_findings, "Python|Arrow|Pandas|Exchange|from_json"),
        (queries.page_texts, "Exchange"),
        (queries.document_languages, "Exchange"),
        (queries.contamination_report, "Exchange"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_physical_plans_avoid_expensive_operators(
    spark, small_dir, capsys, query, absent
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search(absent, plan)
    assert plan.count("EvalPython") <= 1 and plan.count("regexp_extract_all") <= 1
