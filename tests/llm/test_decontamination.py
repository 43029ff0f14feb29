"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

import hashlib
import time
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytrace.llm import queries, words
from skytrace.llm.decontamination import (
    BenchmarkIndex,
    WinnowingOptions,
    benchmark_overlap,
    drop_contaminated,
    hash_words,
    winnow,
)
from skytrace.llm.query_sql import CONTAMINATION_REPORT_SQL
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    documents,
    run_sql,
    table,
    with_clashing_columns,
    write_corpus,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=20)
parametrize_join_strategies = pytest.mark.parametrize(
    "options",
    [WinnowingOptions(), WinnowingOptions(broadcast_bytes=0)],
    ids=["in the scan", "by shuffle"],
)
BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(WORDS, WORDS.filter(len), WORDS, st.integers(1, 8))
def test_shared_window_yields_shared_fingerprint(prefix, shared, suffix, gram_size):
    fingerprints, positions = winnow(hash_words(shared), len(shared), gram_size)
    in_context = winnow(hash_words(prefix + shared + suffix), len(shared), gram_size)
    assert (fingerprints[0], positions[0] + len(prefix)) in set(zip(*in_context))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(WORDS, max_size=4),
    WORDS,
    st.integers(1, 6),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_spans_match_brute_force_for_any_chunk_size(
    items, text, window_size, gram_size, chunk_bytes
):
    matched_positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(window_size, len(item))
        windows = [
            item[pos : pos + size] for pos in range(len(item) - size + 1) if item
        ]
        for pos in range(len(text)):
            if text[pos : pos + size] in windows:
                matched_positions.update(range(pos, pos + size))
                item_ids.add(str(item_id))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "PIECE_BYTES", chunk_bytes)
        benchmark = [
            (str(item_id), b" ".join(item)) for item_id, item in enumerate(items)
        ]
        overlap = BenchmarkIndex(
            benchmark, WinnowingOptions(window_size, gram_size)
        ).overlap(b" ".join(text))
    assert [pos for span in overlap["spans"] for pos in range(*span)] == sorted(
        matched_positions
    )
    assert (overlap["n_words"], set(overlap["item_ids"])) == (len(text), item_ids)


@pytest.mark.parametrize(
    "items, text, spans",
    [
        pytest.param(
            ["0 " * 5000], "0 " * 50_000, [(0, 50_000)], id="one repeated word"
        ),
        pytest.param(
            [
                f"{n} which of the following is the most likely cause {n}"
                for n in range(3000)
            ],
            "so which of the following is the most likely cause " * 3000,
            [],
            id="a stock phrase",
        ),
        pytest.param(
            [" ".join(map(str, range(50_000)))],
            " ".join(str(n) if n % 25 else "x" for n in range(50_000)),
            [(start, start + 24) for start in range(1, 50_000, 25)],
            id="a long item in pieces",
        ),
    ],
)
def test_overlap_avoids_quadratic_runtime(items, text, spans):
    index = BenchmarkIndex(
        [(str(n), item.encode()) for n, item in enumerate(items)], WinnowingOptions()
    )
    start = time.process_time()
    assert index.overlap(text.encode())["spans"] == spans
    assert time.process_time() - start < 3


def test_contamination_report_matches_sql(spark, medium_dir):
    expected = run_sql(medium_dir, CONTAMINATION_REPORT_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.contamination_report(spark, medium_dir), expected)


def test_join_strategies_match_sql_on_repetitive_texts_and_short_items(spark, tmp_path):
    rng = Random(9)
    texts = [" ".join(rng.choices("abc", [6, 2, 1], k=n % 70)) for n in range(140)]
    items = [" ".join(rng.choices("abc", [3, 2, 1], k=n)) for n in range(4, 30)] + [
        "a " * 15
    ]
    docs = list(enumerate(texts))
    benchmark = list(enumerate(items))
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=benchmark)
    report_df = queries.contamination_report(spark, data_dir)
    assert_same_rows(report_df, run_sql(data_dir, CONTAMINATION_REPORT_SQL))

    input_dfs = documents(spark, docs), table(spark, "benchmark", benchmark)
    shuffle_join_df = benchmark_overlap(
        *input_dfs, WinnowingOptions(gram_words=3, broadcast_bytes=0)
    )
    assert_same_rows(shuffle_join_df, benchmark_overlap(*input_dfs))


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    items = [(9, BENCHMARK_ITEM), (10, "Two, three")]
    data_dir = write_corpus(tmp_path, documents=[(1, BENCHMARK_ITEM)], benchmark=items)
    report = queries.contamination_report(spark, data_dir).collect()
    assert report == [(1, 12, 12, 2, hashlib.sha256(b"10,9").hexdigest(), True)]


@parametrize_join_strategies
def test_decontamination_handles_edge_case_rows(spark, options):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, "?"),
        (None, "nameless item"),
        (4, "Été chaud"),
    ]
    nine_words, ten_words = (
        " ".join(BENCHMARK_ITEM.split()[1 : n + 1]) for n in (9, 10)
    )
    expected = {
        (1, None): (0, 0, ()),
        (2, ""): (0, 0, ()),
        (3, nine_words): (9, 0, ()),
        (3, ten_words.upper().replace(" ", "-\n")): (10, 10, ("1",)),
        (None, "x " * 200_000 + BENCHMARK_ITEM): (200_012, 12, ("1",)),
        (4, "a nameless item"): (3, 2, ()),
        (5, "été chaud"): (2, 0, ()),
    }
    docs_df = with_clashing_columns(documents(spark, list(expected) * 2))
    benchmark_df = with_clashing_columns(table(spark, "benchmark", items))

    overlaps = benchmark_overlap(docs_df, benchmark_df, options).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in overlaps) == Counter(
        [(doc_id, *counts) for (doc_id, _), counts in expected.items()] * 2
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, options)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [doc for doc, (_, num_matched, _) in expected.items() if not num_matched] * 2
    )
