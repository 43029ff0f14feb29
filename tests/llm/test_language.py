"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import zlib

import pytest

from skytrace.llm import queries
from skytrace.llm.language import (
    TrainingOptions,
    identify_languages,
    train_dictionaries,
)
from tests.llm.samples import documents, read_rows, with_clashing_columns, write_corpus

# Synthetic sentences written for these tests.
ENGLISH = (
    "the weather was fine and the children were playing in the garden behind the house"
)
GREEK = "ο καιρός ήταν καλός και τα παιδιά έπαιζαν στον κήπο πίσω από το σπίτι"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_identifies_held_out_documents_with_masked_labels(spark, medium_dir, tmp_path):
    docs = read_rows(medium_dir, "documents")
    true_labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    masked_labels = {
        doc_id: "xx" if is_held_out(doc_id) else lang
        for doc_id, lang in true_labels.items()
    }
    masked_docs = [
        (doc["doc_id"], doc["text"], masked_labels[doc["doc_id"]]) for doc in docs
    ]
    rows = queries.document_languages(
        spark, write_corpus(tmp_path, documents=masked_docs)
    ).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: is_held_out(n) for n in true_labels
    }
    assert all(
        0 <= row.score <= 1 and row.lang_pred in true_labels.values() for row in rows
    )

    held_out = [row for row in rows if row.held_out]
    misclassified = [
        row for row in held_out if row.lang_pred != true_labels[row.doc_id]
    ]
    assert len(misclassified) <= 0.01 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_language_identification_handles_edge_case_rows(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (2, GREEK, "el"),
        (None, "x", "tiny"),
    ]
    training_rows += [
        (6, "a garden", "en"),
        (3, ENGLISH, None),
        (4, None, "fr"),
        (5, "123", "de"),
    ]
    dictionaries = train_dictionaries(
        with_clashing_columns(documents(spark, training_rows))
    )
    assert list(dictionaries) == ["en", "el", "tiny"]

    texts = [
        None,
        "",
        "12 + 3 … ²",
        "THE GARDEN!!",
        "τα παιδιά",
        ENGLISH + f" {GREEK}" * 5000,
    ]
    docs_df = with_clashing_columns(documents(spark, list(enumerate(texts))))
    predictions = sorted(identify_languages(docs_df, dictionaries).collect())
    assert [row.language for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "el",
        "el",
    ]
    assert {row.best_language for row in identify_languages(docs_df, {}).collect()} == {
        "und"
    }


def test_tie_selects_first_language_and_is_rejected(spark):
    docs_df = documents(spark, [(1, ENGLISH)])
    dictionary = ENGLISH.encode()
    assert identify_languages(docs_df, {"b": dictionary, "a": dictionary}).first() == (
        1,
        "b",
        0.0,
        "und",
    )
    assert identify_languages(docs_df, {"a": dictionary}).first() == (1, "a", 1.0, "a")


def test_training_enforces_dictionary_size_and_language_limits(spark):
    docs_df = documents(
        spark, [(n, f"{ENGLISH} " * 40, f"l{n % 2}") for n in range(50)]
    )
    dictionaries = train_dictionaries(
        docs_df, TrainingOptions(passages=5, dictionary_bytes=300)
    )
    assert [len(dictionary) for dictionary in dictionaries.values()] == [300, 300]
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(docs_df, TrainingOptions(max_languages=1))
