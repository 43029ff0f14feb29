"""License scanning tests, checked against brute-force template matching."""

import re
import string
import sys
from random import Random

import pytest

from skytrace.llm import queries
from skytrace.llm.columns import WORD_PATTERN
from skytrace.llm.license_templates import TEMPLATES, LicenseTemplate
from skytrace.llm.licenses import build_anchor_postings, scan_licenses
from skytrace.llm.query_sql import BASE_LICENSE_FINDINGS_SQL
from tests.comparison import assert_same_rows
from tests.llm.samples import documents, run_sql, with_clashing_columns, write_corpus


def test_license_findings_match_reference_sql(spark, medium_dir):
    findings_df = queries.license_findings(spark, medium_dir).drop("labels", "score")
    assert_same_rows(findings_df, run_sql(medium_dir, BASE_LICENSE_FINDINGS_SQL))


def test_findings_report_base_match_positions_and_additional_labels(spark, tmp_path):
    texts = [
        None,
        "...",
        "UNDER the\nMIT_license; cc-by-nc, and under the MIT License. All rights reserved.",
        "under the MİT license, under the mit licenses, écc by nc, Apache License Version 20",
        "word " * 100_000 + "Licensed under the Apache License, Version 2.0",
        "Mit der license the under",
    ]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    findings = sorted(queries.license_findings(spark, data_dir).collect())
    assert [row[1:-1] for row in findings] == [
        (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""),
        (15, 3, 0, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit"),
        (15, 0, None, None, "", ""),
        (100_008, 1, 100_003, 100_003, "apache-2", "apache-2"),
        (5, 0, None, None, "", ""),
    ]
    assert [row.score for row in findings] == [0, 0, 1, 0, 1, 0]


def test_templates_match_own_notice_and_modified_notice_scores_lower(spark):
    rows = [(doc_id, template.notice) for doc_id, template in enumerate(TEMPLATES)]
    rows += [(None, "shared under the MIT License")] * 2
    scanned = scan_licenses(with_clashing_columns(documents(spark, rows))).collect()
    assert {
        row.doc_id: (row.labels, row.score) for row in scanned if row.doc_id is not None
    } == {doc_id: ([template.label], 1.0) for doc_id, template in enumerate(TEMPLATES)}
    assert [0.5 < row.score < 1 for row in scanned if row.doc_id is None] == [
        True,
        True,
    ]


def test_scan_matches_brute_force_search(spark):
    rng = Random(7)
    notices = ["{a a}", "b {c} a {b d} c", "{d}", "a {b a b}"]
    templates = [
        LicenseTemplate(str(index), notice) for index, notice in enumerate(notices)
    ]
    texts = [rng.choices("abcd", [4, 3, 2, 1], k=rng.randrange(60)) for _ in range(80)]
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    for row in scan_licenses(docs_df, templates).collect():
        word_by_pos = dict(enumerate(texts[row.doc_id]))
        assert [match[:2] for match in row.matches] == [
            (start, index)
            for start in word_by_pos
            for index, template in enumerate(templates)
            if all(
                word_by_pos.get(start + offset) == word
                for offset, word, required in template.words()
                if required
            )
        ]


def test_anchors_are_the_rarest_required_words():
    idf = {"rarest": 9.0, "common": 1.0, "rare": 5.0, "odd": 3.0}
    assert build_anchor_postings(
        [LicenseTemplate("x", "rarest {common odd rare}")], idf
    ) == {
        "rare": [{"template": 0, "offset": 2, "rank": 0}],
        "odd": [{"template": 0, "offset": 1, "rank": 1}],
    }
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("x", "nothing mandatory")


def test_ascii_templates_use_lower_instead_of_translate(spark, capsys):
    scan_licenses(
        spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "lower(" in plan and "translate(" not in plan


def test_case_folding_applies_only_to_ascii_letters(spark):
    chars = [
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isascii() or c.lower() != c
    ]
    # Synthetic invalid UTF-8 sequences.
    invalid_utf8 = [
        b"\xe2 K \xe2\x84 I \xffA B\xc4",
        b"\xf0\xe2\x84\xaa \xed\xa0\x80 Z \xf0\x9f A",
    ]
    texts = [
        " ".join(chars).encode(),
        "I\u0307 É I 😀K K".encode(),
        *invalid_utf8,
        b"",
        None,
    ]
    rows = list(enumerate(texts)) * 2
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary")
    templates = [
        LicenseTemplate(letter, f"{{{letter}}}") for letter in string.ascii_lowercase
    ]
    scanned = scan_licenses(
        docs_df.selectExpr("doc_id", "string(text) AS text"), templates
    ).collect()

    assert len(scanned) == len(rows)
    for row in scanned:
        words = re.findall(
            WORD_PATTERN, (texts[row.doc_id] or b"").decode(errors="replace")
        )
        assert row.n_words == len(words)
        assert [(match.start, match.label) for match in row.matches] == [
            (pos, word.lower())
            for pos, word in enumerate(words)
            if re.fullmatch("[A-Za-z]", word)
        ]


def test_non_ascii_template_letters_are_case_sensitive(spark):
    texts = [
        "TOUS droits Réservés",
        "TOUS DROITS RÉSERVÉS",
        "Éditeur LIBRE",
        "éditeur libre",
    ]
    templates = [
        LicenseTemplate("closed", "{Tous droits réservés}"),
        LicenseTemplate("open", "{Éditeur libre}"),
    ]
    scanned = sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), templates).collect()
    )
    assert [row.labels for row in scanned] == [["closed"], [], ["open"], []]
