"""Licence scanning with a positional index of rare words, using only built-in Spark functions.

The first pass computes the document frequency of each template word. The required words with the
highest inverse document frequency (IDF) become a template's anchors. The second pass looks up the
anchors in each document. Each posting implies a start position for its template; only candidates
on which all anchors agree are verified against the key phrases.

The index is as small as the templates and is embedded in the query plan as a literal, so documents
are never shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.columns import WORD_PATTERN
from skytrace.llm.license_templates import TEMPLATES, LicenseTemplate
from skytrace.operators.rows import with_columns_no_pushdown

ANCHORS_PER_TEMPLATE = 2
_POSTINGS_SCHEMA = "map<string, array<struct<template int, offset int, rank int>>>"
_WORDS_SCHEMA = "array<struct<offset int, word string, is_key boolean, idf double>>"

# WORD_PATTERN with its separators enumerated: Java regexes use a lookup table for individual
# characters but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{n:02X}" for n in range(128) if not re.match(WORD_PATTERN, chr(n))
)
_WORD = f"[^{_SEPARATORS}]+"
# Letters that ``lower`` can map into or out of ASCII, with replacements that it leaves unchanged.
_CASE_FOLD_REPLACEMENTS = {
    "I": "i",
    "\N{KELVIN SIGN}": "\N{REPLACEMENT CHARACTER}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "\N{REPLACEMENT CHARACTER}",
}


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for each input row.

    ``matches`` lists every occurrence of a template's key phrases, including overlapping ones. Each
    has the ``start`` of the first phrase (a zero-based word offset), the ``template`` index, its
    ``label`` and a ``score``: the IDF-weighted fraction of template words found at their expected
    positions. The document gets the sorted distinct labels and the highest score, or 0 if nothing
    matches.

    Null text is treated as empty. Duplicate rows and null IDs are preserved, and other columns are
    ignored. Scores depend on the rest of the corpus; which templates match does not.
    """
    if not templates:
        raise ValueError("a scan needs a template")
    folded_text = _fold_ascii_case(F.coalesce("text", F.lit("")), templates)
    tokens = F.regexp_extract_all(folded_text, F.lit(_WORD), 0)
    tokenized_df = docs.select("doc_id", tokens.alias("words"))
    idf = compute_idf(tokenized_df, templates)
    postings = build_anchor_postings(templates, idf)

    words = F.col("words")
    votes_df = tokenized_df.withColumn(
        "votes", _anchor_votes(words, postings, len(templates))
    )
    matches = _verify_matches(
        words, _intersect_anchor_votes(F.col("votes")), templates, idf
    )
    return with_columns_no_pushdown(
        votes_df, n_words=F.size(words).cast("long"), matches=matches
    ).select(
        "doc_id",
        "n_words",
        "matches",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over the ``words`` column of ``docs``."""
    vocabulary = sorted(
        {word for template in templates for _, word, _ in template.words()}
    )
    doc_count_key = ""
    terms = F.array_append(F.array_intersect("words", F.lit(vocabulary)), doc_count_key)
    counts = dict(
        docs.select(F.explode(terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = counts.get(doc_count_key, 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def build_anchor_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list]:
    """Map each anchor word to its postings: template index, word offset and anchor rank."""
    postings = defaultdict(list)
    for template_idx, template in enumerate(templates):
        rarest = sorted(
            (-idf[word], offset, word)
            for offset, word, is_key in template.words()
            if is_key
        )
        for rank in range(ANCHORS_PER_TEMPLATE):
            _, offset, word = rarest[min(rank, len(rarest) - 1)]
            postings[word].append(
                {"template": template_idx, "offset": offset, "rank": rank}
            )
    return dict(postings)


def _fold_ascii_case(text: Column, templates: Sequence[LicenseTemplate]) -> Column:
    """Normalise ``text`` so that template matching is case-insensitive for A to Z only.

    ``lower`` is much faster than ``translate``, but also changes non-ASCII letters. That is safe
    when all templates are ASCII, because a word containing such a letter cannot match either way.
    """
    if not all(template.notice.isascii() for template in templates):
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    for letter, replacement in _CASE_FOLD_REPLACEMENTS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    return F.lower(text)


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _anchor_votes(
    words: Column, postings: Mapping[str, list], n_templates: int
) -> Column:
    """Return a (``rank``, ``place``) vote for each posting of each anchor found in ``words``.

    ``place`` encodes the candidate's start position and template index in a single integer.
    """
    index = _nested_literal(postings, _POSTINGS_SCHEMA)
    anchor_positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))
    )

    def build_vote(pos: Column, posting: Column) -> Column:
        candidate = (pos - posting["offset"]).cast("long") * n_templates + posting[
            "template"
        ]
        return F.struct(posting["rank"].alias("rank"), candidate.alias("place"))

    def get_votes(pos: Column) -> Column:
        return F.transform(
            index[F.get(words, pos)], lambda posting: build_vote(pos, posting)
        )

    return F.filter(
        F.flatten(F.transform(anchor_positions, get_votes)),
        lambda vote: vote["place"] >= 0,
    )


def _intersect_anchor_votes(votes: Column) -> Column:
    def get_candidates(rank: int) -> Column:
        return F.filter(votes, lambda vote: vote["rank"] == rank)["place"]

    return reduce(F.array_intersect, map(get_candidates, range(ANCHORS_PER_TEMPLATE)))


def _verify_matches(
    words: Column,
    candidates: Column,
    templates: Sequence[LicenseTemplate],
    idf: Mapping[str, float],
) -> Column:
    labels = F.lit([template.label for template in templates])
    words_by_template = _nested_literal(
        [
            [
                {"offset": offset, "word": word, "is_key": is_key, "idf": idf[word]}
                for offset, word, is_key in template.words()
            ]
            for template in templates
        ],
        f"array<{_WORDS_SCHEMA}>",
    )

    def sum_idf(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["idf"])

    def verify(candidate: Column) -> Column:
        start = F.floor(candidate / len(templates))
        template_idx = (candidate % len(templates)).cast("int")
        template_words = F.get(words_by_template, template_idx)

        def is_missing(expected: Column) -> Column:
            actual = F.get(words, (start + expected["offset"]).cast("int"))
            return ~actual.eqNullSafe(expected["word"])

        missing_words = F.filter(template_words, is_missing)
        match = F.struct(
            start.alias("start"),
            template_idx.alias("template"),
            F.get(labels, template_idx).alias("label"),
            (1 - sum_idf(missing_words) / sum_idf(template_words)).alias("score"),
        )
        return F.when(~F.exists(missing_words, lambda word: word["is_key"]), match)

    return F.sort_array(F.array_compact(F.transform(candidates, verify)))
