"""Brute-force DuckDB SQL reference implementations of selected queries."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum(list_transform(
        list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n
    FROM benchmark
), item_windows AS (
    SELECT item_id, n, unnest(list_transform(range(len(words) - n + 1),
        lambda i: array_to_string(words[i + 1 : i + n], ' '))) AS passage
    FROM items WHERE n > 0
), doc_windows AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
        unnest(list_transform(range(len(words) - n + 1),
            lambda i: array_to_string(words[i + 1 : i + n], ' '))) AS passage
    FROM docs, (SELECT DISTINCT n FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
    FROM doc_windows JOIN item_windows USING (n, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# Covers only the license findings columns that do not depend on the non-base templates.
BASE_LICENSE_FINDINGS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
        lambda i: words[i + 1] = phrase[1] AND words[i + 1 : i + len(phrase)] = phrase)) AS start
    FROM docs, phrases
), found AS (
    SELECT doc_id, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)
"""
