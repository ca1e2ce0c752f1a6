"""DuckDB reference SQL for the corpus jobs that produce exact results."""

from hearthline.llm.license_notices import PHRASES, TEMPLATES

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
        ) AS shingle
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles AS x JOIN shingles AS y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL
    ),
    links AS (
        SELECT a, b FROM shared JOIN sizes AS x ON a = x.doc_id JOIN sizes AS y ON b = y.doc_id
        WHERE 100 * common >= 80 * (x.n + y.n - common)
    ),
    reach AS (SELECT doc_id, doc_id AS other FROM texts UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
    SELECT doc_id, n AS n_shingles,
           (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE a = sizes.doc_id) AS n_links
    FROM sizes
"""

_LICENSE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

DOCUMENT_LICENSES = f"""
    WITH texts AS (SELECT doc_id, {_LICENSE_WORDS} FROM documents),
    phrases AS (SELECT label, {_LICENSE_WORDS} FROM (VALUES {", ".join(map(str, PHRASES))}) AS given(label, text)),
    templates AS (
        SELECT label, text, {_LICENSE_WORDS} FROM (VALUES {", ".join(map(str, TEMPLATES))}) AS given(label, text)
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
    phrase_words AS (
        SELECT label, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS step FROM phrases
    ),
    base AS (
        SELECT doc_id, label, place - step AS start FROM placed JOIN phrase_words USING (word)
        GROUP BY ALL HAVING count(*) = max(size)
    ),
    template_words AS (
        SELECT label, text, list_unique(words) AS size, unnest(list_distinct(words)) AS word FROM templates
    ),
    blocks AS (
        SELECT doc_id, word, place // (SELECT max(len(words)) FROM templates) - unnest([0, 1]) AS block FROM placed
    ),
    contained AS (
        SELECT doc_id, label, count(DISTINCT word) / size AS share FROM blocks JOIN template_words USING (word)
        GROUP BY doc_id, block, label, text, size HAVING 100 * count(DISTINCT word) >= 85 * size
    ),
    found AS (SELECT *, 1.0::DOUBLE AS share FROM base UNION ALL BY NAME FROM contained)
    SELECT doc_id, max(len(words)) AS n_words, count(start) AS n_base,
           min(start) AS first_word, max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (start IS NOT NULL), '') AS base_labels,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
           coalesce(max(share), 0) AS score
    FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
