"""Brute-force DuckDB reference queries for some of the corpus entry points."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n, 5)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other, common = greatest(a.size, b.size) AS same
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
), classes AS (
    SELECT one AS doc_id, min(other) AS class_id FROM links WHERE same GROUP BY one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       coalesce(any_value(class_id), doc_id) AS class_id
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN classes USING (doc_id) GROUP BY doc_id
"""

_BENCHMARK_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
WITH split AS (
    SELECT false AS is_item, doc_id AS id, {_BENCHMARK_WORDS} AS words FROM documents
    UNION
    SELECT true, item_id, {_BENCHMARK_WORDS} FROM benchmark
), placed AS (
    SELECT is_item, id, hash(words) AS text_hash, len(words) AS n,
           unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), runs AS (
    SELECT is_item, id, n, place, list(word) OVER (
        PARTITION BY is_item, id, text_hash ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM placed
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n, 13)
), probes AS (
    SELECT id AS doc_id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width
    FROM runs WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(w.run))) AS hit
    FROM probes p JOIN windows w ON p.run[:width] = w.run
), totals AS (
    SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM split LEFT JOIN hits ON id = doc_id WHERE NOT is_item GROUP BY id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM totals
"""
