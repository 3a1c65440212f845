"""DuckDB SQL versions of the corpus reports that do not need a model or tokenizer."""

LINE_DEDUP = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM texts)),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM lines WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
        FILTER ((doc_id <> keeper) IS NOT TRUE), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (line_key) GROUP BY row_no, doc_id"""

NEAR_DEDUP = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(max(text), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS parts
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(parts) AS n_words, unnest(parts) AS word,
        generate_subscripts(parts, 1) AS place FROM texts)
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""
