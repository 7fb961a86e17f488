"""Independent DuckDB SQL implementations of selected corpus queries, used as references in tests."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start FROM worded WHERE len(words) > 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS peer FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = peer
), components AS (
    SELECT doc_id, min(peer) AS component_id, count(*) AS component_size FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, component_size, doc_id = component_id AS kept
FROM sizes JOIN components USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex FROM pages
), grouped AS (
    SELECT *, min(page_id) OVER copies AS original, row_number() OVER copies AS place
    FROM payloads WINDOW copies AS (PARTITION BY hex ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::INT >> 15 - i % 4 * 5) & 31)]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(place = 1, 'response', 'revisit') AS record_type,
    if(place = 1, NULL, original) AS refers_to
FROM grouped
"""

NEAREST_EMBEDDINGS_SQL = """
WITH codes AS MATERIALIZED (
    SELECT DISTINCT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id, bit_count(xor(q.code, c.code))::INT AS distance
    FROM codes q JOIN codes c ON length(q.code) = length(c.code)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance
FROM distances
QUALIFY rank <= 10
"""
