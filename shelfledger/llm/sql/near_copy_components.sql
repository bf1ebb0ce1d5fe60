-- For documents whose ids are filled and unique.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 4], ' ')
                                    FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sets AS (
    SELECT doc_id, count(*) AS n_shingles,
           min(doc_id) OVER (PARTITION BY list(shingle ORDER BY shingle)) AS representative_id
    FROM shingles
    GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON r.other_id = l.doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other_id) AS component_id,
       coalesce(representative_id, doc_id) AS representative_id
FROM reached LEFT JOIN sets USING (doc_id)
GROUP BY ALL
