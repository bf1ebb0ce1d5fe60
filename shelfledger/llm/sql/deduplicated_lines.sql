-- For documents whose ids are filled and unique.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), matches AS (
    SELECT a.doc_id, a.line_no, length(line) AS n_chars, b.doc_id AS source_id,
           a.line_no - b.line_no AS shift
    FROM lines a JOIN lines b USING (line)
    WHERE (b.doc_id, b.line_no) < (a.doc_id, a.line_no)
), runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY doc_id, source_id, shift
                                           ORDER BY line_no) AS run_no
    FROM matches
), deleted AS (
    SELECT DISTINCT doc_id, line_no, true AS goes
    FROM runs
    QUALIFY sum(n_chars) OVER (PARTITION BY doc_id, source_id, shift, run_no) >= 50
)
SELECT doc_id, count(line)::INTEGER AS n_lines, count(goes)::INTEGER AS n_deleted,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL),
                any_value(left(text, 0))) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, line_no)
GROUP BY doc_id
