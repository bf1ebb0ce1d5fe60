-- uses: sheet_cells
WITH headed AS (
    SELECT sheet_year AS Year, col_no, header_text,
           CASE WHEN col_no = 0 THEN 'item'
                WHEN regexp_full_match(header_text, '[\s\pZ]*|[0-9]+(\.[0-9]+)?')
                     OR starts_with(header_text, 'Unnamed') THEN 'dropped'
                WHEN contains(header_text, 'Date') THEN 'date'
                ELSE 'stock' END AS kind
    FROM sheet_headers
), closed AS (
    SELECT *, (SELECT min(d.col_no) FROM headed d
               WHERE d.Year = h.Year AND d.kind = 'date' AND d.col_no >= h.col_no
                 AND h.kind IN ('stock', 'date')) AS date_col
    FROM headed h
)
SELECT c.Year, c.col_no, header_text,
       CASE WHEN kind = 'stock' AND date_col IS NULL THEN 'ignored' ELSE kind END AS role,
       CAST(nullif((SELECT count(*) FROM headed d
                    WHERE d.Year = c.Year AND d.kind = 'date' AND d.col_no <= c.date_col), 0)
            AS INTEGER) AS block_no,
       top.raw_cell AS raw_date_text, top.cell AS date_text, as_date(cell) AS RecordDate,
       CASE WHEN kind = 'stock' AND date_col IS NOT NULL
            THEN split_part(header_text, '.', 1) END AS WhsCode
FROM closed c
LEFT JOIN (SELECT * FROM sheet_cells WHERE is_top_row) top
       ON top.Year = c.Year AND top.col_no = c.date_col
