-- uses: sheet_cells, sheet_columns
WITH days AS (
    SELECT Year, col_no, RecordDate AS block_date, as_date(cell) AS named, count(row_no) AS n
    FROM sheet_columns LEFT JOIN sheet_cells USING (Year, col_no)
    WHERE role = 'date'
    GROUP BY ALL
)
SELECT Year, col_no, block_date,
       first(named ORDER BY n DESC, named) FILTER (named IS NOT NULL) AS commonest_date,
       CAST(coalesce(sum(n) FILTER (named IS NULL), 0) AS BIGINT) AS undated_rows,
       CAST(coalesce(sum(n) FILTER (named IS NOT NULL AND named IS DISTINCT FROM block_date), 0)
            AS BIGINT) AS other_date_rows
FROM days
GROUP BY Year, col_no, block_date
