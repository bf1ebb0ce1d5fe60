-- uses: sheet_cells, sheet_columns
WITH compared AS (
    SELECT Year, row_no, ItemCode, list(cell ORDER BY col_no) AS cells
    FROM sheet_cells JOIN sheet_columns USING (Year, col_no)
    WHERE role <> 'dropped'
    GROUP BY ALL
)
SELECT Year, min(row_no) AS row_no, ItemCode, count(*) AS copies
FROM compared
GROUP BY Year, ItemCode, cells
