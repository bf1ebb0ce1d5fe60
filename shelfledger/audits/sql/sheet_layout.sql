-- uses: sheet_cells, sheet_columns
SELECT Year, col_no, header_text, role, block_no, date_text, WhsCode,
       count(raw_cell) AS filled_cells
FROM sheet_columns LEFT JOIN sheet_cells USING (Year, col_no)
GROUP BY ALL
